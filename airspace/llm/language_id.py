"""Language identification by word frequencies, backing off to character n-grams.

A word that was met in training scores by its log frequency in each language. For other words the
longest n-grams that were met decide, from five characters down to one. A text's language has the
highest sum over its words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_GRAM = 5
UNKNOWN = "und"
#: Scores kept for tokens already met, over all languages.
_KNOWN_SCORES = 8_000_000
_LETTERS = regex.compile(r"\p{L}+")


def _counted(words: DataFrame) -> DataFrame:
    return words.groupBy("item", "lang", "least").agg(F.sum("n").alias("n")).where("n >= least").drop("least")


def learn_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
    most_docs: int = 1000, most_docs_in_all: int = 500_000, least_count: int = 3,
) -> pa.Table:
    """Counts of words and n-grams by language: ``item, lang, n``, an n-gram marked by its length.

    Learns every language, from about ``most_docs`` documents of each, or fewer where there are so many
    languages that this would exceed ``most_docs_in_all``. Documents are chosen by a hash of the identifier.
    Keeps what occurs ``least_count`` times, and all there is of languages with no more documents than that.
    Rows without a language or text are left out.
    """
    usable = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = usable.groupBy(F.col(lang).alias("__lang")).agg(F.count("*").alias("__docs"))
    each = F.least(F.lit(float(most_docs)), most_docs_in_all / F.col("__languages"))
    shares = sizes.crossJoin(sizes.agg(F.count("*").alias("__languages"))).select(
        "__lang", (each / F.col("__docs")).alias("__share"), F.when(F.col("__docs") <= least_count, 1).otherwise(least_count).alias("least")
    )
    draw = F.pmod(F.xxhash64(F.lit("languages"), doc_id), F.lit(1_000_000)) / 1_000_000
    sample = usable.join(F.broadcast(shares), F.col(lang) == F.col("__lang")).where(draw < F.col("__share"))
    found = F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)")))
    words = sample.select(F.col(lang).alias("lang"), "least", found.alias("item")).groupBy("item", "lang", "least").agg(F.count("*").alias("n"))
    grams = []
    for length in range(1, LONGEST_GRAM + 1):
        marked = F.concat(F.lit("<"), "item", F.lit(">"))
        starts = F.sequence(F.lit(1), F.length(marked) - length + 1)
        cut = F.when(F.length(marked) >= length, F.transform(starts, lambda i: F.concat(F.lit(f"{length}:"), F.substring(marked, i, F.lit(length)))))
        grams.append(F.coalesce(cut, F.array().cast("array<string>")))
    pieces = words.select(F.explode(F.flatten(F.array(*grams))).alias("item"), "lang", "least", "n")
    return _counted(words).union(_counted(pieces)).toArrow()


class LanguageModel:
    """Log frequencies of words and n-grams, and the scores of tokens met so far."""

    def __init__(self, counts: pa.Table):
        names = sorted(set(counts["lang"].to_pylist()))
        self.languages = names
        items, langs, n = (counts[c].to_pylist() for c in ("item", "lang", "n"))
        self._row = {item: k for k, item in enumerate(dict.fromkeys(items))}
        table = np.zeros((len(self._row), len(names)))
        table[[self._row[x] for x in items], [names.index(x) for x in langs]] = n
        order = np.array([int(x[0]) if x[1:2] == ":" else 0 for x in self._row], dtype=int)  # words have no colon
        self._log = np.zeros_like(table)
        for kind in np.unique(order):
            own = table[order == kind]
            self._log[order == kind] = np.log((own + 0.5) / (own.sum(axis=0) + 0.5 * len(own)))
        self._room = max(1000, _KNOWN_SCORES // max(1, len(names)))
        self._forget()

    def _forget(self) -> None:
        self._token: dict[str, int] = {}
        self._scores = np.zeros((self._room, len(self.languages)))

    def _score_word(self, word: str) -> np.ndarray:
        if (row := self._row.get(word)) is not None:
            return self._log[row]
        marked = f"<{word}>"
        for length in range(min(LONGEST_GRAM, len(marked)), 0, -1):
            grams = [f"{length}:{marked[k : k + length]}" for k in range(len(marked) - length + 1)]
            rows = [self._row[g] for g in grams if g in self._row]
            if rows:
                return np.add.reduce(self._log.take(rows, axis=0)) / len(rows)
        return np.zeros(len(self.languages))

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability among those learned."""
        if not self.languages or not _LETTERS.search(text):
            return UNKNOWN, 0.0
        tokens, total = text.lower().split(), np.zeros(len(self.languages))
        for at in range(0, len(tokens), self._room // 2):
            part = tokens[at : at + self._room // 2]
            new = set(part).difference(self._token)
            if len(self._token) + len(new) > self._room:
                self._forget()
                new = set(part)
            for token in new:
                self._scores[len(self._token)] = sum(map(self._score_word, _LETTERS.findall(token)))
                self._token[token] = len(self._token)
            total += np.add.reduce(self._scores.take([self._token[t] for t in part], axis=0))
        odds = np.exp(total - total.max())
        return self.languages[int(total.argmax())], float(odds.max() / odds.sum())


@lru_cache(maxsize=1)
def _model(counts: bytes) -> LanguageModel:
    return LanguageModel(pa.ipc.open_stream(counts).read_all())


def identify_language(text: Column | str, counts: pa.Table) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) by what ``learn_languages`` has counted.

    Null texts and texts without a letter give ``und`` with score 0, as does a model without languages.
    """
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, counts.schema) as out:
        out.write_table(counts)
    packed = sink.getvalue().to_pybytes()

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        model = _model(packed)
        found = [model.predict(x.as_py() or "") for x in texts]
        langs, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return identify(F.col(text) if isinstance(text, str) else text)
