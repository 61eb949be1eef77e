"""Find licence statements with ordered signature rules, by DataFrame functions alone.

A document with any of the keywords is cut into words, and only the places where a statement can
begin are looked at, each with the few words after it. There every rule whose own keyword occurs is
tried as a regular expression. Detections that lie within an earlier, longer or higher-ranked one are
suppressed. Texts without a keyword cost two passes of a regular expression.

Most rules combine a licence's name with a form of words that introduces it; the others are sentences of
the licences' own texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspace.llm.license_texts import SENTENCES

#: Phrases that are always reported, wherever their words stand one after the other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_DASH = "[ \u2010-\u2015]"  # dashes other than ASCII's are parts of words
_NC, _SA = f"{_DASH}non ?commercial", f"{_DASH}share ?alike"
_ND = f"{_DASH}no ?deriv(?:ative works|atives?|s)?"
#: Restrictions of the Creative Commons licences, as abbreviated and as written out.
_RESTRICTIONS = (
    ("-nc-sa", f"{_NC}{_SA}"), ("-nc-nd", f"(?:{_NC}{_ND}|{_ND}{_NC})"), ("-nc", _NC), ("-sa", _SA), ("-nd", _ND), ("", ""),
)


def _creative_commons() -> list[tuple[str, str, str]]:
    names = []
    for short, written in _RESTRICTIONS:
        by = f"by{short}".replace("-", " ")
        names += [
            (f"cc-by{short}", "cc", f"cc {by}"),
            (f"cc-by{short}", "creativecommons", f"creativecommons org licen[cs]es {by}"),
            (f"cc-by{short}", "creative", f"creative commons(?: licen[cs]e)? (?:{by}|attribution{written})(?: licen[cs]e)?"),
        ]
        if short:  # first versions could do without attribution
            names.append((f"cc{short}", "creative", f"creative commons{written}(?: licen[cs]e)?"))
    return names


#: Licence label, keyword, and the name's pattern over lower-case words.
NAMES = (
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e"),
    ("lgpl", "general", r"(?:gnu )?(?:lesser|library) general public licen[cs]e"),
    ("gpl", "general", r"(?:gnu )?general public licen[cs]e"),
    ("gpl", "gnu", r"gnu public licen[cs]e"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[cs]e"),
    ("agpl", "agpl", r"(?:gnu )?agpl(?: licen[cs]e)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?: licen[cs]e)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl(?: licen[cs]e)?"),
    ("apache", "apache", r"apache(?: software)?(?: licen[cs]e)?"),
    ("mit", "mit", r"mit(?: licen[cs]e)?"),
    ("bsd", "bsd", r"(?:(?:new|modified|simplified|original) )?bsd(?: [0-4] clause)?(?: licen[cs]e)?"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e"),
    ("mpl", "mpl", r"mpl(?= ?v? ?[12](?: |$))"),
    ("epl", "eclipse", r"eclipse public licen[cs]e"),
    ("epl", "epl", r"epl(?= ?v? ?[12](?: |$))"),
    ("eupl", "european", r"european union public licen[cs]e"),
    ("eupl", "eupl", r"eupl"),
    ("cddl", "distribution", r"common development and distribution licen[cs]e"),
    ("cddl", "cddl", r"cddl"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("artistic", "artistic", r"artistic licen[cs]e"),
    ("boost", "boost", r"boost software licen[cs]e"),
    ("ofl", "font", r"(?:sil )?open font licen[cs]e"),
    ("odbl", "database", r"open (?:data commons open )?database licen[cs]e"),
    ("cc0", "cc0", r"(?:creative commons )?cc0"),
    ("cc0", "zero", r"(?:creative commons|creativecommons org publicdomain) zero"),
    *_creative_commons(),
    ("public-domain", "domain", r"public domain"),
    ("unlicense", "unlicense", r"unlicense"),
)

#: Forms of words before a name, with the confidence of a detection; earlier ones take precedence.
FORMS = (
    (r"spdx licen[cs]e identifier ", 1.0),
    (r"(?:dual )?licen[cs]ed under(?: the)?(?: terms of)?(?: the)? ", 0.95),
    (r"(?:released|distributed|published|available|provided) under(?: the)?(?: terms of)?(?: the)? ", 0.95),
    (r"(?:released|dedicated|placed) (?:in|into|to)(?: the)? ", 0.9),
    (r"subject to(?: the)?(?: terms of)?(?: the)? ", 0.85),
    (r"(?:under|see)(?: the)?(?: terms of)?(?: the)? ", 0.8),
    (r"(?:copy|text|version) of(?: the)? ", 0.7),
    (r"(?!(?:mit|apache|bsd)(?!(?: software| [0-4] clause)? licen[cs]e))", 0.6),  # these words alone may mean anything
)
VERSION = r"(?:(?: version| ?v)? ?([0-9]+)(?: ([0-9]+))?)?(?: |$)"

_OTHER = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_OTHER}]+"
#: Beginnings of words of which every statement has one; a name that ends in "licence" has that word.
_NEEDED = sorted(
    {"licen" if pattern.endswith("licen[cs]e") else keyword for _, keyword, pattern in NAMES}
    | {max(phrase.split(), key=lambda w: (len(w), w)) for phrase in PHRASES}
    | {sentence.split()[0] for sentences in SENTENCES.values() for sentence in sentences}
)
_KEYWORDS = f"(?i)(?<![^{_OTHER}])(?:{'|'.join(_NEEDED)})"
_CONTEXT_WORDS = 24
#: Abbreviations that a version may be glued to, as in "GPLv3".
_GLUED = [f"{name}{v}{n}" for name in ("agpl", "lgpl", "gpl", "mpl", "epl", "eupl", "cddl") for v in ("", "v") for n in range(1, 10)]
#: First words of the forms, names and sentences, where a statement can begin.
_FIRST_WORDS = sorted(
    {sentence.split()[0] for sentences in SENTENCES.values() for sentence in sentences}.union(
        _GLUED,
        "spdx dual licensed licenced released distributed published available provided dedicated placed subject under "
        "see copy text version gnu affero lesser library general free agpl lgpl gpl apache mit new modified simplified original "
        "bsd mozilla mpl eclipse epl european eupl common cddl isc zlib artistic boost sil open cc0 cc creative creativecommons "
        "public unlicense".split(),
    )
)
#: Any form with any name, or any sentence: what no rule can match doesn't match this either.
_ANY_RULE = "^(?:(?:{})(?:{}){}|(?:{})(?: |$))".format(
    "|".join(form for form, _ in FORMS),
    "|".join(name for _, _, name in NAMES),
    VERSION,
    "|".join(sentence for sentences in SENTENCES.values() for sentence in sentences),
)


def signature_rules() -> list[tuple[str, str, str, float]]:
    """All rules in order of precedence: label, keyword, pattern and confidence."""
    named = [
        (label, keyword, f"^{form}{name}{VERSION}", confidence)
        for form, confidence in FORMS
        for label, keyword, name in NAMES
    ]
    # Sentences have no version; the groups for it stay empty.
    return named + [(label, x, f"^{x}()()(?: |$)", 0.9) for label, sentences in SENTENCES.items() for x in sentences]


def _rules() -> Column:
    return F.array(
        *(
            F.struct(
                F.lit(order).alias("order"), F.lit(label).alias("label"), F.lit(keyword).alias("keyword"),
                F.lit(pattern).alias("pattern"), F.lit(confidence).alias("confidence"),
            )
            for order, (label, keyword, pattern, confidence) in enumerate(signature_rules())
        )
    )


def _places(words: Column, phrase: str) -> Column:
    """Indexes of the words at which a phrase begins."""
    first, *rest = phrase.split()
    begins = F.filter(F.transform(words, lambda w, i: F.when(w == first, i)), lambda i: i.isNotNull())
    return F.filter(begins, lambda i: F.array_join(F.slice(words, i + 2, len(rest)), " ") == " ".join(rest))


def _detections(words: Column) -> Column:
    """Every rule's matches as ``(first, -last, order, label, confidence)``, in that order."""
    starts = F.filter(
        F.transform(words, lambda w, i: F.when(w.isin(_FIRST_WORDS), i)), lambda i: i.isNotNull()
    )

    contexts = F.transform(
        starts, lambda i: F.struct(i.alias("start"), F.array_join(F.slice(words, i + 1, _CONTEXT_WORDS), " ").alias("words"))
    )
    promising = F.filter(contexts, lambda c: F.regexp_like(c["words"], F.lit(_ANY_RULE)))

    def at(place: Column) -> Column:
        start, context = place["start"], place["words"]
        tried = F.filter(_rules(), lambda r: context.contains(r["keyword"]) & F.regexp_like(context, r["pattern"]))

        def found(rule: Column) -> Column:
            whole, major, minor = (F.call_function("regexp_extract", context, rule["pattern"], F.lit(k)) for k in range(3))
            marked = zip(("-", "."), (major, minor))
            version = F.concat(*(F.when(number != "", F.concat(F.lit(mark), number)).otherwise("") for mark, number in marked))
            return F.struct(
                start.alias("first"),
                (-(start + F.size(F.split(F.rtrim(whole), " ")) - 1)).alias("minus_last"),
                rule["order"].alias("order"),
                F.concat(rule["label"], version).alias("label"),
                rule["confidence"].alias("confidence"),
            )

        return F.transform(tried, found)

    return F.array_sort(F.flatten(F.transform(promising, at)))


def _unsuppressed(detections: Column) -> Column:
    """Labels and highest confidence of the detections that lie within no earlier one."""
    start = F.struct(
        F.lit(-1).alias("reach"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("confidence")
    )

    def add(state: Column, found: Column) -> Column:
        last = -found["minus_last"]
        return F.when(last <= state["reach"], state).otherwise(
            F.struct(
                last.alias("reach"),
                F.array_union(state["labels"], F.array(found["label"])).alias("labels"),
                F.greatest(state["confidence"], found["confidence"]).alias("confidence"),
            )
        )

    return F.aggregate(detections, start, add)


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what is found in each text; a null text is an empty one.

    Words are runs of ASCII letters (in lower case), digits and non-ASCII characters. Added columns:
    ``n_words``; ``phrase_starts``, the ascending word indexes at which one of ``PHRASES`` begins;
    ``phrase_labels`` and ``labels`` (those of the rules too), both sorted and distinct; and
    ``confidence``, from 0 (nothing found) to 1.
    """
    own = F.coalesce(F.col(text), F.lit(""))
    lower = F.translate(F.regexp_replace(own, f"[{_OTHER}]+", " "), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.when(F.regexp_like(own, F.lit(_KEYWORDS)), F.split(F.trim(lower), " "))
    cut = docs.withColumn("n_words", F.regexp_count(own, F.lit(_WORD)).cast("long")).withColumn("__words", words)
    starts = cut.withColumn("__places", F.when(F.col("__words").isNotNull(), F.struct(*(_places(F.col("__words"), p).alias(p) for p in PHRASES))))
    starts = starts.withColumn("__rules", F.when(F.col("__words").isNotNull(), _unsuppressed(_detections(F.col("__words")))))
    places = [F.col("__places")[p] for p in PHRASES]
    base = F.filter(F.array(*(F.when(F.size(x) > 0, F.lit(PHRASES[p])) for x, p in zip(places, PHRASES))), lambda x: x.isNotNull())
    none = F.array().cast("array<string>")
    return (
        starts.withColumn("phrase_starts", F.coalesce(F.array_sort(F.concat(*places)), F.array().cast("array<int>")))
        .withColumn("phrase_labels", F.array_sort(base))
        .withColumn("labels", F.array_sort(F.array_union("phrase_labels", F.coalesce("__rules.labels", none))))
        .withColumn("confidence", F.greatest(F.coalesce("__rules.confidence", F.lit(0.0)), F.when(F.size("phrase_labels") > 0, 0.5).otherwise(0.0)))
        .drop("__words", "__places", "__rules")
    )
