"""Text quality by positive-unlabelled learning.

Only good texts are trusted as labels; the rest of the corpus is unlabelled, and the share of good texts
in it (the class prior) is estimated. A linear model is fitted so that its non-negative, unbiased risk is
least: the risk on unlabelled texts as if all were bad, less what the good ones among them contribute,
never below zero.

Features are how often kinds of characters follow each other in a text, and how often a word stands
again one to three words later. So they see layout, punctuation, case and repetition, whatever a text's
language and length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspace.llm.words import slices, split_words, text_bytes

#: Kinds of characters: the first holds all that no other names.
_KINDS = (b"", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b" \t", b"\r\n", bytes(range(128, 256)),
          b".,", b"!?", b";:", b"'\"", b"()[]{}", b"-/", b"|", b"#", b"$%&", b"*", b"+=<>~^")
_KIND_OF_BYTE = np.zeros(256, dtype=np.int64)
for _number, _bytes in enumerate(_KINDS):
    _KIND_OF_BYTE[list(_bytes)] = _number
_PAIRS = len(_KINDS) ** 2
_REPEATS = 3
N_FEATURES = _PAIRS + _REPEATS + 1


def text_features(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of each pair of kinds and of repeated words, and whether there is text."""
    parts = [_features(part["text"]) for part in slices(pa.record_batch([texts], names=["text"]), "text")]
    return np.concatenate([np.zeros((0, N_FEATURES), dtype=np.float32), *parts])


def _features(texts: pa.Array) -> np.ndarray:
    words, (data, offsets) = split_words(texts), text_bytes(texts)
    out = np.zeros((len(texts), N_FEATURES), dtype=np.float32)
    for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
        for at in range(start, end, 1 << 20):
            kinds = _KIND_OF_BYTE[data[at : min(at + (1 << 20) + 1, end)]]
            out[row, :_PAIRS] += np.bincount(kinds[:-1] * len(_KINDS) + kinds[1:], minlength=_PAIRS)
    rows, counts = words.row_of_word(), np.diff(words.first)
    for gap in range(1, _REPEATS + 1):
        again = (words.hashes[gap:] == words.hashes[:-gap]) & (rows[gap:] == rows[:-gap])
        out[:, _PAIRS + gap - 1] = np.bincount(rows[gap:][again], minlength=len(texts)) / np.maximum(counts - gap, 1)
    lengths = np.diff(offsets)
    out[:, :_PAIRS] /= np.maximum(lengths - 1, 1)[:, None]
    out[:, -1] = lengths > 0
    return np.sqrt(out)


@dataclass
class QualityModel:
    """Weights and intercept of a logistic score."""

    weights: np.ndarray
    intercept: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.intercept, -30, 30)))


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, rate: float = 0.05, penalty: float = 1e-4, seed: int = 0
) -> QualityModel:
    """Minimise the non-negative risk by Adam over random batches.

    ``prior`` is the share of positives among the unlabelled. Without positives every score is the prior.
    """
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(N_FEATURES), float(np.log((prior + 1e-6) / (1 - prior + 1e-6))))
    draw, theta = np.random.default_rng(seed), np.zeros(N_FEATURES + 1)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        p, u = (np.pad(x[draw.integers(len(x), size=256)], ((0, 0), (0, 1)), constant_values=1) for x in (positive, unlabelled))
        score_p, score_u = sigmoid(p @ theta), sigmoid(u @ theta)
        # Logistic loss: -log(s) as a positive, -log(1 - s) as a negative.
        as_negative = -np.log1p(-np.minimum(score_u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(score_p, 1 - 1e-12)).mean()
        negative_part = u.T @ score_u / len(u) - prior * (p.T @ score_p) / len(p)
        gradient = prior * (p.T @ (score_p - 1)) / len(p) + negative_part if as_negative >= 0 else -negative_part
        gradient[:-1] += penalty * theta[:-1]
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient**2
        theta -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return QualityModel(theta[:-1], float(theta[-1]))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, certainty: float = 0.9) -> float:
    """Share of positives among the unlabelled, from scores of rows that the scoring model has not seen.

    Above any score lies at least that share of what lies there among positives alone, and no more where
    unlabelled rows above it are all positive. So the share is the least ratio of the two, taken where the
    ratio and its sampling error (at ``certainty``) are least together. Without rows to compare it is one half.
    """
    if len(positive) < 2 or len(unlabelled) < 2:
        return 0.5
    model = fit_positive_unlabelled(positive[::2], unlabelled[::2], 0.5)
    good, mixed = (np.sort(model.score(x[1::2])) for x in (positive, unlabelled))
    above_good = 1 - np.arange(len(good)) / len(good)
    above_mixed = 1 - np.searchsorted(mixed, good) / len(mixed)
    error = sum(np.sqrt(np.log(4 / (1 - certainty)) / (2 * len(x))) for x in (good, mixed))
    best = np.argmin((above_mixed + error) / above_good)
    return float(np.clip(above_mixed[best] / above_good[best], 0.01, 0.99))


def learn_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", most_docs: int = 6000) -> QualityModel:
    """Fit on at most about ``most_docs`` good texts and as many unlabelled ones.

    ``labels`` (``doc_id, good``) tells the good documents; its other rows are not used, so it may hold good
    ones only. Documents are chosen by a hash of their identifiers.
    """
    known = labels.where("good and doc_id is not null")
    goods, n_docs = known.count(), docs.count()

    def drawn(column: Column | str, share: float, salt: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), column), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30))

    trusted = known.where(drawn("doc_id", most_docs / max(1, goods), "good")).select(F.col("doc_id").alias("__doc_id"))
    samples = (
        docs.join(F.broadcast(trusted), docs[doc_id] == F.col("__doc_id"), "left_semi"),  # as many rows as most_docs bounds
        docs.where(drawn(doc_id, most_docs / max(1, n_docs), "unlabelled")),
    )

    def features(batches):
        for batch in batches:
            found = text_features(batch.column(0))
            yield pa.record_batch([pa.array([row.tobytes() for row in found], pa.binary())], names=["features"])

    positive, unlabelled = (
        np.frombuffer(b"".join(x.select(text).mapInArrow(features, "features binary").toArrow()["features"].to_pylist()), np.float32).reshape(-1, N_FEATURES)
        for x in samples
    )
    return fit_positive_unlabelled(positive, unlabelled, estimate_prior(positive, unlabelled))


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Score of each text, 0 to 1; a null text is an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_features(texts)).astype(np.float64), pa.float64())

    return score(F.col(text) if isinstance(text, str) else text)
