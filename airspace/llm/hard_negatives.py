"""Mine hard negatives with Kronecker-packed integer products.

Components are whole numbers. Those of several candidates are biased to be non-negative and laid side by
side in fields of one wide integer, as the digits of a number in a large base. Multiplying it by an anchor's
component multiplies every field, and fields are wide enough that sums never reach into the next one. So one
product per anchor component serves all packed candidates, and their exact scores are read off the fields.

Candidates lie in shards of limited size, each packed once by one task. Anchors are streamed past every
shard in batches, so no task holds all of them. A first pass finds each anchor's positives, a second one the
negatives that are hard for them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airspace.sources.tables import materialize

#: Candidates in a shard at most, on average.
SHARD_ROWS = 1 << 16
#: Whole numbers up to this many bits are exact in floating point, whose matrix product is the fastest.
_EXACT_BITS = 53
_OBJECT_FIELDS = 8


class PackedVectors:
    """Integer vectors, ``fields`` of them packed into each wide integer."""

    def __init__(self, vectors: np.ndarray, most: int):
        """``vectors`` has a row each; anchor components are between ``-most`` and ``most``."""
        self._count, self._dimensions = vectors.shape
        self._bias = int(-vectors.min(initial=0))
        self._most = most
        largest = 2 * most * (int(vectors.max(initial=0)) + self._bias) * self._dimensions
        self._bits = max(1, largest.bit_length())
        exact = self._bits <= _EXACT_BITS
        self._fields = _EXACT_BITS // self._bits if exact else _OBJECT_FIELDS
        self._kind = np.float64 if exact else object
        wide = np.zeros((-(-self._count // self._fields), self._dimensions), dtype=np.int64 if exact else object)
        for field in range(self._fields):
            own = (vectors[field :: self._fields] + self._bias).astype(wide.dtype)
            wide[: len(own)] += own << (field * self._bits)
        self._packed = np.ascontiguousarray(wide.T.astype(self._kind))
        self._sums = vectors.sum(axis=1)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner products, a row for each anchor."""
        biased = anchors + self._most
        wide = biased.astype(self._kind) @ self._packed
        wide = wide.astype(np.int64) if self._kind is np.float64 else wide
        out = np.empty((len(anchors), wide.shape[1] * self._fields), dtype=wide.dtype)
        for field in range(self._fields):
            out[:, field :: self._fields] = wide >> (field * self._bits) & (1 << self._bits) - 1
        # (a + most) * (c + bias) summed up holds three terms more than a * c
        more = self._bias * biased.sum(axis=1)[:, None] + self._most * self._sums
        return (out[:, : self._count] - more).astype(np.int64)


def _matrix(lists: pa.Array, dimensions: int) -> np.ndarray:
    """Rows of integers; dimensions that a vector lacks, or that are null, count as 0."""
    flat, lengths = lists.flatten().fill_null(0).to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), dimensions), dtype=np.int64)
    out[np.arange(dimensions) < lengths[:, None]] = flat
    return out


def _first(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores in order, ties to the smaller place."""
    if len(scores) > 8 * count:
        bar = np.partition(scores, -count)[-count]
        among = np.flatnonzero(scores >= bar)
        return among[np.argsort(-scores[among], kind="stable")[:count]]
    return np.argsort(-scores, kind="stable")[:count]


#: For one anchor's row: identifiers, labels and scores of a shard's candidates -> places and a number for each.
Choice = Callable[[dict, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray]]]


def _search(anchors: DataFrame, candidates: DataFrame, shards: int, size: tuple[int, int], choose: Choice) -> DataFrame:
    """What ``choose`` takes from every shard: ``anchor_id, positive, vec_id, score``.

    ``size`` is the number of dimensions and the largest absolute value of an anchor's component.
    """
    dimensions, most = size

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, packed = None, [], None
        for batch in batches:  # a shard's candidates come first, then its anchors
            for number in np.unique(batch["shard"]):
                own = batch.filter(pa.array(batch["shard"].to_numpy() == number))
                if number != shard:
                    shard, held, packed = number, [], None
                is_anchor = own["is_anchor"].to_numpy(zero_copy_only=False)
                if not is_anchor.all():
                    held.append(own.filter(pa.array(~is_anchor)))
                asked = own.filter(pa.array(is_anchor))
                if not asked.num_rows or not held:
                    continue
                if packed is None:
                    ids, labels = (np.concatenate([b[x].to_numpy() for b in held]) for x in ("vec_id", "label"))
                    vectors = np.concatenate([_matrix(b["vector"], dimensions) for b in held])
                    packed, held = PackedVectors(vectors, most), [None]
                yield from found(asked, ids, labels, packed)

    def found(asked: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, packed: PackedVectors) -> Iterator[pa.RecordBatch]:
        step = max(1, (1 << 22) // len(ids))
        for at in range(0, asked.num_rows, step):
            part = asked.slice(at, step)
            out: list[tuple] = []
            for anchor, scores in zip(part.drop_columns(["vector"]).to_pylist(), packed.scores(_matrix(part["vector"], dimensions))):
                for positive, places in choose(anchor, ids, labels, scores):
                    out += [(anchor["vec_id"], positive, i, s) for i, s in zip(ids[places].tolist(), scores[places].tolist())]
            columns = zip(*out) if out else [[]] * 4
            yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], names=["anchor_id", "positive", "vec_id", "score"])

    in_shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    held = candidates.select(in_shard.alias("shard"), F.lit(False).alias("is_anchor"), *candidates.columns)
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("is_anchor"), "*")
    both = held.unionByName(asked, allowMissingColumns=True)
    ordered = both.repartition(shards, "shard").sortWithinPartitions("shard", "is_anchor", "vec_id")
    return ordered.mapInArrow(search, "anchor_id long, positive long, vec_id long, score long")


def mine_hard_negatives(
    anchors: DataFrame, candidates: DataFrame, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95)
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score in the band.

    Both frames have ``vec_id``, ``label`` and ``vector``, an array of whole numbers. An anchor's positives are
    the ``positives`` other rows of its label with the highest inner product. A negative's score lies between
    the ``band``'s percentages of the positive's. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``, ranks from 1 and ties to the smaller identifier.

    Rows without identifier, label or vector take no part. Missing components count as 0. A repeated
    identifier counts once among the anchors, with its smallest label and vector; among the candidates
    every row counts, but none with the anchor's own identifier.
    """
    anchors, candidates = (
        x.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")).dropna()
        for x in (anchors, candidates)
    )
    anchors = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")).select("vec_id", "own.*")
    largest = F.max(F.array_max(F.transform("vector", F.abs)))
    dimensions, rows = candidates.agg(F.max(F.size("vector")), F.count("*")).first()
    own_dimensions, most = anchors.agg(F.max(F.size("vector")), largest).first()
    size = max(dimensions or 0, own_dimensions or 0), most or 0
    spread = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(spread, math.ceil(rows / SHARD_ROWS))

    def of_same_label(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        same = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        yield 0, same[_first(scores[same], positives)]

    def hard_ones(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        low, high = band
        near = np.flatnonzero((labels != anchor["label"]) & (ids != anchor["vec_id"]))
        for positive, score in enumerate(anchor["positive_scores"], 1):
            hard = near[(low * score <= 100 * scores[near]) & (100 * scores[near] <= high * score)]
            yield positive, hard[_first(scores[hard], negatives)]

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    chosen = _search(anchors, candidates, shards, size, of_same_label).withColumn("positive", F.row_number().over(best))
    chosen = chosen.where(F.col("positive") <= positives).groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct("positive", F.col("vec_id").alias("id"), "score"))).alias("chosen")
    )
    asked = anchors.join(chosen.withColumnRenamed("anchor_id", "vec_id"), "vec_id").withColumn("positive_scores", F.col("chosen.score"))
    asked = materialize(asked)  # used for the search and for the positives' identifiers
    best = Window.partitionBy("anchor_id", "positive").orderBy(F.desc("score"), "vec_id")
    hard = _search(asked.drop("chosen"), candidates, shards, size, hard_ones).withColumn("rank", F.row_number().over(best))
    of_anchor = asked.select(F.col("vec_id").alias("anchor_id"), F.inline("chosen").alias("positive", "positive_id", "positive_score"))
    return hard.where(F.col("rank") <= negatives).join(of_anchor, ["anchor_id", "positive"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
