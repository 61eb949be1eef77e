"""Exact top-k search by inner product with score bounds (MaxScore).

Every dimension is a term whose postings are all candidates of a shard. For a query, terms are ordered
by the most that they can add to a score there. The essential ones are summed up for all candidates;
the others can't lift a score over the k-th best found so far by themselves, so they are looked up one
by one and only for candidates that may still reach it. Each shard gives its k best per query, and a
closing ranking merges the shards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SEED_ROWS = 512


def _matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Rows of integers, zeros standing for dimensions that a vector lacks."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), dimensions), dtype=np.int64)
    out[np.arange(dimensions) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def best_candidates(query: np.ndarray, terms: np.ndarray, least: np.ndarray, most: np.ndarray, barred: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns of ``terms`` that may be among the k best, and their full scores.

    ``least`` and ``most`` bound each term's values; column ``barred`` (-1: none) takes no part.
    """
    bounds = np.maximum(query * least, query * most)
    order = np.argsort(-bounds)
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # what the terms from each one on can add
    seed = np.delete(query @ terms[:, :_SEED_ROWS], [barred] if 0 <= barred < _SEED_ROWS else [])
    bar = np.partition(seed, -k)[-k] if len(seed) >= k else -np.inf
    essential = int(np.argmax(rest <= bar)) if (rest <= bar).any() else len(query)
    scores = query[order[:essential]] @ terms[order[:essential]]
    alive = np.flatnonzero((scores + rest[essential] >= bar) & (np.arange(terms.shape[1]) != barred))
    scores = scores[alive]
    for place in range(essential, len(query)):
        scores = scores + query[order[place]] * terms[order[place], alive]
        still = scores + rest[place + 1] >= bar
        alive, scores = alive[still], scores[still]
    return alive, scores


def top_k(queries: DataFrame, candidates: DataFrame, k: int, shard_rows: int = 8192, query_rows: int = 4096) -> DataFrame:
    """The ``k`` highest inner products of each query vector with the candidates.

    Both frames have ``vec_id`` and ``vector``, an array of integers; a candidate with the query's own
    identifier takes no part. Returns ``query_id, rank, vec_id, score``, ranks from 1 and ties to the
    smaller identifier. Missing dimensions count as 0, null elements too; rows without identifier or
    vector take no part. Blocks of queries meet shards of candidates, so no task holds all of either.
    """
    queries, candidates = (
        x.select(F.col("vec_id").cast("long"), F.transform("vector", lambda v: F.coalesce(v.cast("long"), F.lit(0).cast("long"))).alias("vector"))
        .where("vec_id is not null and vector is not null")
        for x in (queries, candidates)
    )
    shards = max(1, math.ceil(candidates.count() / shard_rows))
    groups = max(1, math.ceil(queries.count() / query_rows))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        )

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if asked.num_rows and held.num_rows:
            size = max(len(v) for t in (asked, held) for v in t["vector"])
            rows, terms = _matrix(asked["vector"], size), np.ascontiguousarray(_matrix(held["vector"], size).T)
            largest = float(np.abs(rows).max(initial=0)) * float(np.abs(terms).max(initial=0)) * size
            if largest < 2**52:  # then floating-point sums are exact, and faster
                rows, terms = rows.astype(np.float64), terms.astype(np.float64)
            ids, least, most = held["vec_id"].to_numpy(), terms.min(axis=1, initial=0), terms.max(axis=1, initial=0)
            place = {x: at for at, x in enumerate(ids.tolist())}
            for query_id, query in zip(asked["vec_id"].to_pylist(), rows):
                found, scores = best_candidates(query, terms, least, most, place.get(query_id, -1), k)
                first = np.lexsort((ids[found], -scores))[:k]
                out["query_id"].append(np.full(len(first), query_id))
                out["vec_id"].append(ids[found[first]])
                out["score"].append(scores[first].astype(np.int64))
        return pa.table({name: pa.array(np.concatenate(x) if x else [], pa.int64()) for name, x in out.items()})

    found = (
        dealt(queries, "block", groups, "shard", shards)
        .groupBy("shard", "block")
        .cogroup(dealt(candidates, "shard", shards, "block", groups).groupBy("shard", "block"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
