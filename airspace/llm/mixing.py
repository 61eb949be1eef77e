"""Mix sources to target weights by weighted fair queueing.

Every source's documents stand in a shuffled queue of their own, repeated as often as allowed. A
document's virtual finish time is the source's cumulative size up to it, divided by the source's
target, so all sources reach time 1 with their targets met. The mix is all documents in order of
that time, cut off where the total budget is spent.

No task ever holds a whole source: running sums are taken within slices of the shuffled order, and
the slices' totals are summed up separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_repeats: int) -> DataFrame:
    """Target per source from ``source, source_size``: a share of all sizes, dealt out by weight.

    Sources in order of code point, null last, take ``weights`` in turn. A target stops at
    ``most_repeats`` times the source's size; the excess goes to the others by weight, until none is
    above. Sources that fill up first are those with the least room per weight, so one pass over them
    in that order finds all that are full.
    """
    in_turn = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = F.row_number().over(in_turn) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    weighed = sizes.withColumn("weight", weight).withColumn("room", F.col("source_size") * float(most_repeats))
    left_budget = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("ratio", F.col("room") / F.col("weight")).withColumn("level", left_budget / left_weight)
    # The first source that isn't full sets the level for all after it; theirs are lower, also where ratios tie.
    open_level = F.max(F.when(F.col("ratio") > F.col("level"), F.col("level"))).over(everything)
    return levels.withColumn("open_level", open_level).select(
        "source", "source_size", F.least("room", F.col("open_level") * F.col("weight")).alias("target")
    )


def _with_running_total(rows: DataFrame, value: str, totals: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Add ``total``: the sum of ``value`` up to and including each row, ``order`` deciding in a slice.

    The last of ``keys`` is the slice; ``totals`` has for each of them the sum of the slices before it
    as ``base``, and any further columns to add to its rows.
    """
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    own = totals.withColumnsRenamed({k: f"__{k}" for k in keys})
    joined = rows.join(own, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]).drop(*(f"__{k}" for k in keys))
    return joined.withColumn("total", F.col("base") + F.sum(value).over(within)).drop("base")


def _sum_before(value: str, *groups: str) -> Column:
    window = Window.partitionBy(*groups).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def mix_sources(
    sizes: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: int = 2,
    seed: int = 0,
    row: str | None = None,
) -> DataFrame:
    """Queue ``sizes`` (``doc_id, source, size``) and tell what the mix takes.

    Returns one row per document and repeat, ``repeat`` counting from 0, with ``source, size,
    source_size, target, finish`` and ``taken``. Sorting the taken rows by ``finish`` gives the mix in
    order. The shuffle depends on the seed and the identifier alone, so reruns agree. A null size
    counts as 0; documents of size 0 are taken along with their neighbours and add nothing. Where
    identifiers are missing or repeated, ``row`` names a column that tells the rows apart; it is kept.
    """
    own_row = [row] if row else []
    queue = sizes.select(
        "doc_id", "source", F.coalesce("size", F.lit(0)).alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("shuffle"), *own_row
    ).withColumn("slice", F.shiftrightunsigned("shuffle", 52).cast("int"))
    queue = queue.withColumn("shuffle", F.shiftleft("shuffle", 12))  # what is left decides within a slice
    parts = queue.groupBy("source", "slice").agg(F.sum("size").alias("part"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part").alias("source_size")), weights, share, most_repeats)
    own = targets.withColumnRenamed("source", "__source")
    bases = parts.join(own, F.col("source").eqNullSafe(F.col("__source"))).select("source", "slice", "source_size", "target", _sum_before("part", "source").alias("base"))
    queued = _with_running_total(queue, "size", bases, ["source", "slice"], ["shuffle", "doc_id", *own_row])
    copies = queued.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
    # A document counts at its middle, so that a source misses its target by half a document at most.
    middle = F.col("total") - F.col("size") / 2 + F.col("repeat") * F.col("source_size")
    timed = copies.select(
        "doc_id", "source", "size", "source_size", "target", "repeat", "shuffle", *own_row,
        F.when(F.col("target") > 0, middle / F.col("target")).otherwise(F.lit(0.0)).alias("finish"),
    ).withColumn("slice", (F.col("finish") / (F.col("finish") + 1) * SLICES).cast("int"))  # late times, too, spread out
    spent = timed.groupBy("slice").agg(F.sum("size").alias("part")).select("slice", _sum_before("part").alias("base"))
    budget = targets.agg(F.sum("target").alias("budget"))
    mixed = _with_running_total(timed, "size", spent.join(budget), ["slice"], ["finish", "shuffle", "doc_id", *own_row, "repeat"])
    return mixed.select(
        "doc_id", "source", "size", "source_size", "target", "repeat", "finish", *own_row,
        (F.col("total") - F.col("size") / 2 <= F.col("budget")).alias("taken"),
    )
