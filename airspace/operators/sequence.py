"""Ordered-sequence steps that stay balanced when one key holds a large share of the rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. One transponder address
is shared by many aircraft and can hold a large share of all rows, so these helpers partition by
the key *and* a time bucket, then stitch bucket boundaries together through small per-bucket
summaries (one row per key and bucket). The same helpers with no key give a global order without
moving the whole table into one partition.

The bucket is a column of the input (typically the hour or day of a timestamp) that must be
non-decreasing along the order. Keeping it as a named column lets consecutive steps reuse one
``(key, bucket)`` partitioning: the row-level windows, the per-bucket summaries and the joins
back all run on that partitioning, and only the small summaries move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def _bucket_window(keys: Sequence[str], bucket: str):
    return Window.partitionBy(*keys).orderBy(bucket) if keys else Window.orderBy(bucket)


def cluster(df: DataFrame, keys: Sequence[str], bucket: str, distinct_on: Sequence[str] = ()) -> DataFrame:
    """Hash-partition by ``(keys, bucket)`` once, optionally dropping copies of ``distinct_on``.

    Copies of one row share its key and bucket, so de-duplication runs on this partitioning
    without a shuffle of its own, and the sequence steps below reuse it.
    """
    out = df.repartition(*keys, bucket)
    if distinct_on:
        out = out.dropDuplicates([*keys, bucket, *distinct_on])
    return out


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: str,
    name: str = "prev",
) -> DataFrame:
    """Add struct column ``name`` with the ``carry`` columns of the previous row of the same keys.

    Rows are ordered by ``order`` (ascending, a total order within a key). The first row of a
    key gets null.
    """
    keys, order = list(keys), list(order)
    part = [*keys, bucket]
    row = F.struct(*[F.col(c) for c in carry])
    w = Window.partitionBy(*part).orderBy(*order)
    inner = df.withColumn("_seq_rn", F.row_number().over(w)).withColumn("_seq_lag", F.lag(row).over(w))

    # Summaries come from the input, which is already partitioned by (keys, bucket): no shuffle,
    # and the row-level window is evaluated once.
    last = df.groupBy(*part).agg(F.max_by(row, _order_struct(order)).alias("_seq_last"))
    edge = last.select(*part, F.lag("_seq_last").over(_bucket_window(keys, bucket)).alias("_seq_edge"))

    joined = inner.join(edge, on=part, how="left")
    return joined.withColumn(
        name, F.when(F.col("_seq_rn") == 1, F.col("_seq_edge")).otherwise(F.col("_seq_lag"))
    ).drop("_seq_rn", "_seq_lag", "_seq_edge")


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    bucket: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the running total of ``value`` over rows of the same keys up to this row.

    Totals within a (key, bucket) partition are offset by the sum of all earlier buckets of the
    key, read from per-bucket totals.
    """
    keys, order = list(keys), list(order)
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valued = df.withColumn("_seq_v", value)
    inner = valued.withColumn("_seq_in", F.sum("_seq_v").over(w))

    totals = valued.groupBy(*part).agg(F.sum("_seq_v").alias("_seq_t"))
    before = _bucket_window(keys, bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, F.coalesce(F.sum("_seq_t").over(before), F.lit(0)).alias("_seq_off"))

    joined = inner.join(offsets, on=part, how="left")
    return joined.withColumn(name, F.col("_seq_off") + F.col("_seq_in")).drop("_seq_v", "_seq_in", "_seq_off")


def with_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: str,
    starts_run,
    name: str = "run",
) -> DataFrame:
    """Number runs of rows per key: a run starts at a key's first row and wherever
    ``starts_run(prev, cur)`` is true, both structs of the ``carry`` columns.

    Adds ``name`` (1-based run number), ``<name>_start`` (whether the row starts a run) and
    ``prev`` (the previous row's ``carry``). One pass of windows per (key, bucket) partition
    finds the changes inside each bucket; a summary per (key, bucket) holding its first row,
    last row and number of inner changes decides the first row of each bucket and the run
    offset from all earlier buckets; the summary is joined back once.
    """
    keys, order = list(keys), list(order)
    part = [*keys, bucket]
    cur = F.struct(*[F.col(c) for c in carry])
    w = Window.partitionBy(*part).orderBy(*order)
    inner = df.withColumn("_seq_rn", F.row_number().over(w)).withColumn("_seq_lag", F.lag(cur).over(w))
    inner = inner.withColumn(
        "_seq_inner", F.when(F.col("_seq_rn") > 1, starts_run(F.col("_seq_lag"), cur).cast("long")).otherwise(0)
    )
    ordering = _order_struct(order)
    summary = inner.groupBy(*part).agg(
        F.min_by(cur, ordering).alias("_seq_first"),
        F.max_by(cur, ordering).alias("_seq_last"),
        F.sum("_seq_inner").alias("_seq_changes"),
    )
    wb = _bucket_window(keys, bucket)
    summary = summary.withColumn("_seq_edge", F.lag("_seq_last").over(wb)).withColumn(
        "_seq_first_flag",
        F.when(F.col("_seq_edge").isNull(), F.lit(1)).otherwise(
            starts_run(F.col("_seq_edge"), F.col("_seq_first")).cast("long")
        ),
    )
    summary = summary.withColumn(
        "_seq_off",
        F.coalesce(
            F.sum(F.col("_seq_first_flag") + F.col("_seq_changes")).over(
                wb.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(*part, "_seq_edge", "_seq_first_flag", "_seq_off")

    joined = inner.join(summary, on=part, how="left")
    first = F.col("_seq_rn") == 1
    flag = F.when(first, F.col("_seq_first_flag")).otherwise(F.col("_seq_inner"))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumn("_seq_flag", flag).withColumn(
        name, F.col("_seq_off") + F.sum("_seq_flag").over(running)
    )
    return out.withColumn(f"{name}_start", F.col("_seq_flag") == 1).withColumn(
        "prev", F.when(first, F.col("_seq_edge")).otherwise(F.col("_seq_lag"))
    ).drop("_seq_rn", "_seq_lag", "_seq_inner", "_seq_edge", "_seq_first_flag", "_seq_off", "_seq_flag")


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    bucket: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the largest ``value`` over the *earlier* rows of the same keys (null for the
    first row), combining a within-bucket window with the maxima of earlier buckets."""
    keys, order = list(keys), list(order)
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    valued = df.withColumn("_seq_v", value)
    inner = valued.withColumn("_seq_in", F.max("_seq_v").over(w))

    maxima = valued.groupBy(*part).agg(F.max("_seq_v").alias("_seq_m"))
    before = _bucket_window(keys, bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = maxima.select(*part, F.max("_seq_m").over(before).alias("_seq_prior"))

    joined = inner.join(offsets, on=part, how="left")
    return joined.withColumn(name, F.greatest(F.col("_seq_in"), F.col("_seq_prior"))).drop(
        "_seq_v", "_seq_in", "_seq_prior"
    )


def with_global_rank(df: DataFrame, order: Sequence[str], bucket: str, name: str = "rank") -> DataFrame:
    """Add a 1-based rank in ``order`` over the whole frame (a total order is required)."""
    return with_running_sum(df, [], order, F.lit(1).cast("long"), bucket, name)


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, width: float, ties: Sequence[str], name: str
) -> DataFrame:
    """The median of ``value`` for each group of ``keys`` as column ``name``; of an even number, the middle two's mean.

    Rows are ranked in buckets ``width`` wide, so no task holds a whole group. ``ties`` orders equal values.
    """
    keys = list(keys)
    dealt = df.select(*keys, value, *ties, F.floor(F.col(value) / width).alias("_med_b"))
    ranked = with_running_sum(dealt, keys, [value, *ties], F.lit(1), "_med_b", "_med_r")
    counted = ranked.join(df.groupBy(*keys).agg(F.count(value).alias("_med_n")), keys)
    middle = F.col("_med_r").isin(F.floor((F.col("_med_n") + 1) / 2), F.floor(F.col("_med_n") / 2) + 1)
    return counted.where(middle).groupBy(*keys).agg(F.avg(value).alias(name))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread: Column,
    rank_name: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, in two rounds.

    The first round ranks within (group, spread) and keeps k rows each, so a large group is cut
    down by many tasks; the second ranks the at most k rows per spread value of each group.
    ``order`` must be a total order within a group.
    """
    group = list(group)
    w1 = Window.partitionBy(*group, spread).orderBy(*order)
    first = df.withColumn("_topk_r", F.row_number().over(w1)).where(F.col("_topk_r") <= k).drop("_topk_r")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return first.withColumn(rank_name, F.row_number().over(w2).cast("int")).where(F.col(rank_name) <= k)
