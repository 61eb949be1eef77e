"""Hourly occupancy of a box, kept up to date load by load, with a record of every revision.

A store folder holds the loaded states (``states``, by load and day of the snapshot), the current figures of
each hour (``hours``, a version for each load) and what each load changed (``revisions``). A load only opens
the days that it has states of. All it writes carries its own number, so running it again replaces the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspace.functions.checks import utc_hour_start
from airspace.operators.history import distinct_states, snapshot_box_counts
from airspace.sources.keyed import KeyedTable, read_epochs, write_epoch

STATES_SCHEMA = "snapshot_id BIGINT, pos INT, snapshot_ts BIGINT, latitude DOUBLE, longitude DOUBLE, day INT"
HOURS_SCHEMA = "hour_start TIMESTAMP, revision INT, snapshots BIGINT, flights BIGINT, max_flight_count BIGINT"
DAY_S = 86400


def add_load(states: DataFrame, store_dir: str, load: int) -> None:
    """Take in the states of load number ``load`` and revise the hours whose figures they change.

    Loads come in ascending order. States that an earlier load brought change nothing, and neither does running
    a load again.
    """
    spark = states.sparkSession
    day = F.floor(F.col("snapshot_ts") / DAY_S).cast("int").alias("day")
    fresh = distinct_states(states).select("snapshot_id", "pos", "snapshot_ts", "latitude", "longitude", day)
    written = f"{store_dir}/states/epoch={load}"
    fresh.hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(written)

    days = [r.day for r in spark.read.schema(STATES_SCHEMA).parquet(written).select("day").distinct().collect()]
    loaded = read_epochs(spark, f"{store_dir}/states", STATES_SCHEMA, with_epoch=True)
    counts = snapshot_box_counts(loaded.where((F.col("epoch") <= load) & F.col("day").isin(days)))
    figures = counts.groupBy(utc_hour_start(F.col("snapshot_ts")).alias("hour_start")).agg(
        F.count("*").alias("snapshots"), F.sum("flight_count").alias("flights"), F.max("flight_count").alias("max_flight_count")
    )

    hours = KeyedTable(f"{store_dir}/hours", HOURS_SCHEMA, ["hour_start"])
    before = hours.previous(spark, load)
    names = ["snapshots", "flights", "max_flight_count"]  # with as many snapshots, averages differ where sums do
    old = before.select("hour_start", "revision", F.struct(*names).alias("old"))
    changed = figures.join(old, "hour_start", "left").where(~F.struct(*names).eqNullSafe(F.col("old")))
    revised = changed.select("hour_start", F.coalesce(F.col("revision") + 1, F.lit(0)).alias("revision"), *names)
    write_epoch(revised, f"{store_dir}/revisions", load)

    revised = spark.read.schema(HOURS_SCHEMA).parquet(f"{store_dir}/revisions/epoch={load}")
    hours.commit(spark, before.join(revised, "hour_start", "left_anti").unionByName(revised), load)


def add_daily_loads(states: DataFrame, store_dir: str) -> None:
    """Take in ``states`` as one load for each UTC day of ``ingested_at``, numbered by days since 1970."""
    day = F.floor(F.unix_seconds("ingested_at") / DAY_S).alias("day")
    for load in sorted(r.day for r in states.select(day).distinct().collect()):
        start, end = (F.timestamp_seconds(F.lit(x * DAY_S)) for x in (load, load + 1))
        add_load(states.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < end)), store_dir, load)


def read_revisions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every revision of every hour, with the day of the load that made it."""
    return read_epochs(spark, f"{store_dir}/revisions", HOURS_SCHEMA, with_epoch=True).select(
        "hour_start",
        F.date_from_unix_date(F.col("epoch").cast("int")).alias("load_day"),
        "revision",
        "snapshots",
        (F.col("flights") / F.col("snapshots")).alias("avg_flight_count"),
        "max_flight_count",
    )
