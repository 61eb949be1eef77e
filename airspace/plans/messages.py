"""Jobs over the snapshot topic: decode, summarise, flatten and rank per message.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds one Parquet dataset per table,
and returns a DataFrame. Message keys are ``topic, partition, offset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspace.functions.geo import FRANCE
from airspace.operators import decode, summary
from airspace.schema import MESSAGE_KEYS
from airspace.sources.tables import read_table, run_dir


def snapshots(spark: SparkSession, tables_dir: str, fields=decode.STATE_FIELD_NAMES) -> DataFrame:
    """Every snapshot message decoded, malformed ones flagged; ``fields`` are the state fields
    the job reads (all by default)."""
    return decode.decode_snapshots(read_table(spark, tables_dir, "snapshot_messages"), fields=fields)


def snapshot_decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write decoded snapshots and malformed messages to a table each; one row per message of both."""
    base = run_dir(spark, "snapshot_decode_quarantine")
    decode.write_snapshot_tables(snapshots(spark, tables_dir), f"{base}/snapshots", f"{base}/quarantine")
    good = spark.read.parquet(f"{base}/snapshots").withColumns({"is_malformed": F.lit(False), "raw_value": F.lit(None).cast("string")})
    bad = spark.read.parquet(f"{base}/quarantine").withColumns(
        {"is_malformed": F.lit(True), "snapshot_ts": F.lit(None).cast("bigint"), "state_count": F.lit(None).cast("int")}
    )
    columns = [*MESSAGE_KEYS, "snapshot_ts", "is_malformed", "state_count", "raw_value"]
    return good.select(*columns).union(bad.select(*columns))


def snapshot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: FRANCE box count and the fastest aircraft of the whole snapshot, per message."""
    return summary.summarise(snapshots(spark, tables_dir, decode.SUMMARY_FIELDS), FRANCE).select(
        *MESSAGE_KEYS,
        "snapshot_ts",
        "flight_count",
        "fastest_callsign",
        "fastest_velocity",
        "first_flight_callsign",
    )


def states_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per state in list order; an empty snapshot keeps one all-null row."""
    flat = decode.flatten_states(decode.well_formed(snapshots(spark, tables_dir)), keep_empty=True)
    return flat.select(
        *MESSAGE_KEYS,
        "snapshot_ts",
        F.col("pos").cast("int").alias("pos"),
        "icao24",
        "callsign",
        "originCountry",
        "latitude",
        "longitude",
        "velocity",
        "heading",
        "verticalRate",
        "baroAltitude",
        "geoAltitude",
        "lastContact",
        "lastPositionUpdate",
        "squawk",
        "positionSource",
        "serials",
    )


def callsign_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Callsigns of the aircraft inside the FRANCE box, per message, in list order."""
    return summary.callsign_project(snapshots(spark, tables_dir, decode.SUMMARY_FIELDS), FRANCE)


def fastest_in_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fastest aircraft among those inside the FRANCE box, per message."""
    return summary.fastest_in_region(snapshots(spark, tables_dir, decode.SUMMARY_FIELDS), FRANCE)


def fastest_top_k(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The three fastest aircraft of each message."""
    return summary.fastest_top_k(snapshots(spark, tables_dir, decode.SUMMARY_FIELDS), k)


def multi_box_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft count in every named geofence for every message, zeros included."""
    boxes = read_table(spark, tables_dir, "geofences")
    return summary.per_box(snapshots(spark, tables_dir, ("longitude", "latitude")), boxes).select(
        *MESSAGE_KEYS, "geofence", "flight_count"
    )


def multi_box_fastest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fastest aircraft inside each named geofence for every message."""
    boxes = read_table(spark, tables_dir, "geofences")
    return summary.per_box(snapshots(spark, tables_dir, decode.SUMMARY_FIELDS), boxes).select(
        *MESSAGE_KEYS, "geofence", "fastest_callsign", "fastest_velocity"
    )


def duplicate_aircraft_in_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transponder addresses listed more than once inside one message.

    States are flattened and counted per (message, address) with partial aggregation, so a
    message with thousands of states is spread over the shuffle rather than scanned pairwise.
    """
    flat = decode.flatten_states(
        decode.well_formed(snapshots(spark, tables_dir, decode.ADDRESS_FIELDS)), keep_empty=False
    )
    per = flat.where(F.col("icao24").isNotNull()).groupBy(*MESSAGE_KEYS, "icao24").agg(
        F.count("*").cast("long").alias("occurrences"), F.min("pos").cast("int").alias("first_pos")
    )
    return per.where(F.col("occurrences") >= 2)
