"""Audits of stored and published data against the snapshot messages they were made from.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspace.operators import audit
from airspace.schema import MESSAGE_KEYS
from airspace.sources.tables import read_table


def state_history_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat state history rebuilt from the snapshot topic, each message delivered once."""
    return audit.state_history(read_table(spark, tables_dir, "snapshot_messages")).select(
        *MESSAGE_KEYS, "received_at", "snapshot_ts", F.col("pos").cast("int").alias("pos"), "icao24", "callsign",
        "originCountry", "latitude", "longitude", "velocity", "heading", "verticalRate", "baroAltitude", "geoAltitude",
        "lastContact", "lastPositionUpdate", "squawk", "positionSource", "serials",
    )


def state_store_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States of the relay's store that are missing, extra or changed against its snapshot messages."""
    return audit.audit_state_store(read_table(spark, tables_dir, "relay_snapshots"), read_table(spark, tables_dir, "relay_states"))


def published_result_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does every snapshot message of the relay have one published result that says what it holds?"""
    return audit.audit_published_results(read_table(spark, tables_dir, "relay_snapshots"), read_table(spark, tables_dir, "relay_results"))
