"""The individual steps of the snapshot pipeline, each runnable as a job over the tables.

These expose the building blocks (decode, filter, count, rank, encode, parse) one at a time,
so each can be inspected or reused on its own. Each takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspace.functions.checks import valid_velocity
from airspace.functions.geo import FRANCE, positioned
from airspace.operators import archive, decode, results, summary
from airspace.plans.messages import snapshots
from airspace.schema import MESSAGE_KEYS
from airspace.sources.tables import read_table, run_dir
from airspace.sources.topics import message_value as _message_value


def _summaries(spark: SparkSession, tables_dir: str, fields=decode.STATE_FIELD_NAMES) -> DataFrame:
    return summary.summarise(snapshots(spark, tables_dir, fields), FRANCE)


def state_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored state rows reduced to their keys and the fifteen message fields."""
    return decode.project_states(read_table(spark, tables_dir, "state_vectors"))


def message_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot-topic records without their key, the value as text."""
    return _message_value(read_table(spark, tables_dir, "snapshot_messages"))


def snapshot_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded snapshots with their typed, ordered state lists."""
    return snapshots(spark, tables_dir).select(
        *MESSAGE_KEYS, "snapshot_ts", "is_malformed", "states_as_text", "state_count", "states"
    )


def numeric_coerce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, the coordinates and speed after reading numbers or numeric text."""
    flat = decode.flatten_states(decode.well_formed(snapshots(spark, tables_dir)), keep_empty=False)
    return flat.select(*MESSAGE_KEYS, "pos", "latitude", "longitude", "velocity")


def has_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States with both coordinates present and not NaN."""
    flat = decode.flatten_states(decode.well_formed(snapshots(spark, tables_dir)), keep_empty=False)
    return flat.where(positioned(F.col("latitude"), F.col("longitude"))).select(
        *MESSAGE_KEYS, "pos", "icao24", "callsign", "latitude", "longitude"
    )


def moving_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States that can compete for fastest: velocity present, not NaN and above 0."""
    flat = decode.flatten_states(decode.well_formed(snapshots(spark, tables_dir)), keep_empty=False)
    return flat.where(valid_velocity(F.col("velocity"))).select(*MESSAGE_KEYS, "pos", "callsign", "velocity")


def geofence_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, the list of states inside the FRANCE box, in order."""
    return _summaries(spark, tables_dir).select(*MESSAGE_KEYS, "flights")


def geofence_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, the number of states inside the FRANCE box."""
    return _summaries(spark, tables_dir, decode.SUMMARY_FIELDS).select(*MESSAGE_KEYS, "flight_count")


def fastest_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, the fastest moving aircraft of the whole snapshot."""
    return _summaries(spark, tables_dir, decode.SUMMARY_FIELDS).select(
        *MESSAGE_KEYS, "fastest_callsign", "fastest_velocity"
    )


def first_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, the first in-box aircraft as JSON, null when none."""
    return _summaries(spark, tables_dir).select(
        *MESSAGE_KEYS, F.to_json(F.get(F.col("flights"), 0)).alias("first_flight")
    )


def snapshot_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored states gathered into one ordered list per snapshot."""
    return decode.assemble_snapshots(read_table(spark, tables_dir, "state_vectors").repartition("snapshot_id"))


def snapshot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed messages re-encoded from their decoded states (null fields left out)."""
    snaps = decode.well_formed(snapshots(spark, tables_dir))
    return snaps.select(*MESSAGE_KEYS, decode.encode_snapshot(F.col("snapshot_ts"), F.col("states")).alias("value"))


def result_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flights, count and fastest lists of each message as three ordered records."""
    return results.result_sections(_summaries(spark, tables_dir))


def result_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bracketed result text of each well-formed message."""
    s = _summaries(spark, tables_dir)
    return s.select(
        *MESSAGE_KEYS,
        results.encode_result(F.col("flights"), F.col("flight_count"), F.col("fastest_callsign")).alias("value"),
    )


def result_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result-topic values split into flights text, count and fastest text."""
    return results.decode_results(read_table(spark, tables_dir, "result_messages"))


def result_flights_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight object of every valid result, as text and parsed."""
    return results.result_flights(read_table(spark, tables_dir, "result_messages"))


def callsign_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fastest callsign of each valid result with all spaces and brackets removed."""
    dec = results.decode_results(read_table(spark, tables_dir, "result_messages"))
    return dec.where(~F.col("is_malformed")).select(
        *MESSAGE_KEYS, results.clean_callsign(F.col("fastest_text")).alias("fastest_callsign")
    )


def names_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-box callsigns of each message rendered as ``{a,b,c}``."""
    s = _summaries(spark, tables_dir, decode.SUMMARY_FIELDS)
    return s.select(*MESSAGE_KEYS, archive.names_text(F.transform("flights", lambda x: x["callsign"])).alias("names"))


def archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows (key, names, count, fastest) for every well-formed message."""
    return archive.archive_rows(_summaries(spark, tables_dir, decode.SUMMARY_FIELDS)).select(
        "row_key", "names", "number", "highest"
    )


def archive_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the archive rows to a new archive table under the shared folder and read it back."""
    path = f"{run_dir(spark, 'archive_sink')}/planes"
    archive.append_archive(archive_rows(spark, tables_dir), path)
    return archive.read_archive(spark, path)
