"""Jobs over the result topic, the archive, and message-quality reports of the snapshot topic.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airspace.functions.geo import FRANCE
from airspace.operators import archive, quality, results, summary
from airspace.operators.decode import ADDRESS_FIELDS, SUMMARY_FIELDS
from airspace.plans.messages import snapshots
from airspace.schema import MESSAGE_KEYS
from airspace.sources.tables import materialize, read_table, run_dir


def result_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per result record: first aircraft, plane-count line and fastest-plane line."""
    return results.monitor_report(read_table(spark, tables_dir, "result_messages"))


def result_batch_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot result recovered from values that packed several snapshots."""
    return results.split_batches(read_table(spark, tables_dir, "result_messages"))


def archive_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows parsed back into callsign list, count and fastest callsign."""
    return archive.parse_archive(read_table(spark, tables_dir, "planes_archive"))


def archive_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows whose count is missing, not a number, or disagrees with the names."""
    return archive.count_mismatches(read_table(spark, tables_dir, "planes_archive"))


def _archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.archive_rows(summary.summarise(snapshots(spark, tables_dir, SUMMARY_FIELDS), FRANCE)).select(
        *MESSAGE_KEYS, "row_key", "names", "number", "highest"
    )


def summary_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the summary of every well-formed snapshot message to an archive; the rows with their keys."""
    rows = materialize(_archive_rows(spark, tables_dir))
    archive.append_archive(rows, f"{run_dir(spark, 'summary_archive')}/archive")
    return rows


def archive_merge_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive after upserting the rows built from the snapshot topic, by row key."""
    path = f"{run_dir(spark, 'archive_merge_replays')}/archive"
    archive.append_archive(read_table(spark, tables_dir, "planes_archive"), path)
    return archive.merge_into_archive(spark, _archive_rows(spark, tables_dir), path)


def message_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, counts of messages by quality problem."""
    return quality.message_quality_report(read_table(spark, tables_dir, "snapshot_messages"))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that reached the broker more than a minute after their snapshot time."""
    return quality.late_messages(snapshots(spark, tables_dir, ADDRESS_FIELDS))


def unknown_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys in state objects beyond the fifteen known fields."""
    return quality.unknown_fields(read_table(spark, tables_dir, "snapshot_messages"))


def fastest_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of the worldwide fastest aircraft from one message to the next."""
    return quality.fastest_changes(summary.summarise(snapshots(spark, tables_dir, SUMMARY_FIELDS), FRANCE))


def snapshot_dedup_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship summary over first deliveries only, with the number of copies."""
    return quality.first_deliveries(read_table(spark, tables_dir, "snapshot_messages"))
