"""Data-quality reports over snapshot messages: malformed values, repeats, lateness, drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspace.operators.decode import ADDRESS_FIELDS, SUMMARY_FIELDS, decode_snapshots, state_object_keys
from airspace.operators.sequence import cluster, with_previous
from airspace.sources.tables import materialize
from airspace.functions.geo import FRANCE, Box
from airspace.operators.summary import box_flights, fastest
from airspace.schema import MESSAGE_KEYS, STATE_FIELD_NAMES


def value_digest() -> F.Column:
    """SHA-256 of the value bytes: repeated sends are grouped by this digest, so the (large)
    values themselves never cross a shuffle."""
    return F.sha2(F.col("value"), 256)


def message_quality_report(messages: DataFrame) -> DataFrame:
    """Per topic: messages, malformed, empty, missing timestamp, states as text, and repeats.

    A repeat is a record whose value bytes equal those of an earlier record (smaller partition,
    offset) of the same topic: per topic and digest, every record but the first. Records with
    equal bytes decode alike, so the flags are counted per (topic, digest) group and then summed
    per topic, all in one pass over the topic.
    """
    decoded = decode_snapshots(
        messages.withColumn("digest", value_digest()), extra=["digest"], fields=ADDRESS_FIELDS
    )
    wf = ~F.col("is_malformed")
    groups = decoded.groupBy("topic", "digest").agg(
        F.count("*").cast("long").alias("n"),
        F.sum(F.col("is_malformed").cast("long")).alias("malformed"),
        F.sum((wf & (F.col("state_count") == 0)).cast("long")).alias("empty"),
        F.sum((wf & F.col("snapshot_ts").isNull()).cast("long")).alias("no_timestamp"),
        F.sum((wf & F.col("states_as_text")).cast("long")).alias("states_as_text"),
    )
    return groups.groupBy("topic").agg(
        F.sum("n").cast("long").alias("messages"),
        F.sum("malformed").cast("long").alias("malformed"),
        F.sum("empty").cast("long").alias("empty"),
        F.sum("no_timestamp").cast("long").alias("no_timestamp"),
        F.sum("states_as_text").cast("long").alias("states_as_text"),
        F.sum(F.col("n") - 1).cast("long").alias("repeats"),
    )


def late_messages(snapshots: DataFrame, max_delay_s: float = 60.0, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """Well-formed messages that reached the broker more than ``max_delay_s`` after their snapshot."""
    lateness = F.unix_micros("broker_ts") / F.lit(1_000_000.0) - F.col("snapshot_ts")
    return (
        snapshots.where(~F.col("is_malformed") & F.col("snapshot_ts").isNotNull())
        .select(*keys, "snapshot_ts", F.col("broker_ts"), lateness.alias("lateness_s"))
        .where(F.col("lateness_s") > max_delay_s)
    )


def unknown_fields(messages: DataFrame, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """Keys in state objects beyond the fifteen known fields: states and messages holding each."""
    keys = list(keys)
    decoded = decode_snapshots(messages, keys, extra=["text"], fields=ADDRESS_FIELDS)
    known = F.array(*[F.lit(n) for n in STATE_FIELD_NAMES])
    per_state = decoded.where(~F.col("is_malformed")).select(
        *keys, F.explode(state_object_keys(F.col("text"))).alias("fields")
    )
    hits = per_state.select(*keys, F.explode(F.array_except("fields", known)).alias("field"))
    return hits.groupBy("field").agg(
        F.count("*").cast("long").alias("states"),
        F.countDistinct(*keys).cast("long").alias("messages"),
    )


def fastest_changes(summaries: DataFrame, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """Changes of the worldwide fastest callsign (trimmed of spaces) from one message to the next.

    Messages are ordered by snapshot time, then topic, partition and offset; the sequence is
    bucketed by day so it is never gathered into one task.
    """
    keys = list(keys)
    order = ["snapshot_ts", *keys]
    seq = summaries.where(F.col("snapshot_ts").isNotNull() & F.col("fastest_callsign").isNotNull()).select(
        *order, F.trim(F.col("fastest_callsign")).alias("current"), F.floor(F.col("snapshot_ts") / 86400).alias("day")
    )
    prev = with_previous(materialize(cluster(seq, [], "day")), [], order, ["current"], "day", "prev")
    changed = prev.where(F.col("prev").isNull() | (F.col("prev.current") != F.col("current")))
    return changed.select(*keys, "snapshot_ts", F.col("prev.current").alias("previous"), "current")


def first_deliveries(messages: DataFrame, box: Box = FRANCE, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """Summaries of the first delivery of each distinct value, with the number of copies.

    Every message is decoded and summarised where it is read; only the small summary rows and
    a digest of the value are grouped, by digest, and the copy with the earliest broker time
    (then smallest topic, partition, offset) is kept. Malformed values give no row.
    """
    keys = list(keys)
    decoded = decode_snapshots(
        messages.withColumn("digest", value_digest()), keys, extra=["digest"], fields=SUMMARY_FIELDS
    )
    flights = box_flights(F.col("states"), box)
    top = fastest(F.col("states"))
    rows = decoded.select(
        "digest",
        F.struct("broker_ts", *keys).alias("order"),
        F.struct(
            *keys,
            "is_malformed",
            "snapshot_ts",
            F.size(flights).cast("long").alias("flight_count"),
            top["callsign"].alias("fastest_callsign"),
            top["velocity"].alias("fastest_velocity"),
        ).alias("s"),
    )
    groups = rows.groupBy("digest").agg(
        F.min_by("s", "order").alias("first"), F.count("*").cast("long").alias("copies")
    )
    cols = [*keys, "snapshot_ts", "flight_count", "fastest_callsign", "fastest_velocity"]
    return groups.where(~F.col("first.is_malformed")).select(
        *[F.col(f"first.{c}").alias(c) for c in cols], "copies"
    )
