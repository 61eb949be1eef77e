"""Structured Streaming jobs over topic records (Kafka or Parquet files of the same shape).

Every job takes a streaming DataFrame of topic records, sink folders and a checkpoint folder,
and returns the started ``StreamingQuery``. The transformations are the batch operators of
``airspace.operators``; only sinks, state and triggers are streaming-specific.

Triggers: ``"available_now"`` processes what has arrived and stops; a number is a
processing-time interval in seconds (the analysis job runs every 2 seconds by default).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airspace.functions.geo import FRANCE, Box
from airspace.operators.decode import ADDRESS_FIELDS, decode_snapshots, flatten_states
from airspace.operators.quality import value_digest
from airspace.operators.results import encode_result, monitor_report
from airspace.operators.summary import box_flights, summarise
from airspace.schema import MESSAGE_KEYS
from airspace.operators.sequence import cluster, with_running_max, with_running_sum
from airspace.sources.keyed import (
    CHANGES,
    compact_changelog,
    latest_per_key,
    read_changelog,
    read_epochs,
    write_epoch,
)
from airspace.sources.tables import materialize
from airspace.sources.topics import MESSAGE_KEY, RESULT_TOPIC, SNAPSHOT_TOPICS, topic_records, write_topic

# Analysis micro-batch interval, in seconds.
ANALYSIS_TRIGGER_S = 2
# State is kept this long behind the watermark.
LATE_TOLERANCE = "3 days"


def _writer(df: DataFrame, checkpoint: str, trigger, mode: str = "append"):
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if trigger == "available_now":
        return w.trigger(availableNow=True)
    if trigger:
        return w.trigger(processingTime=f"{trigger} seconds")
    return w


def _log_changes(batch: DataFrame, log_dir: str, epoch_id: int) -> None:
    """Append a micro-batch of changed rows to the changelog, unless it is empty.

    Each non-empty batch becomes folder ``epoch=N``; a replayed batch rewrites its own folder, so
    the log holds every change exactly once. Rows carry full current values (not increments),
    so the latest row per key is the current one and no past folder is ever rewritten.
    """
    batch.persist()
    try:
        if not batch.isEmpty():
            write_epoch(batch, log_dir, epoch_id)
    finally:
        batch.unpersist()


# ---------------------------------------------------------------- analysis job


RESULT_SCHEMA = "topic STRING, partition INT, offset BIGINT, out_key STRING, value STRING"
QUARANTINE_SCHEMA = "topic STRING, partition INT, offset BIGINT, broker_ts TIMESTAMP, raw_value STRING"


def result_records(snapshots: DataFrame, box: Box = FRANCE) -> DataFrame:
    """One bracketed result per well-formed message, keyed by its source coordinates."""
    s = summarise(snapshots, box)
    return s.select(
        *MESSAGE_KEYS,
        F.lit(MESSAGE_KEY).alias("out_key"),
        encode_result(F.col("flights"), F.col("flight_count"), F.col("fastest_callsign")).alias("value"),
    )


def snapshot_stream_analysis(
    records: DataFrame,
    results_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    trigger=ANALYSIS_TRIGGER_S,
    topics: Sequence[str] = SNAPSHOT_TOPICS,
    kafka_servers: str | None = None,
    box: Box = FRANCE,
    topic_dir: str | None = None,
) -> StreamingQuery:
    """Summarise every message of the snapshot topics and publish one result per message.

    Malformed messages go to the quarantine folder with their raw text and are never
    published. Results go to ``results_dir`` (one folder per micro-batch, so a replayed batch
    replaces its own output), and also to the result topic when ``kafka_servers`` is given, or to a folder of
    topic records when ``topic_dir`` is.
    An empty micro-batch publishes nothing.
    """
    decoded = decode_snapshots(records.where(F.col("topic").isin(list(topics))))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            out = result_records(batch, box)
            write_epoch(out, results_dir, epoch_id)
            if topic_dir:
                write_epoch(topic_records(out.select("value"), RESULT_TOPIC), topic_dir, epoch_id)
            if kafka_servers:
                write_topic(out.select(F.col("out_key").alias("key"), "value"), kafka_servers, RESULT_TOPIC)
            bad = batch.where(F.col("is_malformed")).select(*MESSAGE_KEYS, "broker_ts", "raw_value")
            write_epoch(bad, quarantine_dir, epoch_id)
        finally:
            batch.unpersist()

    return _writer(decoded, checkpoint, trigger).foreachBatch(publish).start()


def read_results(spark: SparkSession, results_dir: str) -> DataFrame:
    return read_epochs(spark, results_dir, RESULT_SCHEMA)


# ---------------------------------------------------------------- windowed box counts


WINDOW_COUNTS_SCHEMA = "arrived TIMESTAMP, slot BIGINT, messages BIGINT, total_flights BIGINT, max_flight_count BIGINT"
_WINDOW_KEYS = ["arrived", "slot"]
# Window starts, in seconds, that a TIMESTAMP can hold.
_LAST_SECOND = 253_402_300_799
_FIRST_SECOND = -62_135_596_800


def _slots(rows: DataFrame, slot_s: int, keys: Sequence[str] = ()):
    """Group rows by ``keys``, day of arrival and event-time slot of ``slot_s`` seconds.

    The watermark follows the time at which a micro-batch runs, not the times that messages claim. So no
    message is ever too late, and a wrong clock value fills a slot of its own without moving the watermark.
    State of a day of arrival is dropped three days later; readers add up what several days
    brought to one slot.
    """
    slot = F.floor(F.col("snapshot_ts") / slot_s).cast("long") * slot_s
    return (
        rows.select("*", slot.alias("slot"), F.current_timestamp().alias("arrival"))
        .withWatermark("arrival", LATE_TOLERANCE)
        .groupBy(F.window("arrival", "1 day").alias("day"), "slot", *keys)
    )


def windowed_box_counts(
    records: DataFrame,
    table_dir: str,
    checkpoint: str,
    trigger="available_now",
    window_s: int = 600,
    box: Box = FRANCE,
) -> StreamingQuery:
    """Ten-minute tumbling event-time windows of in-box traffic, upserted per window.

    Each micro-batch logs the windows it changed with their totals by day of arrival, which replace
    the rows logged before: replays are harmless, nothing is counted twice, and every message counts
    however late it comes.
    """
    decoded = decode_snapshots(records, fields=("longitude", "latitude"))
    events = decoded.where(~F.col("is_malformed") & F.col("snapshot_ts").isNotNull()).select(
        "snapshot_ts", F.size(box_flights(F.col("states"), box)).cast("long").alias("fc")
    )
    agg = _slots(events, window_s).agg(
        F.count("*").alias("messages"), F.sum("fc").alias("total_flights"), F.max("fc").alias("max_flight_count")
    )
    changed = agg.select(F.col("day.start").alias("arrived"), "slot", "messages", "total_flights", "max_flight_count")

    def log(batch: DataFrame, epoch_id: int) -> None:
        _log_changes(batch, f"{table_dir}/{CHANGES}", epoch_id)

    return _writer(changed, checkpoint, trigger, "update").foreachBatch(log).start()


def read_window_counts(spark: SparkSession, table_dir: str, window_s: int = 600) -> DataFrame:
    """Current totals per window.

    Windows beyond the years 1 to 9999, which only wrong clock values give, stay in the changelog.
    """
    log = latest_per_key(read_changelog(spark, table_dir, WINDOW_COUNTS_SCHEMA), _WINDOW_KEYS)
    totals = log.where(F.col("slot").between(_FIRST_SECOND, _LAST_SECOND - window_s)).groupBy("slot").agg(
        F.sum("messages").alias("messages"),
        F.sum("total_flights").alias("total_flights"),
        F.max("max_flight_count").alias("max_flight_count"),
    )
    return totals.select(
        F.timestamp_seconds("slot").alias("window_start"),
        F.timestamp_seconds(F.col("slot") + window_s).alias("window_end"),
        "messages",
        "total_flights",
        "max_flight_count",
    )


def compact_window_counts(spark: SparkSession, table_dir: str) -> int | None:
    """Fold the window changelog into a compacted base (safe while the stream runs)."""
    return compact_changelog(spark, table_dir, WINDOW_COUNTS_SCHEMA, lambda log: latest_per_key(log, _WINDOW_KEYS))


# ---------------------------------------------------------------- sessions per aircraft


SESSION_SLOTS_SCHEMA = "icao24 STRING, arrived TIMESTAMP, slot BIGINT, session_start BIGINT, last_seen BIGINT, states BIGINT"
_SESSION_KEYS = ["icao24", "arrived", "slot"]
_SESSION_SLOT_S = 600


def session_tracks(
    records: DataFrame,
    table_dir: str,
    checkpoint: str,
    trigger="available_now",
) -> StreamingQuery:
    """Activity of every aircraft in slots of ten minutes, from which ``read_sessions`` joins sessions.

    A slot is shorter than the gap that ends a session, so its first and last time and its number of
    states are all that sessions need. States are combined before the shuffle, so a busy
    aircraft costs one row per task and slot.
    """
    decoded = decode_snapshots(records, fields=ADDRESS_FIELDS)
    flat = flatten_states(
        decoded.where(~F.col("is_malformed") & F.col("snapshot_ts").isNotNull()), keep_empty=False
    ).where(F.col("icao24").isNotNull())
    agg = _slots(flat.select("icao24", "snapshot_ts"), _SESSION_SLOT_S, ["icao24"]).agg(
        F.min("snapshot_ts").alias("session_start"), F.max("snapshot_ts").alias("last_seen"), F.count("*").alias("states")
    )
    changed = agg.select("icao24", F.col("day.start").alias("arrived"), "slot", "session_start", "last_seen", "states")

    def log(batch: DataFrame, epoch_id: int) -> None:
        _log_changes(batch, f"{table_dir}/{CHANGES}", epoch_id)

    return _writer(changed, checkpoint, trigger, "update").foreachBatch(log).start()


def read_sessions(spark: SparkSession, table_dir: str, max_gap_s: int = 1800) -> DataFrame:
    """Current sessions: slots of one aircraft whose gaps are at most ``max_gap_s``, ten minutes or more.

    Slots are clustered by day, so one busy aircraft never lands in a single task.
    """
    if max_gap_s < _SESSION_SLOT_S:
        raise ValueError(f"sessions are told apart by gaps of {_SESSION_SLOT_S} seconds or more")
    log = latest_per_key(read_changelog(spark, table_dir, SESSION_SLOTS_SCHEMA), _SESSION_KEYS)
    totals = [F.min("session_start").alias("session_start"), F.max("last_seen").alias("last_seen"), F.sum("states").alias("states")]
    slots = log.groupBy("icao24", "slot").agg(*totals).withColumn("day", F.floor(F.col("slot") / 86400))
    slots = materialize(cluster(slots, ["icao24"], "day"))
    before = with_running_max(slots, ["icao24"], ["slot"], F.col("last_seen"), "day", "reach")
    begins = F.col("reach").isNull() | (F.col("session_start") - F.col("reach") > max_gap_s)
    flagged = materialize(before.withColumn("begins", begins.cast("long")).drop("reach"))
    grouped = with_running_sum(flagged, ["icao24"], ["slot"], F.col("begins"), "day", "session")
    return grouped.groupBy("icao24", "session").agg(*totals).drop("session")


def compact_sessions(spark: SparkSession, table_dir: str) -> int | None:
    """Fold the changelog of slots into a compacted base (safe while the stream runs)."""
    return compact_changelog(spark, table_dir, SESSION_SLOTS_SCHEMA, lambda log: latest_per_key(log, _SESSION_KEYS))


# ---------------------------------------------------------------- repeated sends


DEDUP_SCHEMA = "topic STRING, partition INT, offset BIGINT, value_sha256 STRING"
_DEDUP_STATE = "first_ms LONG"
_DAY_MS = 86_400_000


def _first_copy(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit the earliest copy of a value once; remember it until the watermark passes."""
    if state.hasTimedOut:
        state.remove()
        return
    # Keep only the earliest copy while reading the batches of this digest.
    first = None
    for pdf in batches:
        if pdf.empty:
            continue
        cand = pdf.sort_values(["broker_ms", "topic", "partition", "offset"]).iloc[0]
        order = (cand["broker_ms"], cand["topic"], cand["partition"], cand["offset"])
        if first is None or order < (first["broker_ms"], first["topic"], first["partition"], first["offset"]):
            first = cand
    if state.exists or first is None:
        return
    state.update((int(first["broker_ms"]),))
    state.setTimeoutTimestamp(int(first["arrival_ms"]) + 3 * _DAY_MS)
    yield pd.DataFrame(
        {
            "topic": [first["topic"]],
            "partition": [int(first["partition"])],
            "offset": [int(first["offset"])],
            "value_sha256": [key[0]],
        }
    )


def dedup_snapshots(
    records: DataFrame, out_dir: str, checkpoint: str, trigger="available_now"
) -> StreamingQuery:
    """Pass on each distinct message value once: the copy that reached the broker first.

    Copies are recognised by the SHA-256 of the value bytes, in either topic. Per digest a small
    state remembers that it was emitted; the state expires three days after the first copy arrived. The
    watermark follows the arrival of messages, so a backfill of old messages is passed on whole. Within a micro-batch the earliest copy (broker time, topic, partition, offset)
    is chosen; across micro-batches arrival order decides. Only the digest and the coordinates
    reach Python, never the values.
    """
    slim = records.select(
        *MESSAGE_KEYS,
        F.current_timestamp().alias("arrival"),
        F.unix_millis(F.current_timestamp()).alias("arrival_ms"),
        (F.unix_micros("timestamp") / 1000).cast("long").alias("broker_ms"),
        value_digest().alias("digest"),
    )
    firsts = (
        slim.withWatermark("arrival", LATE_TOLERANCE)
        .groupBy("digest")
        .applyInPandasWithState(
            _first_copy,
            outputStructType=DEDUP_SCHEMA,
            stateStructType=_DEDUP_STATE,
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )
    return _writer(firsts, checkpoint, trigger).format("parquet").start(out_dir)


# ---------------------------------------------------------------- latest state per aircraft


LATEST_SCHEMA = "icao24 STRING, snapshot_ts BIGINT, callsign STRING, latitude DOUBLE, longitude DOUBLE, velocity DOUBLE"


def latest_state(records: DataFrame, table_dir: str, checkpoint: str, trigger="available_now") -> StreamingQuery:
    """Upsert each aircraft's latest decoded state into a table keyed by ``icao24``.

    The streaming aggregate keeps, per aircraft, the state with the greatest snapshot time, then
    partition, offset and list position, so a late message never replaces a newer state; each
    micro-batch logs the aircraft it changed, and ``read_latest_states`` gives the table.
    """
    decoded = decode_snapshots(records, fields=("icao24", "callsign", "latitude", "longitude", "velocity"))
    flat = flatten_states(
        decoded.where(~F.col("is_malformed") & F.col("snapshot_ts").isNotNull()).select(
            *MESSAGE_KEYS, "snapshot_ts", "states"
        ),
        keep_empty=False,
    ).where(F.col("icao24").isNotNull())
    order = F.struct("snapshot_ts", "partition", "offset", "pos")
    value = F.struct("snapshot_ts", "callsign", "latitude", "longitude", "velocity")
    latest = flat.groupBy("icao24").agg(F.max_by(value, order).alias("s")).select(
        "icao24", "s.snapshot_ts", "s.callsign", "s.latitude", "s.longitude", "s.velocity"
    )

    def log(batch: DataFrame, epoch_id: int) -> None:
        _log_changes(batch, f"{table_dir}/{CHANGES}", epoch_id)

    return _writer(latest, checkpoint, trigger, "update").foreachBatch(log).start()


def _resolve_latest(log: DataFrame) -> DataFrame:
    return latest_per_key(log, ["icao24"])


def read_latest_states(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed table of latest states: per aircraft, its most recently logged row."""
    return _resolve_latest(read_changelog(spark, table_dir, LATEST_SCHEMA))


def compact_latest_states(spark: SparkSession, table_dir: str) -> int | None:
    """Fold the latest-state changelog into a compacted base (safe while the stream runs)."""
    return compact_changelog(spark, table_dir, LATEST_SCHEMA, _resolve_latest)


# ---------------------------------------------------------------- routing late and malformed


ROUTE_SCHEMA = "topic STRING, partition INT, offset BIGINT, route STRING, snapshot_ts BIGINT, broker_ts TIMESTAMP, raw_value STRING"


def route_messages(decoded: DataFrame, max_delay_s: int = 600) -> DataFrame:
    """``malformed``, ``late`` (no snapshot time, or broker time over ``max_delay_s`` after it) or
    ``on_time``; late and malformed rows keep the message text when ``decoded`` carries it."""
    delay = F.unix_micros("broker_ts") / F.lit(1_000_000.0) - F.col("snapshot_ts")
    route = (
        F.when(F.col("is_malformed"), F.lit("malformed"))
        .when(F.col("snapshot_ts").isNull() | (delay > max_delay_s), F.lit("late"))
        .otherwise(F.lit("on_time"))
    )
    text = F.col("text") if "text" in decoded.columns else F.col("raw_value")
    return decoded.select(
        *MESSAGE_KEYS,
        route.alias("route"),
        "snapshot_ts",
        "broker_ts",
        F.when(route != "on_time", text).alias("raw_value"),
    )


def late_quarantine(
    records: DataFrame, out_dir: str, checkpoint: str, trigger="available_now", max_delay_s: int = 600
) -> StreamingQuery:
    """Route each message to ``route=on_time``, ``route=late`` or ``route=malformed`` sinks.

    Late and malformed messages keep their raw text. Each micro-batch writes its own folder
    per route, so a replayed batch replaces its output instead of duplicating it.
    """
    out = route_messages(decode_snapshots(records, extra=["text"], fields=ADDRESS_FIELDS), max_delay_s)

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            for name in ("on_time", "late", "malformed"):
                write_epoch(batch.where(F.col("route") == name), f"{out_dir}/route={name}", epoch_id)
        finally:
            batch.unpersist()

    return _writer(out, checkpoint, trigger).foreachBatch(write).start()


def read_routes(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = [read_epochs(spark, f"{out_dir}/route={name}", ROUTE_SCHEMA) for name in ("on_time", "late", "malformed")]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return df


# ---------------------------------------------------------------- monitor of the result topic


MONITOR_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, is_malformed BOOLEAN, first_flight STRING, "
    "flight_count BIGINT, fastest STRING, count_line STRING, fastest_line STRING"
)


def result_monitor(records: DataFrame, out_dir: str, checkpoint: str, trigger="available_now") -> StreamingQuery:
    """Report rows for every result record, malformed ones flagged, into a Parquet sink.

    The file sink and the checkpoint give exactly-once output: after a restart the job resumes
    after the last committed records.
    """
    return _writer(monitor_report(records), checkpoint, trigger).format("parquet").start(out_dir)
