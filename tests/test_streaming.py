"""Streaming jobs over landed topic files: final results, and restarts from the checkpoint."""

import json
import re
import tempfile
from datetime import datetime
from collections import defaultdict

from pyspark.sql import functions as F

import message_model as mm
from airspace.plans import results as result_plans
from airspace.sources import files
from airspace.sources.topics import read_topic_files
from airspace.streaming import jobs
from conftest import assert_same_bag, tables_dir

SCALE = "sf0.01"


def fresh():
    return tempfile.mkdtemp(prefix="airspace-stream-")


def land(spark, folder, table, dest, cond=None):
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    if cond is not None:
        df = df.where(cond)
    df.write.parquet(dest)


def halves(spark, folder, table="snapshot_messages"):
    offs = sorted(r["offset"] for r in mm.rows(folder, table))
    cut = offs[len(offs) // 2]
    return F.col("offset") < cut, F.col("offset") >= cut


def run_twice(spark, folder, start_job, table="snapshot_messages"):
    """Land the first half, run to completion, land the second half, restart from the checkpoint."""
    base = fresh()
    first, second = halves(spark, folder, table)
    land(spark, folder, table, f"{base}/source/a", first)
    stream = read_topic_files(spark, f"{base}/source/*", streaming=True)
    start_job(stream, base).awaitTermination()
    land(spark, folder, table, f"{base}/source/b", second)
    stream = read_topic_files(spark, f"{base}/source/*", streaming=True)
    start_job(stream, base).awaitTermination()
    return base


def _num(x):
    if isinstance(x, str) and x in ("NaN", "Infinity", "-Infinity"):
        return float(x.replace("Infinity", "inf"))
    return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else x


def _published_state(s):
    return {k: _num(v) for k, v in s.items() if k in mm.FIELDS and v is not None}


def test_analysis_publishes_one_result_per_message_across_restart(spark):
    folder = tables_dir(SCALE)
    base = run_twice(
        spark, folder,
        lambda st, b: jobs.snapshot_stream_analysis(st, f"{b}/results", f"{b}/quarantine", f"{b}/ck", trigger="available_now"),
    )
    got = {(r.topic, r.partition, r.offset): r for r in jobs.read_results(spark, f"{base}/results").collect()}
    msgs = mm.decoded_messages(folder)
    good = [m for m in msgs if not m["is_malformed"]]
    assert len(got) == len(good) == len(jobs.read_results(spark, f"{base}/results").collect())
    for m in good:
        r = got[(m["topic"], m["partition"], m["offset"])]
        assert r.out_key == "0"
        match = re.fullmatch(r"\[(\[.*\]), \[(\d+)\], \[(.*)\]\]", r.value, flags=re.S)
        assert match, r.value[:200]
        flights = json.loads(match.group(1), parse_constant=float)
        expected = [s for s in m["states"] if mm.box_contains(s)]
        assert [_published_state(f) for f in flights] == [_published_state(s) for s in expected]
        assert int(match.group(2)) == len(expected)
        top = mm.fastest(m["states"])
        cs = top[1].get("callsign") if top else None
        assert match.group(3) == ("null" if cs is None else cs)
    quarantined = spark.read.parquet(f"{base}/quarantine/*").collect()
    assert sorted(r.offset for r in quarantined) == sorted(m["offset"] for m in msgs if m["is_malformed"])


def test_windowed_box_counts_restart_does_not_double_count(spark):
    folder = tables_dir(SCALE)
    base = run_twice(spark, folder, lambda st, b: jobs.windowed_box_counts(st, f"{b}/table", f"{b}/ck"))
    got = jobs.read_window_counts(spark, f"{base}/table").collect()
    win = defaultdict(list)
    for m in mm.decoded_messages(folder):
        if m["is_malformed"] or m["snapshot_ts"] is None:
            continue
        win[m["snapshot_ts"] // 600 * 600].append(sum(1 for s in m["states"] if mm.box_contains(s)))
    from datetime import datetime, timezone

    def ts(x):
        return datetime.fromtimestamp(x, timezone.utc).replace(tzinfo=None)

    expected = [(ts(w), ts(w + 600), len(v), sum(v), max(v)) for w, v in win.items()]
    assert_same_bag(got, expected, "windows")


def test_session_tracks_across_restart(spark):
    folder = tables_dir(SCALE)
    base = run_twice(spark, folder, lambda st, b: jobs.session_tracks(st, f"{b}/table", f"{b}/ck"))
    got = jobs.read_sessions(spark, f"{base}/table").collect()
    times = defaultdict(list)
    for m in mm.decoded_messages(folder):
        if m["is_malformed"] or m["snapshot_ts"] is None:
            continue
        for s in m["states"]:
            if s.get("icao24") is not None:
                times[s["icao24"]].append(m["snapshot_ts"])
    expected = []
    for a, ts in times.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 0
        for t in ts:
            if t - last > 1800:
                expected.append((a, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        expected.append((a, start, last, n))
    assert_same_bag(got, expected, "sessions")


def test_dedup_keeps_first_delivery(spark):
    folder = tables_dir(SCALE)
    base = fresh()
    land(spark, folder, "snapshot_messages", f"{base}/source")
    jobs.dedup_snapshots(read_topic_files(spark, f"{base}/source", streaming=True), f"{base}/out", f"{base}/ck").awaitTermination()
    got = spark.read.parquet(f"{base}/out").select("topic", "partition", "offset", "value_sha256").collect()
    groups = defaultdict(list)
    for r in mm.rows(folder, "snapshot_messages"):
        groups[mm.digest(r["value"])].append(r)
    expected = []
    for d, g in groups.items():
        f = min(g, key=lambda r: (r["timestamp"], r["topic"], r["partition"], r["offset"]))
        expected.append((f["topic"], f["partition"], f["offset"], d))
    assert_same_bag(got, expected, "dedup")


def test_latest_state_and_routes(spark):
    folder = tables_dir(SCALE)
    base = fresh()
    land(spark, folder, "snapshot_messages", f"{base}/source")
    src = lambda: read_topic_files(spark, f"{base}/source", streaming=True)
    jobs.latest_state(src(), f"{base}/latest", f"{base}/ck1").awaitTermination()
    jobs.late_quarantine(src(), f"{base}/routes", f"{base}/ck2").awaitTermination()
    best, routes = {}, []
    for m in mm.decoded_messages(folder):
        if m["is_malformed"]:
            routes.append((m["topic"], m["partition"], m["offset"], "malformed"))
            continue
        late = m["snapshot_ts"] is None or m["timestamp"].timestamp() - m["snapshot_ts"] > 600
        routes.append((m["topic"], m["partition"], m["offset"], "late" if late else "on_time"))
        if m["snapshot_ts"] is None:
            continue
        for i, s in enumerate(m["states"]):
            a = s.get("icao24")
            if a is None:
                continue
            order = (m["snapshot_ts"], m["partition"], m["offset"], i)
            if a not in best or order > best[a][0]:
                best[a] = (order, (a, m["snapshot_ts"], s.get("callsign"), s["latitude"], s["longitude"], s["velocity"]))
    got = jobs.read_latest_states(spark, f"{base}/latest").collect()
    assert_same_bag(got, [v for _, v in best.values()], "latest")
    got_routes = jobs.read_routes(spark, f"{base}/routes").select("topic", "partition", "offset", "route").collect()
    assert_same_bag(got_routes, routes, "routes")
    raw = jobs.read_routes(spark, f"{base}/routes").where("route != 'on_time'").where(F.col("raw_value").isNull()).count()
    assert raw == 0


def test_file_scan_batch_and_stream_restart(spark):
    folder = tables_dir(SCALE)
    base = fresh()
    first, second = halves(spark, folder)
    msgs = spark.read.parquet(f"{folder}/snapshot_messages.parquet")
    files.land_values_as_files(msgs.where(first), f"{base}/landing")
    q = (files.scan_snapshot_files(spark, f"{base}/landing", streaming=True).writeStream
         .option("checkpointLocation", f"{base}/ck").trigger(availableNow=True).format("parquet").start(f"{base}/out"))
    q.awaitTermination()
    files.land_values_as_files(msgs.where(second), f"{base}/landing")
    q = (files.scan_snapshot_files(spark, f"{base}/landing", streaming=True).writeStream
         .option("checkpointLocation", f"{base}/ck").trigger(availableNow=True).format("parquet").start(f"{base}/out"))
    q.awaitTermination()
    expected = []
    for r in mm.rows(folder, "snapshot_messages"):
        text = r["value"].decode("utf-8", errors="replace")
        if text.strip():
            expected.append((f"{r['topic']}-{r['partition']}-{r['offset']}.json", text))
    assert_same_bag(spark.read.parquet(f"{base}/out").collect(), expected, "stream scan")
    assert_same_bag(files.scan_snapshot_files(spark, f"{base}/landing").collect(), expected, "batch scan")


def test_result_monitor_stream_matches_batch_across_restart(spark):
    folder = tables_dir(SCALE)
    base = run_twice(spark, folder, lambda st, b: jobs.result_monitor(st, f"{b}/out", f"{b}/ck"), table="result_messages")
    assert_same_bag(
        spark.read.parquet(f"{base}/out").collect(),
        result_plans.result_monitor(spark, folder).collect(),
        "monitor stream",
    )


def test_session_slots_join_into_sessions(spark):
    """Made-up changelog: later batches replace a slot's row, add a day of arrival, and bridge two sessions."""
    from datetime import datetime

    from airspace.sources.keyed import write_epoch

    base, one, two = fresh() + "/sessions", datetime(2026, 1, 1), datetime(2026, 1, 2)
    rows = {
        1: [("a", one, 0, 100, 200, 2), ("a", one, 19800, 20000, 20000, 1), ("b", one, 0, 0, 0, 1)],
        2: [("a", one, 4800, 5000, 5100, 2)],
        3: [("a", one, 0, 100, 590, 3), ("a", two, 0, 50, 60, 2), ("a", two, 1800, 2000, 2000, 1), ("a", two, 3600, 3700, 3700, 1)],
    }
    for epoch, rs in rows.items():
        write_epoch(spark.createDataFrame(rs, jobs.SESSION_SLOTS_SCHEMA), f"{base}/changes", epoch)
    got = jobs.read_sessions(spark, base).collect()
    assert_same_bag(got, [("a", 50, 5100, 9), ("a", 20000, 20000, 1), ("b", 0, 0, 1)], "sessions log")


def test_wrong_clock_values_neither_stop_nor_silence_a_stream(spark):
    """Made-up messages: one time in milliseconds and one in microseconds, before and after a restart."""
    base, now = fresh(), 1_767_873_600
    for offset, times in enumerate([[now * 1000, now * 1_000_000, now], [now + 60], [now - 86400, now + 1200]]):
        texts = [(f'{{"timestamp":{t},"states":[{{"icao24":"a"}}]}}',) for t in times]
        records = spark.createDataFrame(texts, "value string").select(
            F.lit("0").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit("adsb_states").alias("topic"),
            F.lit(0).alias("partition"), F.lit(offset).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        )
        records.write.parquet(f"{base}/source/{offset}")
        src = lambda: read_topic_files(spark, f"{base}/source/*", streaming=True)
        jobs.windowed_box_counts(src(), f"{base}/w", f"{base}/ck1").awaitTermination()
        jobs.session_tracks(src(), f"{base}/s", f"{base}/ck2").awaitTermination()
    windows = {int(r.s): r.messages for r in jobs.read_window_counts(spark, f"{base}/w").selectExpr("unix_seconds(window_start) s", "messages").collect()}
    assert {now: 2, now - 86400: 1, now + 1200: 1}.items() <= windows.items()
    sessions = jobs.read_sessions(spark, f"{base}/s").collect()
    expected = [("a", now - 86400, now - 86400, 1), ("a", now, now + 1200, 3), ("a", now * 1000, now * 1000, 1), ("a", now * 10**6, now * 10**6, 1)]
    assert_same_bag(sessions, expected, "sessions")


def test_analysis_restart_without_new_input_publishes_nothing(spark):
    from airspace.sources.keyed import numbered_children

    folder = tables_dir(SCALE)
    start = lambda st, b: jobs.snapshot_stream_analysis(
        st, f"{b}/results", f"{b}/quarantine", f"{b}/ck", trigger="available_now"
    )
    base = run_twice(spark, folder, start)
    before = numbered_children(spark, f"{base}/results", "epoch")
    rows = jobs.read_results(spark, f"{base}/results").count()
    start(read_topic_files(spark, f"{base}/source/*", streaming=True), base).awaitTermination()
    assert numbered_children(spark, f"{base}/results", "epoch") == before
    assert jobs.read_results(spark, f"{base}/results").count() == rows



def test_compaction_keeps_results(spark):
    """Compacting between two runs changes nothing a reader sees."""
    folder = tables_dir(SCALE)
    base = fresh()
    first, second = halves(spark, folder)
    land(spark, folder, "snapshot_messages", f"{base}/source/a", first)
    src = lambda: read_topic_files(spark, f"{base}/source/*", streaming=True)
    jobs.session_tracks(src(), f"{base}/s", f"{base}/ck1").awaitTermination()
    jobs.windowed_box_counts(src(), f"{base}/w", f"{base}/ck2").awaitTermination()
    jobs.latest_state(src(), f"{base}/l", f"{base}/ck3").awaitTermination()
    before = (
        sorted(tuple(r) for r in jobs.read_sessions(spark, f"{base}/s").collect()),
        sorted(tuple(r) for r in jobs.read_window_counts(spark, f"{base}/w").collect()),
        sorted(tuple(r) for r in jobs.read_latest_states(spark, f"{base}/l").collect()),
    )
    assert jobs.compact_sessions(spark, f"{base}/s") is not None
    assert jobs.compact_window_counts(spark, f"{base}/w") is not None
    assert jobs.compact_latest_states(spark, f"{base}/l") is not None
    after = (
        sorted(tuple(r) for r in jobs.read_sessions(spark, f"{base}/s").collect()),
        sorted(tuple(r) for r in jobs.read_window_counts(spark, f"{base}/w").collect()),
        sorted(tuple(r) for r in jobs.read_latest_states(spark, f"{base}/l").collect()),
    )
    assert before == after
    land(spark, folder, "snapshot_messages", f"{base}/source/b", second)
    jobs.session_tracks(src(), f"{base}/s", f"{base}/ck1").awaitTermination()
    full = fresh()
    land(spark, folder, "snapshot_messages", f"{full}/source")
    jobs.session_tracks(read_topic_files(spark, f"{full}/source", streaming=True), f"{full}/s", f"{full}/ck").awaitTermination()
    assert sorted(tuple(r) for r in jobs.read_sessions(spark, f"{base}/s").collect()) == sorted(
        tuple(r) for r in jobs.read_sessions(spark, f"{full}/s").collect()
    )


def test_a_backfill_of_old_messages_is_passed_on_whole(spark):
    """Broker times ten days behind, and copies before and after a restart; the messages are made up."""
    base = fresh()
    schema = "key string, value string, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    record = lambda value, offset, day: ("0", value, "t", 0, offset, datetime(2026, 1, day), 0)
    for part, rows in (("a", [record("new", 1, 20), record("first", 2, 21)]), ("b", [record("old", 3, 10), record("new", 4, 11)]), ("c", [record("older", 5, 1), record("old", 6, 2)])):
        spark.createDataFrame(rows, schema).withColumn("value", F.col("value").cast("binary")).write.parquet(f"{base}/source/{part}")
        stream = read_topic_files(spark, f"{base}/source/*", streaming=True)
        jobs.dedup_snapshots(stream, f"{base}/out", f"{base}/ck").awaitTermination()
    assert sorted(r.offset for r in spark.read.parquet(f"{base}/out").collect()) == [1, 2, 3, 5]


def test_latest_states_and_routes_across_a_restart(spark):
    folder = tables_dir(SCALE)
    once = fresh()
    land(spark, folder, "snapshot_messages", f"{once}/source")
    whole = lambda: read_topic_files(spark, f"{once}/source", streaming=True)
    jobs.latest_state(whole(), f"{once}/latest", f"{once}/ck1").awaitTermination()
    jobs.late_quarantine(whole(), f"{once}/routes", f"{once}/ck2").awaitTermination()
    latest = run_twice(spark, folder, lambda stream, base: jobs.latest_state(stream, f"{base}/out", f"{base}/ck"))
    routes = run_twice(spark, folder, lambda stream, base: jobs.late_quarantine(stream, f"{base}/out", f"{base}/ck"))
    assert_same_bag(jobs.read_latest_states(spark, f"{latest}/out").collect(), jobs.read_latest_states(spark, f"{once}/latest").collect(), "latest")
    assert_same_bag(jobs.read_routes(spark, f"{routes}/out").collect(), jobs.read_routes(spark, f"{once}/routes").collect(), "routes")


def test_results_are_published_as_topic_records(spark):
    folder, base = tables_dir(SCALE), fresh()
    land(spark, folder, "snapshot_messages", f"{base}/source")
    stream = read_topic_files(spark, f"{base}/source", streaming=True)
    jobs.snapshot_stream_analysis(
        stream, f"{base}/results", f"{base}/bad", f"{base}/ck", trigger="available_now", topic_dir=f"{base}/topic"
    ).awaitTermination()
    published = read_topic_files(spark, f"{base}/topic").collect()
    assert {(r.topic, bytes(r.key)) for r in published} == {("SResult", b"0")}
    assert sorted(bytes(r.value).decode() for r in published) == sorted(r.value for r in jobs.read_results(spark, f"{base}/results").collect())
