"""History jobs without a set-based statement: brute force, error bounds and round trips."""

import math
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import message_model as mm
from airspace.operators import decode, history as h
from airspace.plans import history
from conftest import assert_same_bag, tables_dir

SCALES = ["sf0.01", "odd"]


def distinct_rows(folder):
    seen = {}
    for r in mm.rows(folder, "state_vectors"):
        seen.setdefault((r["snapshot_id"], r["pos"]), r)
    return list(seen.values())


def haversine(a, b):
    p1, p2 = math.radians(a["latitude"]), math.radians(b["latitude"])
    dp, dl = p2 - p1, math.radians(b["longitude"]) - math.radians(a["longitude"])
    x = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(x)))


def ok(v):
    return v is not None and not math.isnan(v)


def brute_pairs(folder):
    by = defaultdict(list)
    for r in distinct_rows(folder):
        if ok(r["latitude"]) and ok(r["longitude"]) and ok(r["baroAltitude"]):
            by[r["snapshot_id"]].append(r)
    out = []
    for sid, rs in by.items():
        rs.sort(key=lambda r: r["pos"])
        for i, a in enumerate(rs):
            for b in rs[i + 1:]:
                if a["icao24"] == b["icao24"]:
                    continue
                d, da = haversine(a, b), abs(a["baroAltitude"] - b["baroAltitude"])
                if d < 9260 and da < 300:
                    out.append((sid, a["pos"], b["pos"], a["icao24"], b["icao24"], d, da))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_close_approach_pairs_and_clusters(spark, scale):
    folder = tables_dir(scale)
    expected = brute_pairs(folder)
    got = history.close_approach_pairs(spark, folder).collect()
    assert_same_bag(got, expected, "pairs")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for sid, a, b, *_ in expected:
        ra, rb = find((sid, a)), find((sid, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    clusters = []
    for root, ns in members.items():
        for sid, p in ns:
            clusters.append((sid, p, min(q for _, q in ns), len(ns)))
    assert_same_bag(history.proximity_clusters(spark, folder).collect(), clusters, "clusters")


def test_connected_components_chain(spark):
    from airspace.operators.proximity import connected_components

    edges = spark.createDataFrame(
        [(1, 5, 6), (1, 6, 7), (1, 7, 8), (1, 2, 9), (2, 5, 6)], "snapshot_id BIGINT, pos_a INT, pos_b INT"
    )
    got = connected_components(edges).collect()
    expected = [(1, 5, 5, 4), (1, 6, 5, 4), (1, 7, 5, 4), (1, 8, 5, 4), (1, 2, 2, 2), (1, 9, 2, 2), (2, 5, 5, 2), (2, 6, 5, 2)]
    assert_same_bag(got, expected, "chain")


def day_of(ts):
    import datetime

    return datetime.date(1970, 1, 1) + datetime.timedelta(days=ts // 86400)


@pytest.mark.parametrize("scale", SCALES)
def test_sketch_error_bounds(spark, scale):
    folder = tables_dir(scale)
    rows = mm.rows(folder, "state_vectors")
    exact = defaultdict(set)
    for r in rows:
        exact[day_of(r["snapshot_ts"])].add(r["icao24"])
    got = {r.day: r.aircraft_estimate for r in history.approx_distinct_aircraft_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, s in exact.items():
        assert abs(got[d] - len(s)) <= 0.05 * len(s)

    speeds = defaultdict(list)
    for r in distinct_rows(folder):
        if ok(r["velocity"]) and r["velocity"] > 0:
            speeds[day_of(r["snapshot_ts"])].append(r["velocity"])
    q = {r.day: r for r in history.approx_velocity_quantiles(spark, folder).collect()}
    assert set(q) == set(speeds)
    for d, vs in speeds.items():
        vs.sort()
        n = len(vs)
        for p, val in ((0.5, q[d].p50), (0.9, q[d].p90), (0.99, q[d].p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == val]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1

    counts = Counter()
    for r in distinct_rows(folder):
        c = (r["callsign"] or "").strip().upper()
        if c:
            counts[c] += 1
    n = sum(counts.values())
    got = {r.callsign: r.count_estimate for r in history.approx_frequent_callsigns(spark, folder).collect()}
    for c, k in counts.items():
        if k >= 0.002 * n:
            assert c in got
        if k < 0.0005 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - counts[c]) <= 0.0005 * n


@pytest.mark.parametrize("scale", SCALES)
def test_snapshot_ingest_round_trip(spark, scale):
    folder = tables_dir(scale)
    msgs = history.snapshot_ingest(spark, folder)
    assert msgs.where(F.col("key") != "0").count() == 0
    records = msgs.select(
        F.lit("adsb_states").alias("topic"), F.lit(0).alias("partition"), F.col("snapshot_id").alias("offset"),
        F.col("value").cast("binary").alias("value"), F.current_timestamp().alias("timestamp"),
    )
    flat = decode.flatten_states(decode.decode_snapshots(records), keep_empty=False).select(
        F.col("offset").alias("snapshot_id"), "snapshot_ts", "pos", *[n for n in mm.FIELDS]
    )
    expected = [
        (r["snapshot_id"], r["snapshot_ts"], r["pos"], *[r[n] for n in mm.FIELDS]) for r in distinct_rows(folder)
    ]
    assert_same_bag(flat.collect(), expected, "ingest round trip")


@pytest.mark.parametrize("scale", SCALES)
def test_compaction_rewrites_days(spark, scale):
    folder = tables_dir(scale)
    compacted = history.state_archive_compaction(spark, folder)
    expected = [(*[r[c] for c in compacted.columns[:-1]], day_of(r["snapshot_ts"])) for r in distinct_rows(folder)]
    assert_same_bag(compacted.collect(), expected, "compaction")
    out = tempfile.mkdtemp(prefix="airspace-compact-") + "/table"
    h.write_day_partitions(compacted, out)
    h.write_day_partitions(compacted, out)
    back = spark.read.parquet(out)
    assert back.count() == len(expected)
    assert back.select("day").distinct().count() == len({e[-1] for e in expected})


@pytest.mark.parametrize("scale", SCALES)
def test_latest_state_merge_ignores_load_order(spark, scale):
    folder = tables_dir(scale)
    single = history.aircraft_latest_state_merge(spark, folder).collect()
    best = {}
    for r in distinct_rows(folder):
        k = (r["snapshot_ts"], r["snapshot_id"], r["pos"])
        if r["icao24"] not in best or k > best[r["icao24"]][0]:
            best[r["icao24"]] = (k, r)
    expected = [
        (a, r["snapshot_ts"], r["snapshot_id"], r["pos"], r["callsign"], r["latitude"], r["longitude"], r["velocity"], r["baroAltitude"])
        for a, (_, r) in best.items()
    ]
    assert_same_bag(single, expected, "latest")
    # Loads split by ingestion time, applied newest first: late rows must not win.
    states = spark.read.parquet(f"{folder}/state_vectors.parquet")
    path = tempfile.mkdtemp(prefix="airspace-latest-") + "/table"
    days = sorted({r["ingested_at"].date() for r in mm.rows(folder, "state_vectors")}, reverse=True)
    for version, d in enumerate(days, start=1):
        load = states.where(F.to_date("ingested_at") == F.lit(d))
        h.upsert_latest_table(spark, load, path, version)
    h.upsert_latest_table(spark, states.where(F.to_date("ingested_at") == F.lit(days[-1])), path, len(days))
    from airspace.sources.keyed import KeyedTable

    final = KeyedTable(path, h.LATEST_TABLE_SCHEMA, ["icao24"]).current(spark).collect()
    assert_same_bag(final, expected, "latest by loads")


def test_models_produce_sane_output(spark):
    folder = tables_dir("sf0.01")
    hot = history.traffic_hotspot_kmeans(spark, folder).collect()
    assert len(hot) == 12
    positioned = sum(1 for r in distinct_rows(folder) if ok(r["latitude"]) and ok(r["longitude"]))
    assert sum(r.states for r in hot) == positioned
    assert all(-90 <= r.center_lat <= 90 and -180 <= r.center_lon <= 180 for r in hot)
    fc = history.box_count_forecast(spark, folder).collect()
    assert len(fc) == 24 and all(r.forecast_avg_flight_count >= 0 for r in fc)
    out = history.velocity_outlier_model(spark, folder)
    assert out.columns == ["snapshot_id", "pos", "icao24", "velocity", "median_velocity", "mad", "score", "is_outlier"]
    assert out.where(F.col("is_outlier") != (F.col("score") > 3.5)).count() == 0
    assert out.count() > 0


def test_invalid_states_quarantine(spark):
    folder = tables_dir("sf0.01")
    path = tempfile.mkdtemp(prefix="airspace-invalid-") + "/table"
    states = spark.read.parquet(f"{folder}/state_vectors.parquet")
    h.write_invalid_states(states, path)
    stored = spark.read.parquet(path)
    invalid = history.state_range_validation(spark, folder).where("NOT is_valid")
    assert stored.count() == invalid.count() > 0
    assert "icao24" in stored.columns and "reasons" in stored.columns
    assert stored.where(F.size("reasons") == 0).count() == 0
