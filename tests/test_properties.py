"""Properties: results do not depend on partitioning; box membership matches a direct check."""

import math
import random

import pytest
from pyspark.sql import functions as F

import message_model as mm
from airspace.functions.geo import FRANCE, PARIS, Box
from airspace.operators import history as h
from airspace.operators import decode, summary
from conftest import assert_same_bag, tables_dir


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_partitioning_changes_nothing(spark, parts):
    folder = tables_dir("sf0.01")
    states = spark.read.parquet(f"{folder}/state_vectors.parquet")
    msgs = spark.read.parquet(f"{folder}/snapshot_messages.parquet")
    base_track = h.aircraft_track(states).collect()
    base_summary = summary.summarise(decode.decode_snapshots(msgs)).drop("flights", "broker_ts").collect()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        track = h.aircraft_track(states.repartition(parts)).collect()
        summ = summary.summarise(decode.decode_snapshots(msgs.repartition(parts))).drop("flights", "broker_ts").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert_same_bag(track, base_track, "track")
    assert_same_bag(summ, base_summary, "summary")


def _inside(box: Box, lat, lon):
    d = dict(lat=(box.lat_min, box.lat_max, box.lat_min_closed, box.lat_max_closed),
             lon=(box.lon_min, box.lon_max, box.lon_min_closed, box.lon_max_closed))
    return mm.box_contains({"latitude": lat, "longitude": lon}, d)


def test_box_membership_matches_direct_check(spark):
    rng = random.Random(11)
    boxes = [
        FRANCE,
        PARIS,
        Box("wrap", -10.0, 30.0, 170.0, -160.0),
        Box("open", 0.0, 10.0, 0.0, 10.0, False, False, False, False),
        Box("world", -90.0, 90.0, -180.0, 180.0),
    ]
    points = []
    for b in boxes:
        for lat in (b.lat_min, b.lat_max):
            for lon in (b.lon_min, b.lon_max):
                points.append((lat, lon))
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(400)]
    points += [(float("nan"), 0.0), (0.0, float("nan")), (None, 0.0), (45.0, None), (15.0, 175.0), (15.0, -170.0)]
    df = spark.createDataFrame(points, "lat DOUBLE, lon DOUBLE")
    cols = [b.contains(F.col("lat"), F.col("lon")).alias(b.name) for b in boxes]
    for r in df.select("lat", "lon", *cols).collect():
        for b in boxes:
            expected = _inside(b, r.lat, r.lon)
            assert r[b.name] == expected, (b.name, r.lat, r.lon)


def test_result_encode_then_monitor_round_trip(spark):
    from airspace.operators import results

    folder = tables_dir("sf0.01")
    summ = summary.summarise(decode.decode_snapshots(spark.read.parquet(f"{folder}/snapshot_messages.parquet")))
    encoded = summ.select(
        "topic", "partition", "offset", "flight_count", "fastest_callsign",
        F.to_json(F.get(F.col("flights"), 0)).alias("first_json"),
        results.encode_result(F.col("flights"), F.col("flight_count"), F.col("fastest_callsign")).alias("value"),
    )
    report = results.monitor_report(encoded).join(
        encoded.select("topic", "partition", "offset", F.col("flight_count").alias("n"), "fastest_callsign", "first_json"),
        on=["topic", "partition", "offset"],
    ).collect()
    assert report
    for r in report:
        assert not r.is_malformed
        assert r.flight_count == r.n
        assert r.fastest == ("null" if r.fastest_callsign is None else r.fastest_callsign.replace(" ", ""))
        assert r.first_flight == r.first_json


def test_region_fastest_never_exceeds_global(spark):
    folder = tables_dir("sf0.01")
    snaps = decode.decode_snapshots(spark.read.parquet(f"{folder}/snapshot_messages.parquet"))
    glob = summary.summarise(snaps).select("offset", F.col("fastest_velocity").alias("g"))
    reg = summary.fastest_in_region(snaps).select("offset", F.col("fastest_velocity").alias("r"))
    assert reg.join(glob, "offset").where(F.col("r") > F.col("g")).count() == 0
