"""Inputs that once lost rows: text behind a snapshot, quoted numbers, rare aircraft, damaged archives."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from airspace.operators import archive, decode, models, results, summary

KEYS = ["offset"]


def messages(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "offset long, value string")


def test_text_after_the_snapshot_is_malformed(spark):
    # Invented messages; only the first two are whole.
    values = [
        '{"timestamp":1,"states":[{"icao24":"a"}]} \n',
        '{"timestamp":1,"states":"[{\\"icao24\\":\\"a\\"}]"}',
        '{"timestamp":1,"states":[]} junk',
        '{"timestamp":1,"states":[]}{"timestamp":1,"states":[]}',
        '{"timestamp":1,"states":[]},{"timestamp":1,"states":[]}',
        '{"timestamp":1,"states":"[{}] junk"}',
        '{"timestamp":1,"states":"[{}],[{}]"}',
    ]
    found = decode.decode_snapshots(messages(spark, values), keys=KEYS).orderBy("offset").collect()
    assert [r.is_malformed for r in found] == [False, False, True, True, True, True, True]


def test_quoted_numbers_of_a_flight_keep_their_value(spark):
    value = '[[{"icao24":"a","latitude":"38.5076","velocity":12}], [1], [A]]'
    state = results.result_flights(messages(spark, [value]), KEYS).first().state
    assert (state.latitude, state.velocity) == (38.5076, 12.0)


def test_any_number_of_geofences(spark):
    edges = [F.lit(True).alias(f"{x}_closed") for x in ("lat_min", "lat_max", "lon_min", "lon_max")]
    limits = [F.lit(x).cast("double").alias(n) for n, x in (("lat_min", 0), ("lat_max", 2), ("lon_min", 0), ("lon_max", 2))]
    boxes = spark.range(1001).select(F.col("id").cast("string").alias("name"), *limits, *edges)
    value = '{"timestamp":1,"states":[{"latitude":1,"longitude":2},{"latitude":3,"longitude":1}]}'
    found = summary.per_box(decode.decode_snapshots(messages(spark, [value]), keys=KEYS), boxes, KEYS)
    assert found.where("flight_count = 1").select("geofence").distinct().count() == 1001


def test_an_aircraft_seen_once_is_scored_against_the_fleet(spark):
    from conftest import tables_dir

    states = spark.read.parquet(f"{tables_dir('sf0.001')}/state_vectors.parquet")
    once = states.where("velocity > 0 and not isnan(velocity)").limit(1)
    once = once.withColumns({"icao24": F.lit("once"), "snapshot_id": F.lit(-1).cast("bigint")})
    found = models.velocity_outliers(states.unionByName(once)).where("icao24 = 'once'").collect()
    assert len(found) == 1 and found[0].score is not None


def test_a_damaged_archive_is_left_alone(spark, tmp_path):
    path = tmp_path / "archive"
    rows = spark.createDataFrame([(str(i), "{}", "0", "null") for i in range(8)], "row_key string, names string, number string, highest string")
    archive.append_archive(rows.repartition(4), str(path))
    part = max(Path(path).glob("*.parquet"), key=lambda p: p.stat().st_size)
    part.write_bytes(b"damaged" * 20)
    before = sorted(p.name for p in Path(path).glob("*.parquet"))
    with pytest.raises(Exception):
        archive.merge_into_archive(spark, rows.limit(1), str(path)).collect()
    assert before == sorted(p.name for p in Path(path).glob("*.parquet"))


def test_an_unfinished_merge_leaves_the_archive_as_it_was(spark, tmp_path):
    path = str(tmp_path / "archive")
    rows = spark.createDataFrame([(str(i), "{}", "0", "null") for i in range(8)], "row_key string, names string, number string, highest string")
    archive.append_archive(rows.where("row_key < '4'"), path)
    for version in (1, 2):  # what a crash while writing leaves: files, but no mark of completion
        rows.limit(1).write.parquet(f"{path}/version={version}")
        Path(path, f"version={version}", "_SUCCESS").unlink()
        before = archive.read_archive(spark, path).count()
        assert archive.merge_into_archive(spark, rows.where("row_key < '6'"), path).count() == 6
        assert before == (4 if version == 1 else 6)
    archive.append_archive(rows.where("row_key >= '6'"), path)
    assert archive.read_archive(spark, path).count() == 8
