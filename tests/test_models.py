"""Learned models on data they have not seen, on tables without rows, and on speeds with known faults."""

import math

import pytest
from pyspark.sql import functions as F

from airspace.operators import models
from airspace.plans import history
from conftest import tables_dir
from test_history_jobs import distinct_rows, haversine
from test_flights import on_earth


def states_of(spark):
    return spark.read.parquet(f"{tables_dir('sf0.01')}/state_vectors.parquet")


def test_hot_spots_hold_on_a_day_they_were_not_learned_from(spark):
    folder = tables_dir("sf0.01")
    found = {(r.snapshot_id, r.pos): r for r in history.hotspot_assignment(spark, folder).collect()}
    states = {(r["snapshot_id"], r["pos"]): r for r in distinct_rows(folder) if on_earth(r)}
    last = max(r["snapshot_ts"] // 86400 for r in states.values())
    assert found.keys() == states.keys()
    assert all(found[k].is_held_out == (r["snapshot_ts"] // 86400 == last) for k, r in states.items())
    centres = {r.hotspot: dict(latitude=r.hotspot_lat, longitude=r.hotspot_lon) for r in found.values()}
    assert 1 < len(centres) <= 8
    of_centre, own = {c: 0.0 for c in centres}, 0.0
    for k, r in states.items():
        away = {c: haversine(at, r) for c, at in centres.items()}
        assert math.isclose(found[k].distance_m, away[found[k].hotspot], rel_tol=1e-6, abs_tol=1e-3)
        assert found[k].distance_m <= min(away.values()) * (1 + 1e-6) + 1e-3
        if not found[k].is_held_out:
            own += found[k].distance_m ** 2
            of_centre = {c: of_centre[c] + m ** 2 for c, m in away.items()}
    assert own <= min(of_centre.values()) / 2


def test_held_out_positions_move_no_hot_spot(spark):
    states = states_of(spark)
    last = states.agg(F.max(F.floor(F.col("snapshot_ts") / 86400))).first()[0]
    other = states.withColumn("latitude", F.when(F.floor(F.col("snapshot_ts") / 86400) == last, -F.col("latitude") / 2).otherwise(F.col("latitude")))
    centres = [{tuple(r) for r in models.assign_hotspots(s).select("hotspot", "hotspot_lat", "hotspot_lon").distinct().collect()} for s in (states, other)]
    both = centres[0] & centres[1]
    assert both and {c[0] for c in centres[0] & centres[1]} >= {c[0] for c in centres[0]} & {c[0] for c in centres[1]}


def test_backtest_sees_nothing_of_the_held_out_hours(spark):
    states = states_of(spark)
    last = states.agg(F.max("snapshot_ts")).first()[0] // 3600 * 3600
    late = F.col("snapshot_ts") >= last - 23 * 3600
    other = states.withColumn("latitude", F.when(late, 45.0).otherwise(F.col("latitude"))).withColumn("longitude", F.when(late, 2.0).otherwise(F.col("longitude")))
    before, after = ({r.hour_start: r for r in models.backtest_forecast(s).collect()} for s in (states, other))
    assert before and {t: r.forecast for t, r in before.items()} == {t: r.forecast for t, r in after.items()}
    assert any(r.actual != after[t].actual for t, r in before.items())
    for rows in (before.values(), after.values()):
        assert all(math.isclose(r.mae, sum(abs(x.actual - x.forecast) for x in rows) / len(rows)) for r in rows)


@pytest.mark.parametrize("values", [[5.0] * 100, [0.0] * 30, [float(i * i) for i in range(30)]])
def test_forecasts_stay_within_bounds(spark, values):
    hours = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, avg_flight_count double").select(
        F.timestamp_seconds(F.col("i") * 3600).alias("hour_start"), "avg_flight_count"
    )
    later = spark.range(1000, 1024).select(F.timestamp_seconds(F.col("id") * 3600).alias("hour_start"))
    forecasts = [r.forecast for r in models.forecast_occupancy(hours, later).collect()]
    assert len(forecasts) == 24 and all(0 <= f <= 2 * max(values) for f in forecasts)
    if len(set(values)) == 1:
        assert all(math.isclose(f, values[0], rel_tol=0.01) for f in forecasts)


def test_models_of_an_empty_table_give_no_rows(spark):
    nothing = states_of(spark).limit(0)
    for model in (models.traffic_hotspots, models.assign_hotspots, models.box_count_forecast, models.backtest_forecast):
        assert model(nothing).count() == 0


def test_precision_and_recall_of_known_faults(spark):
    """Speeds are made up: one aircraft at a steady speed, with two faults, one of them too small to find."""
    speeds = [(0, i, "a", 200.0 + i % 3, False) for i in range(40)] + [(0, 40, "a", 600.0, True), (0, 41, "a", 202.5, True), (0, 42, "a", -1.0, True)]
    rows = spark.createDataFrame(speeds, "snapshot_id long, pos int, icao24 string, velocity double, wrong boolean")
    judged, report = models.judge_outliers(rows.union(rows), "wrong")
    assert judged.count() == 42 and tuple(report.first()) == (1.0, 0.5)
