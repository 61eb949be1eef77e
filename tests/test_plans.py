"""Physical plan properties the jobs rely on for scale."""

import re

from airspace.plans import history, messages
from conftest import tables_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_is_a_narrow_scan(spark):
    p = plan(messages.snapshot_summary(spark, tables_dir("sf0.01")))
    assert "Exchange" not in p
    assert "EvalPython" not in p and "ArrowEval" not in p
    # One parse of every value; text-held lists get one more parse each, only on those rows.
    assert p.count("from_json(ArrayType(StructType(StructField(timestamp") == 1
    assert p.count("from_json(StructField(states,StringType") == 1


def test_time_box_scan_pushes_filters(spark):
    p = plan(history.snapshot_scan_time_box(spark, tables_dir("sf0.01")))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", p)
    # The time bound and the instant found by the scalar subquery both reach the scan.
    assert any("LessThanOrEqual(snapshot_ts,1767873600)" in f and "EqualTo(snapshot_ts,ScalarSubqu" in f for f in pushed)


def test_history_scans_prune_columns(spark):
    p = plan(history.box_count_hourly(spark, tables_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", p)
    assert schemas and all("callsign" not in s and "serials" not in s for s in schemas)


def test_sequences_never_partition_rows_by_aircraft_alone(spark):
    """Row-level windows partition by aircraft and hour; an exchange on the aircraft alone only
    ever moves per-(aircraft, hour) summaries, i.e. it sits directly on an aggregate."""
    for job in (history.aircraft_track, history.aircraft_box_entries, history.box_dwell_time, history.callsign_history):
        lines = plan(job(spark, tables_dir("sf0.01"))).splitlines()
        assert any(re.search(r"hashpartitioning\(icao24#\d+, bucket#\d+", ln) for ln in lines), job.__name__
        for i, ln in enumerate(lines):
            if re.search(r"Exchange hashpartitioning\(icao24#\d+, \d+\)", ln):
                assert "Aggregate(" in lines[i + 1], f"{job.__name__}: {ln.strip()} over {lines[i + 1].strip()}"


def test_global_orders_window_per_bucket(spark):
    """A global order never puts all rows in one window partition: row-level windows are per
    bucket, and only the per-bucket summaries share one partition."""
    from pyspark.sql import functions as F

    from airspace.operators.sequence import with_global_rank, with_previous

    df = spark.range(1000).select(F.col("id").alias("t"), (F.col("id") / 100).cast("long").alias("bucket"))
    for out in (with_global_rank(df, ["t"], "bucket", "g"), with_previous(df, [], ["t"], ["t"], "bucket")):
        p = plan(out)
        assert re.search(r"windowspecdefinition\(bucket#\d+L?, t#\d+", p)
        assert sorted(r["g"] for r in out.collect()) == list(range(1, 1001)) if "g" in out.columns else True


def test_conflict_forecast_moves_every_state_once(spark):
    p = plan(history.conflict_forecast(spark, tables_dir("sf0.01")))
    assert p.count("Exchange") == 1 and "Generate" not in p and "Join" not in p
