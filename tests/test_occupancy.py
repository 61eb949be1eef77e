"""Revisions of hourly occupancy against a plain recount after every load."""

from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

import message_model as mm
from airspace.operators import occupancy
from airspace.plans import history
from conftest import assert_same_bag, tables_dir


def in_france(r):
    lat, lon = r["latitude"], r["longitude"]
    return None not in (lat, lon) and 42.859 <= lat <= 51.019025 and -4.6203 < lon <= 6.124652


def revisions_by_recount(rows):
    loads = defaultdict(list)
    for r in rows:
        loads[r["ingested_at"].date()].append(r)
    inside, hour_of, published = defaultdict(dict), {}, defaultdict(list)
    for day in sorted(loads):
        for r in loads[day]:
            inside[r["snapshot_id"]].setdefault(r["pos"], in_france(r))
            hour_of[r["snapshot_id"]] = r["snapshot_ts"] // 3600 * 3600
        hours = defaultdict(list)
        for snapshot, states in inside.items():
            hours[hour_of[snapshot]].append(sum(states.values()))
        for hour, counts in hours.items():
            figures = len(counts), Fraction(sum(counts), len(counts)), max(counts)
            if not published[hour] or published[hour][-1] != figures:
                yield hour, day, len(published[hour]), figures[0], float(figures[1]), figures[2]
                published[hour].append(figures)


def in_seconds(df):
    return df.withColumn("hour_start", F.unix_seconds("hour_start")).collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_revisions(spark, scale):
    found = history.occupancy_revisions(spark, tables_dir(scale))
    expected = list(revisions_by_recount(mm.rows(tables_dir(scale), "state_vectors")))
    assert scale == "odd" or any(revision for _, _, revision, *_ in expected)
    assert_same_bag(in_seconds(found), expected, "revisions")


def test_a_load_can_run_again(spark, tmp_path):
    """Rows are (snapshot, position in it, time, latitude); later loads repeat states and complete a snapshot."""
    loads = {3: [(1, 0, 100, 45.0), (1, 1, 100, 0.0)], 4: [(1, 0, 100, 45.0), (2, 0, 90000, 45.0)], 6: [(1, 2, 100, 46.0)], 7: []}
    expected = [(0, 3, 0, 1, 1.0, 1), (90000, 4, 0, 1, 1.0, 1), (0, 6, 1, 1, 2.0, 2)]
    for load in (3, 4, 4, 6, 7, 7, 3, 6):
        rows = spark.createDataFrame(loads[load], "snapshot_id long, pos int, snapshot_ts long, latitude double")
        occupancy.add_load(rows.withColumn("longitude", F.lit(2.0)), str(tmp_path), load)
    found = occupancy.read_revisions(spark, str(tmp_path)).withColumn("load_day", F.unix_date("load_day"))
    assert_same_bag(in_seconds(found), expected, "revisions")
