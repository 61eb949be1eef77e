"""Forecast conflicts against every pair of aircraft at every second."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from airspace.operators.conflicts import _PAIRS, _neighbours, _whole_snapshots, conflict_forecast
from airspace.plans import history
from conftest import tables_dir
from test_history_jobs import distinct_rows

NUMBERS = ["latitude", "longitude", "velocity", "heading", "verticalRate", "baroAltitude"]
TIMES = np.arange(601)


def flown(r):
    """Latitude and longitude by the usual formulas for a start, a bearing and a distance."""
    lat, lon, way = np.radians([r["latitude"], r["longitude"], r["heading"]])
    angle = r["velocity"] * TIMES / 6371008.8
    then = np.arcsin(np.clip(np.sin(lat) * np.cos(angle) + np.cos(lat) * np.sin(angle) * np.cos(way), -1, 1))
    return then, lon + np.arctan2(np.sin(way) * np.sin(angle) * np.cos(lat), np.cos(angle) - np.sin(lat) * np.sin(then))


def conflicts_by_second(states):
    snapshots = defaultdict(list)
    for r in states:
        if all(r[x] is not None and np.isfinite(r[x]) for x in NUMBERS) and abs(r["latitude"]) < 90 and abs(r["longitude"]) <= 180 and 0 <= r["velocity"] <= 350:
            snapshots[r["snapshot_id"]].append((r, *flown(r), r["baroAltitude"] + TIMES * r["verticalRate"]))
    for snapshot, rows in snapshots.items():
        rows.sort(key=lambda x: x[0]["pos"])
        lats, lons, heights = (np.array([x[k] for x in rows]) for k in (1, 2, 3))
        for i, (a, lat, lon, height) in enumerate(rows):
            part = np.sin((lats[i + 1 :] - lat) / 2) ** 2 + np.cos(lats[i + 1 :]) * np.cos(lat) * np.sin((lons[i + 1 :] - lon) / 2) ** 2
            metres, above = 2 * 6371008.8 * np.arcsin(np.sqrt(part)), np.abs(heights[i + 1 :] - height)
            close = (metres < 9260) & (above < 300)
            for j in np.flatnonzero(close.any(axis=1)):
                b, t = rows[i + 1 + j][0], int(close[j].argmax())
                if a["icao24"] != b["icao24"]:
                    yield (snapshot, a["pos"], b["pos"], a["icao24"], b["icao24"], t), (metres[j, t], above[j, t])


def assert_same_conflicts(df, states):
    rows, expected = df.collect(), dict(conflicts_by_second(states))
    found = {tuple(r)[:6]: tuple(r)[6:] for r in rows}
    assert len(rows) == len(found) and found.keys() == expected.keys()
    assert all(np.allclose(found[key], expected[key], rtol=0, atol=1e-3) for key in found)
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_conflicts_of_stored_snapshots(spark, scale):
    assert_same_conflicts(history.conflict_forecast(spark, tables_dir(scale)), distinct_rows(tables_dir(scale)))


def test_conflicts_near_a_pole_and_the_date_line(spark):
    draw = random.Random(4)
    states = []
    for pos in range(240):
        lat, lon = draw.choice([(draw.uniform(88, 89.99), draw.uniform(-180, 180)), (draw.uniform(-1, 1), draw.choice([-180, 180, -179.5, 179.4]))])
        states.append(dict(snapshot_id=pos % 2, pos=pos, icao24=f"a{pos % 90}", latitude=float(lat), longitude=float(lon), velocity=draw.choice([0.0, 120.0, 350.0, 351.0]),
                           heading=draw.uniform(-90, 400), verticalRate=draw.choice([0.0, 9.0, -14.5]), baroAltitude=draw.uniform(0, 9000)))
    given = spark.createDataFrame(states, "snapshot_id long, pos int, icao24 string, " + ", ".join(f"{x} double" for x in NUMBERS))
    found = assert_same_conflicts(conflict_forecast(given), states)
    assert len({t for *_, t in found}) > 10


def test_neighbours_are_all_pairs_within_reach_once():
    draw = np.random.default_rng(3)
    snapshot = np.sort(draw.integers(0, 3, 2700))
    place = draw.normal(0, 1, (3, 2700)) * draw.choice([0.3, 4], 2700)
    parts = list(_neighbours(snapshot, place, 1.0))
    found = [tuple(sorted(pair)) for a, b in parts for pair in zip(a.tolist(), b.tolist())]
    assert len(found) == len(set(found)) > _PAIRS and len(parts) > 1
    assert all(snapshot[a] == snapshot[b] for a, b in found)
    near = (((place[:, :, None] - place[:, None]) ** 2).sum(axis=0) <= 1) & (snapshot[:, None] == snapshot)
    assert set(zip(*(x.tolist() for x in np.nonzero(np.triu(near, 1))))) <= set(found)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 20])
def test_snapshots_stay_whole_across_batches(size):
    ids = [1, 1, 1, 2, 3, 3, 3, 3, 3, 3, 3, 4, 4, 5]
    table = pa.table({"snapshot_id": ids})
    parts = [x["snapshot_id"].to_pylist() for x in _whole_snapshots(iter(table.to_batches(max_chunksize=size)))]
    assert sum(parts, []) == ids and sum(len(set(x)) for x in parts) == 5
