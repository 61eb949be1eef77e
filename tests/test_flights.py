"""Flights, jumps and the geofence index against plain loops."""

import math
import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

import message_model as mm
from airspace.functions.geofences import with_geofences
from airspace.operators import flights
from airspace.plans import history
from conftest import assert_same_bag, tables_dir
from test_history_jobs import distinct_rows, haversine

SCALES = ["sf0.01", "odd"]
EDGES = "lat_min double, lat_max double, lon_min double, lon_max double"
CLOSED = "lat_min_closed boolean, lat_max_closed boolean, lon_min_closed boolean, lon_max_closed boolean"


def on_earth(r):
    return None not in (r["latitude"], r["longitude"]) and -90 <= r["latitude"] <= 90 and -180 <= r["longitude"] <= 180


def tracks(states):
    by = defaultdict(list)
    for r in states:
        if on_earth(r):
            by[r["icao24"]].append(r)
    for rows in by.values():
        rows.sort(key=lambda r: (r["snapshot_ts"], r["snapshot_id"], r["pos"]))
    return by


def holds(box, r):
    sides = dict(lat=(box["lat_min"], box["lat_max"], box["lat_min_closed"], box["lat_max_closed"]),
                 lon=(box["lon_min"], box["lon_max"], box["lon_min_closed"], box["lon_max_closed"]))
    return mm.box_contains(r, sides)


def jumps(a, b):
    return haversine(a, b) > 10000 + 350 * (b["snapshot_ts"] - a["snapshot_ts"])


def flights_by_loop(states):
    """The states of every flight, in order."""
    for rows in tracks(states).values():
        flight, callsign = [], None
        for r in rows:
            cs = (r["callsign"] or "").strip().upper() or None
            if flight and (r["snapshot_ts"] - flight[-1]["snapshot_ts"] > 1800 or (cs and callsign and cs != callsign)):
                yield flight
                flight, callsign = [], None
            flight, callsign = [*flight, r], callsign or cs
        yield flight


def log_by_loop(states, boxes):
    for icao24, rows in tracks(states).items():
        flight, before, callsign, done = None, None, None, []
        for r in rows:
            cs = (r["callsign"] or "").strip().upper() or None
            if flight is None or r["snapshot_ts"] - before["snapshot_ts"] > 1800 or (cs and callsign and cs != callsign):
                flight, callsign = dict(start=r["snapshot_ts"], states=0, m=0.0, fences=set()), None
                done.append(flight)
            else:
                flight["m"] += haversine(before, r)
            before, callsign = r, callsign or cs
            flight.update(end=r["snapshot_ts"], states=flight["states"] + 1, callsign=callsign)
            flight["fences"] |= {b["name"] for b in boxes if holds(b, r)}
        for i, f in enumerate(done, 1):
            yield icao24, i, f["callsign"], f["start"], f["end"], f["states"], round(f["m"], 2), sorted(f["fences"])


def rounded(df):
    return df.withColumn("distance_m", F.round("distance_m", 2)).collect()


@pytest.mark.parametrize("scale", SCALES)
def test_flight_log(spark, scale):
    folder = tables_dir(scale)
    expected = log_by_loop(distinct_rows(folder), mm.rows(folder, "geofences"))
    assert_same_bag(rounded(history.flight_log(spark, folder)), expected, "flights")


def test_flights_of_a_very_common_address_over_many_buckets(spark):
    """Callsigns change, are missing for long, and return after silences; one address has a third of all rows."""
    draw = random.Random(5)
    states, boxes = [], mm.rows(tables_dir("sf0.001"), "geofences")
    for address, count in [("common", 1500), *((f"a{i}", 100) for i in range(30))]:
        ts = 0
        for i in range(count):
            ts += draw.choice([0, 60, 300, 700, 700, 1800, 1801, 5000])
            callsign = draw.choice([None, None, None, "AB1", " ab1 ", "CD2", ""])
            states.append(dict(snapshot_id=i, pos=len(states), snapshot_ts=ts, icao24=address, callsign=callsign,
                               latitude=draw.uniform(-91, 91), longitude=draw.uniform(-181, 181)))
    given = spark.createDataFrame(states, "snapshot_id long, pos int, snapshot_ts long, icao24 string, callsign string, latitude double, longitude double")
    found = flights.flight_log(given, spark.read.parquet(f"{tables_dir('sf0.001')}/geofences.parquet"))
    assert_same_bag(rounded(found), log_by_loop(states, boxes), "flights")


@pytest.mark.parametrize("scale", SCALES)
def test_shared_transponders(spark, scale):
    expected = []
    for icao24, rows in tracks(distinct_rows(tables_dir(scale))).items():
        steps = [(haversine(a, b), b["snapshot_ts"]) for a, b in zip(rows, rows[1:]) if haversine(a, b) > 10000 + 350 * (b["snapshot_ts"] - a["snapshot_ts"])]
        if steps:
            expected.append((icao24, len(rows), len(steps), max(m for m, _ in steps), steps[0][1]))
    assert expected
    assert_same_bag(history.shared_transponder_report(spark, tables_dir(scale)).collect(), expected, "jumps")


def routes_by_loop(states):
    routes = defaultdict(list)
    for flight in flights_by_loop(states):
        steps = list(zip(flight, flight[1:]))
        if steps and not any(jumps(a, b) for a, b in steps):
            ends = tuple(math.floor(r[x]) for r in (flight[0], flight[-1]) for x in ("latitude", "longitude"))
            routes[ends].append((flight[0]["icao24"], flight[-1]["snapshot_ts"] - flight[0]["snapshot_ts"], sum(haversine(a, b) for a, b in steps)))
    for ends, flown in routes.items():
        aircraft, seconds, metres = zip(*flown)
        yield *ends, len(flown), len(set(aircraft)), float(median(seconds)), round(median(metres), 2)


@pytest.mark.parametrize("scale", SCALES)
def test_route_traffic(spark, scale):
    found = history.route_traffic(spark, tables_dir(scale)).withColumn("median_distance_m", F.round("median_distance_m", 2))
    assert_same_bag(found.collect(), routes_by_loop(distinct_rows(tables_dir(scale))), "routes")


def test_medians_of_a_route_with_most_flights(spark):
    """Flights of two states between few cells, with ties and even and odd numbers of them."""
    draw = random.Random(9)
    states = []
    for i in range(400):
        lat, east = draw.choice([1.5, 1.5, 1.5, 3.5, -7.25]), draw.choice([0.0, 0.1, 0.1, 1.2])
        for step in range(2):
            states.append(dict(snapshot_id=2 * i + step, pos=0, snapshot_ts=step * draw.choice([900, 900, 1200, 1800]), icao24=f"a{i}",
                               callsign=None, latitude=lat, longitude=179.9 - east * step))
    given = spark.createDataFrame(states, "snapshot_id long, pos int, snapshot_ts long, icao24 string, callsign string, latitude double, longitude double")
    found = flights.route_traffic(given).withColumn("median_distance_m", F.round("median_distance_m", 2))
    assert_same_bag(found.collect(), routes_by_loop(states), "routes")


def vector(lat, lon):
    lat, lon = math.radians(lat), math.radians(lon)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def minutes_by_loop(states):
    """Position vectors by aircraft and minute; between two states the arc is halved until it is narrow."""
    for icao24, rows in tracks(states).items():
        for a, b in zip(rows, [*rows[1:], None]):
            start, end = a["snapshot_ts"], b["snapshot_ts"] if b else a["snapshot_ts"] + 1
            for minute in range(-(-start // 60) * 60, end, 60):
                if minute == start:
                    yield (icao24, minute, True), vector(a["latitude"], a["longitude"])
                elif b and end - start <= 1800 and not jumps(a, b):
                    low, high, share = vector(a["latitude"], a["longitude"]), vector(b["latitude"], b["longitude"]), (minute - start) / (end - start)
                    for _ in range(40):
                        middle = [x + y for x, y in zip(low, high)]
                        middle = [x / math.hypot(*middle) for x in middle]
                        low, high, share = (low, middle, 2 * share) if share < 0.5 else (middle, high, 2 * share - 1)
                    yield (icao24, minute, False), low


def assert_same_minutes(df, states):
    rows = df.withColumn("ts", F.unix_seconds("minute")).collect()
    found, expected = {(r.icao24, r.ts, r.is_observed): vector(r.latitude, r.longitude) for r in rows}, dict(minutes_by_loop(states))
    assert len(rows) == len(found) and found.keys() == expected.keys() and any(not observed for *_, observed in found)
    assert all(math.dist(found[key], expected[key]) < 1e-8 for key in found)


@pytest.mark.parametrize("scale", SCALES)
def test_minute_positions(spark, scale):
    assert_same_minutes(history.minute_positions(spark, tables_dir(scale)), distinct_rows(tables_dir(scale)))


def test_minutes_over_the_date_line_and_the_pole(spark):
    """Steps over longitude 180 and a pole, several states at one minute, standing still, and silences."""
    places = [(0, 10.0, 179.9), (130, 10.1, -179.9), (180, 10.1, -179.9), (180, 10.11, -179.9), (400, 10.11, -179.9), (2201, 10.2, -179.9), (4001, 10.2, -179.8)]
    polar = [(30, 89.9, 10.0), (630, 89.9, -170.0), (660, 20.0, 0.0)]
    states = [dict(snapshot_id=i, pos=0, snapshot_ts=ts, icao24=name, latitude=lat, longitude=lon)
              for name, track in (("line", places), ("pole", polar)) for i, (ts, lat, lon) in enumerate(track, 100 * len(name) + len(track))]
    given = spark.createDataFrame(states, "snapshot_id long, pos int, snapshot_ts long, icao24 string, latitude double, longitude double")
    assert_same_minutes(flights.minute_positions(given), states)


def test_index_finds_the_boxes_of_every_position(spark):
    """Boxes of all sizes, on cell borders, over the 180th meridian, beyond the usual limits and upside down."""
    draw = random.Random(2)
    boxes = [(-90.0, 90.0, -180.0, 180.0), (10.0, 9.0, 0.0, 1.0), (-200.0, 200.0, -500.0, 500.0), (2.0, 4.0, 179.0, -179.0), (4.0, 4.0, 6.0, 6.0)]
    for _ in range(200):
        size = draw.choice([0.5, 2, 9, 60])
        lat, lon = (draw.choice([draw.uniform(-90, 90), 2 * draw.randrange(-45, 45)]), draw.choice([draw.uniform(-180, 180), 2 * draw.randrange(-90, 90)]))
        east = lon + draw.uniform(0, size)
        boxes.append((float(lat), lat + draw.uniform(0, size), float(lon), east - 360 if east > 180 else east))
    named = [(f"b{i}", *b, *(draw.random() < 0.5 for _ in range(4))) for i, b in enumerate(boxes)]
    fences = spark.createDataFrame(named, f"name string, {EDGES}, {CLOSED}")
    places = [(None, 1.0), (math.nan, 2.0), (95.0, 190.0), (-90.0, -180.0), (90.0, 180.0), (4.0, 6.0)]
    places += [(b[draw.randrange(2)], b[2 + draw.randrange(2)]) for b in boxes] + [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(500)]
    found = with_geofences(spark.createDataFrame(places, "latitude double, longitude double"), fences)
    found = found.withColumn("geofences", F.array_sort("geofences"))
    listed = [r.asDict() for r in fences.collect()]
    expected = [(*p, sorted(b["name"] for b in listed if holds(b, dict(latitude=p[0], longitude=p[1])))) for p in places]
    assert_same_bag(found.collect(), expected, "index")
