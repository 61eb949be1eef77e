"""Forecast of conflicts between aircraft that keep their course.

The states are dealt out by snapshot once, and each task goes through its snapshots a few at a time. The minutes
ahead are cut into slices. In each slice an aircraft stays near where it is in the middle of it, so only aircraft in
neighbouring cells of that moment can meet there, and a snapshot's aircraft are never all paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspace.functions.checks import finite
from airspace.functions.geo import EARTH_RADIUS_M
from airspace.operators.history import distinct_states
from airspace.operators.proximity import HORIZONTAL_LIMIT_M, VERTICAL_LIMIT_M

#: Faster states are taken for errors, so this also bounds how far an aircraft gets.
TOP_SPEED = 350
#: Pairs looked at in one go, and those of them followed second by second; they bound a task's memory.
_PAIRS, _FOLLOWED = 1 << 18, 1 << 10
_FOUND = "snapshot_id long, pos_a int, pos_b int, icao24_a string, icao24_b string, conflict_s int, distance_m double, alt_diff_m double"


def _courses(states: DataFrame) -> DataFrame:
    """States with all that a forecast needs, each snapshot's together in one partition."""
    known = (F.abs("latitude") < 90) & (F.abs("longitude") <= 180) & F.col("velocity").between(0, TOP_SPEED)
    for name in ("heading", "verticalRate", "baroAltitude"):
        known = known & finite(F.col(name)) & (F.abs(name) < float("inf"))
    for name in ("snapshot_id", "pos", "icao24"):
        known = known & F.col(name).isNotNull()
    numbers = (F.col(x).cast("double").alias(x) for x in ("latitude", "longitude", "heading", "velocity", "baroAltitude", "verticalRate"))
    slim = states.where(known).select("snapshot_id", "pos", "icao24", *numbers)
    return distinct_states(slim, cluster_by="snapshot_id").sortWithinPartitions("snapshot_id", "pos")


def _whole_snapshots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows, which come by snapshot, in tables that never end inside a snapshot."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch["snapshot_id"].to_numpy()
        last = int(np.searchsorted(ids, ids[-1]))
        if held and (last or held[-1]["snapshot_id"][0].as_py() != ids[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _neighbours(snapshot: np.ndarray, place: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of rows of a snapshot in the same or adjoining cells of width ``reach``, once."""
    cell = np.floor(place / reach).astype(np.int64)
    cell -= cell.min(axis=1, keepdims=True) - 1
    long, wide, high = cell.max(axis=1) + 2  # with an empty cell at each end
    key = ((snapshot * long + cell[0]) * wide + cell[1]) * high + cell[2]
    order = np.argsort(key, kind="stable")
    key, rows = key[order], np.arange(len(key))
    # Cells of a column follow each other. Of two columns, the one that comes first looks into the other.
    columns = [key + (x * wide + y) * high for x, y in ((0, 1), (1, -1), (1, 0), (1, 1))]
    first = np.concatenate([rows + 1, *(np.searchsorted(key, x - 1) for x in columns)])
    count = np.concatenate([np.searchsorted(key, x + 1, side="right") for x in (key, *columns)]) - first
    looking = np.flatnonzero(count)
    total = np.cumsum(count[looking])
    for part in np.split(looking, np.searchsorted(total, np.arange(_PAIRS, total[-1], _PAIRS)) if len(total) else []):
        n = count[part]
        one = np.repeat(part % len(key), n)
        two = np.arange(len(one)) + np.repeat(first[part] - np.cumsum(n) + n, n)
        yield order[one], order[two]


class _Flights:
    """Aircraft of some snapshots on their great circles, as arrays."""

    def __init__(self, states: pa.Table):
        lat, lon, way = (np.radians(states[x].to_numpy()) for x in ("latitude", "longitude", "heading"))
        north, east = np.cos(way), np.sin(way)
        self.start = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
        self.ahead = np.stack([
            -np.sin(lat) * np.cos(lon) * north - np.sin(lon) * east,
            -np.sin(lat) * np.sin(lon) * north + np.cos(lon) * east,
            np.cos(lat) * north,
        ])
        self.speed, self.height, self.climb = (states[x].to_numpy() for x in ("velocity", "baroAltitude", "verticalRate"))

    def place(self, rows: np.ndarray | slice, t: np.ndarray | float) -> np.ndarray:
        """Earth-centred coordinates in metres after ``t`` seconds."""
        angle = self.speed[rows] / EARTH_RADIUS_M * t
        return EARTH_RADIUS_M * (self.start[:, rows] * np.cos(angle) + self.ahead[:, rows] * np.sin(angle))

    def motion(self, t: float) -> np.ndarray:
        """Metres per second along each coordinate after ``t`` seconds."""
        angle = self.speed / EARTH_RADIUS_M * t
        return self.speed * (self.ahead * np.cos(angle) - self.start * np.sin(angle))

    def apart(self, a: np.ndarray, b: np.ndarray, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Great-circle distance and difference in height after ``t`` seconds."""
        chord = np.sqrt(((self.place(a, t) - self.place(b, t)) ** 2).sum(axis=0))
        arc = 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1, chord / (2 * EARTH_RADIUS_M)))
        return arc, np.abs(self.height[a] + self.climb[a] * t - self.height[b] - self.climb[b] * t)


def conflict_forecast(
    states: DataFrame, horizontal_m: float = HORIZONTAL_LIMIT_M, vertical_m: float = VERTICAL_LIMIT_M, ahead_s: int = 600, slice_s: int = 60
) -> DataFrame:
    """Pairs of aircraft of a snapshot that come closer than both limits within ``ahead_s`` seconds.

    Returns the pair (``pos_a < pos_b``), the first whole second of the conflict, and the separations then.
    States without a usable position, speed, heading, climb or height take no part. ``slice_s`` divides ``ahead_s``.
    """
    half = slice_s / 2
    near = horizontal_m + 1 + TOP_SPEED**2 / EARTH_RADIUS_M * half**2  # two tracks bend by so much in half a slice
    reach = near + TOP_SPEED * slice_s  # of two aircraft in the middle of a slice in which they meet

    def meeting(flights: _Flights, a: np.ndarray, b: np.ndarray, since: int, until: int) -> np.ndarray:
        """For each pair and second, whether both limits are broken."""
        distance, above = flights.apart(a[:, None], b[:, None], np.arange(since, until + 1))
        return (distance < horizontal_m) & (above < vertical_m)

    def conflicts(flights: _Flights, snapshot: np.ndarray, address: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Rows of both aircraft and the first second of their conflict."""
        for since in range(0, ahead_s, slice_s):
            place, motion = flights.place(slice(None), since + half), flights.motion(since + half)
            height = flights.height + flights.climb * (since + half)
            for a, b in _neighbours(snapshot, place, reach):
                level = np.abs(height[a] - height[b]) - np.abs(flights.climb[a] - flights.climb[b]) * half < vertical_m + 1
                level &= address[a] != address[b]
                a, b = a[level], b[level]
                way, drift = place[:, a] - place[:, b], motion[:, a] - motion[:, b]
                closest = np.clip(-(way * drift).sum(axis=0) / np.maximum((drift**2).sum(axis=0), 1e-9), -half, half)
                close = ((way + drift * closest) ** 2).sum(axis=0) < near**2
                a, b = np.minimum(a[close], b[close]), np.maximum(a[close], b[close])  # in the order of pos
                for k in range(0, len(a), _FOLLOWED):
                    one, two = a[k : k + _FOLLOWED], b[k : k + _FOLLOWED]
                    met = meeting(flights, one, two, since, since + slice_s).any(axis=1)
                    one, two = one[met], two[met]
                    first = meeting(flights, one, two, 0, since + slice_s).argmax(axis=1)
                    new = (first > since) | (since == 0)  # others were found in an earlier slice
                    yield one[new], two[new], first[new]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_snapshots(batches):
            flights, ids, pos, icao24 = _Flights(table), table["snapshot_id"].to_numpy(), table["pos"].to_numpy(), table["icao24"].combine_chunks()
            snapshot = np.cumsum(np.diff(ids, prepend=ids[:1]) != 0)
            with np.errstate(over="ignore", invalid="ignore"):
                for a, b, t in conflicts(flights, snapshot, icao24.dictionary_encode().indices.to_numpy()):
                    found = [ids[a], pos[a], pos[b], icao24.take(pa.array(a)), icao24.take(pa.array(b)), t.astype(np.int32), *flights.apart(a, b, t)]
                    yield pa.record_batch([pa.array(x) for x in found], names=[x.split()[0] for x in _FOUND.split(", ")])

    return _courses(states).mapInArrow(search, _FOUND)
