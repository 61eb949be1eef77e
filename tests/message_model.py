"""A direct, row-by-row model of the message rules in plain Python, for checking the Spark jobs.

It reads the same Parquet tables with pyarrow and applies each rule literally, message by
message, with no attempt at efficiency.
"""

from __future__ import annotations

import hashlib
import json
import math
import re

import pyarrow.parquet as pq

FIELDS = [
    "geoAltitude", "longitude", "latitude", "velocity", "heading", "verticalRate", "icao24", "callsign",
    "lastContact", "lastPositionUpdate", "originCountry", "squawk", "baroAltitude", "positionSource", "serials",
]
FRANCE = dict(lat=(42.859, 51.019025, True, True), lon=(-4.6203, 6.124652, False, True))


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def to_num(x):
    if x is None or isinstance(x, bool):
        return None
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str):
        try:
            return float(x.strip())
        except ValueError:
            return None
    return None


def decode(value: bytes):
    """(is_malformed, snapshot_ts, states, states_as_text)."""
    text = value.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return True, None, None, False
    if not isinstance(obj, dict) or obj.get("states") is None:
        return True, None, None, False
    st = obj["states"]
    as_text = False
    if isinstance(st, str):
        as_text = True
        if not st.lstrip().startswith("["):
            return True, None, None, False
        try:
            st = json.loads(st)
        except ValueError:
            return True, None, None, False
    if not isinstance(st, list) or not all(isinstance(e, dict) for e in st):
        return True, None, None, False
    ts = obj.get("timestamp")
    if isinstance(ts, bool) or not isinstance(ts, (int, float)) or (isinstance(ts, float) and not ts.is_integer()):
        ts = int(ts) if isinstance(ts, str) and re.fullmatch(r"-?\d+", ts.strip()) else None
    else:
        ts = int(ts)
    states = []
    for e in st:
        s = dict(e)
        for k in ("latitude", "longitude", "velocity"):
            s[k] = to_num(e.get(k))
        states.append(s)
    return False, ts, states, as_text


def box_contains(s, box=FRANCE):
    lat, lon = s.get("latitude"), s.get("longitude")
    if lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
        return False

    def inside(v, lo, hi, lo_c, hi_c):
        return (v >= lo if lo_c else v > lo) and (v <= hi if hi_c else v < hi)

    la, lo = box["lat"], box["lon"]
    if not inside(lat, *la):
        return False
    if lo[0] > lo[1]:
        return (lon >= lo[0] if lo[2] else lon > lo[0]) or (lon <= lo[1] if lo[3] else lon < lo[1])
    return inside(lon, *lo)


def moving(s):
    v = s.get("velocity")
    return v is not None and not math.isnan(v) and v > 0


def fastest(states):
    best = None
    for i, s in enumerate(states):
        if moving(s) and (best is None or s["velocity"] > best[1]["velocity"]):
            best = (i, s)
    return best


def decoded_messages(folder):
    out = []
    for r in rows(folder, "snapshot_messages"):
        mal, ts, states, as_text = decode(r["value"])
        out.append(dict(r, is_malformed=mal, snapshot_ts=ts, states=states, as_text=as_text))
    return out


def summary(folder):
    res = []
    for m in decoded_messages(folder):
        if m["is_malformed"]:
            continue
        flights = [s for s in m["states"] if box_contains(s)]
        top = fastest(m["states"])
        res.append((
            m["topic"], m["partition"], m["offset"], m["snapshot_ts"], len(flights),
            top[1].get("callsign") if top else None, top[1]["velocity"] if top else None,
            flights[0].get("callsign") if flights else None,
        ))
    return res


def digest(value: bytes) -> str:
    return hashlib.sha256(value).hexdigest()
