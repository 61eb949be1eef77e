"""Audits against a plain-Python reading, and with each kind of fault planted."""

import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import message_model as mm
from airspace.operators import audit
from airspace.operators.results import encode_result
from airspace.operators.summary import summarise
from airspace.operators.decode import decode_snapshots
from airspace.plans import audits
from airspace.schema import MESSAGE_KEYS
from conftest import assert_same_bag, tables_dir

NUMBERS = ("geoAltitude", "longitude", "latitude", "velocity", "heading", "verticalRate", "lastContact", "lastPositionUpdate", "baroAltitude")
COLUMNS = [
    "icao24", "callsign", "originCountry", "latitude", "longitude", "velocity", "heading", "verticalRate", "baroAltitude",
    "geoAltitude", "lastContact", "lastPositionUpdate", "squawk", "positionSource", "serials",
]


def expected_history(folder, table):
    first = {}
    for m in mm.rows(folder, table):
        order = (m["timestamp"], m["topic"], m["partition"], m["offset"])
        if m["value"] not in first or order < first[m["value"]][0]:
            first[m["value"]] = (order, m)
    for _, m in first.values():
        malformed, ts, states, _ = mm.decode(m["value"])
        for pos, s in enumerate([] if malformed else states):
            values = {c: mm.to_num(s.get(c)) if c in NUMBERS else s.get(c) for c in COLUMNS}
            yield (m["topic"], m["partition"], m["offset"]), m["timestamp"], ts, pos, values


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_from_messages(spark, scale):
    folder = tables_dir(scale)
    expected = [(*k, at, ts, pos, *(v[c] for c in COLUMNS)) for k, at, ts, pos, v in expected_history(folder, "snapshot_messages")]
    assert_same_bag(audits.state_history_from_messages(spark, folder).collect(), expected, "history")


def equal(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_state_store_audit(spark, scale):
    folder = tables_dir(scale)
    stored = {(r["topic"], r["partition"], r["offset"], r["pos"]): r for r in mm.rows(folder, "relay_states")}
    wanted = {(*k, pos): v | {"snapshot_ts": ts} for k, _, ts, pos, v in expected_history(folder, "relay_snapshots")}
    expected = [(*k, "missing", None) for k in wanted.keys() - stored.keys()] + [(*k, "extra", None) for k in stored.keys() - wanted.keys()]
    for k in wanted.keys() & stored.keys():
        fields = [c for c in sorted(wanted[k]) if not equal(wanted[k][c], stored[k][c])]
        if fields:
            expected.append((*k, "changed", fields))
    assert {x[4] for x in expected} == {"missing", "extra", "changed"}
    assert_same_bag(audits.state_store_audit(spark, folder).collect(), expected, "store")


def test_a_complete_store_has_no_differences(spark):
    messages = spark.read.parquet(f"{tables_dir('sf0.001')}/relay_snapshots.parquet")
    store = audit.state_history(messages)
    assert audit.audit_state_store(messages, store.union(store)).count() == 0
    swapped = store.withColumns({"squawk": F.col("callsign"), "callsign": F.col("squawk")})  # also where one of them is null
    differ = store.where(~F.col("squawk").eqNullSafe(F.col("callsign"))).count()
    found = audit.audit_state_store(messages, swapped).select("fields").collect()
    assert len(found) == differ and {tuple(r.fields) for r in found} == {("callsign", "squawk")}


def icao_list(part):
    try:
        objects = json.loads(part.removeprefix("[") + "]")
    except ValueError:
        return None
    ok = part.startswith("[") and isinstance(objects, list) and all(isinstance(o, dict) for o in objects)
    return [o.get("icao24") for o in objects] if ok else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_published_result_audit(spark, scale):
    folder = tables_dir(scale)
    key = lambda r: (r["topic"], r["partition"], r["offset"])
    published = defaultdict(list)
    for r in mm.rows(folder, "relay_results"):
        published[key(r)].append(r["value"].decode())
    messages = {key(m): mm.decode(m["value"]) for m in mm.rows(folder, "relay_snapshots")}
    expected = []
    for k in messages.keys() | published.keys():
        texts, faults = published[k], set()
        malformed, _, states, _ = messages.get(k, (None, None, None, None))
        if malformed and not texts:
            continue
        if malformed is False:
            flights, top = [s for s in states if mm.box_contains(s)], mm.fastest(states)
            name = (top[1].get("callsign") if top else None) or "null"
            for text in texts:
                parts = text.split("], [")
                listed = icao_list(parts[0]) if len(parts) == 3 else None
                if listed is None:
                    faults.add("3 unreadable")
                else:
                    faults |= {"4 wrong_flights"} if listed != [s.get("icao24") for s in flights] else set()
                    faults |= {"5 wrong_count"} if parts[1] != str(len(flights)) else set()
                    faults |= {"6 wrong_fastest"} if parts[2].removesuffix("]]") != name else set()
        faults |= {"0 orphan"} if malformed is None else {"1 unexpected"} if malformed else {"2 missing"} if not texts else set()
        faults |= {"7 repeated"} if len(texts) > 1 else {"8 ok"}
        expected.append((*k, len(texts), min(faults)[2:]))
    assert scale == "odd" or len({x[4] for x in expected}) >= 8
    assert_same_bag(audits.published_result_audit(spark, folder).collect(), expected, "results")


def test_every_verdict_on_published_results(spark):
    """Snapshots and results are made up for the test."""
    states = [{"icao24": "aaaaaa", "latitude": 45.0, "longitude": 2.0, "velocity": 200.0, "callsign": "AFR1 "}, {"icao24": "bbbbbb", "velocity": 90}]
    value = json.dumps({"timestamp": 1, "states": states})
    right = '[[{"icao24":"aaaaaa"}], [1], [AFR1 ]]'
    published = {
        "ok": [right], "missing": [], "repeated": [right, right], "unreadable": ['[[{"icao24":"aaaaaa"}, 7], [1], [AFR1 ]]'],
        "wrong_flights": [right.replace("aaaaaa", "bbbbbb")], "wrong_count": [right.replace("[1]", "[01]")],
        "wrong_fastest": [right, right.replace("AFR1 ", "AFR1")], "orphan": [right], "unexpected": [right], "left out": [],
    }
    at = {verdict: i for i, verdict in enumerate(published)}
    messages = [("t", 0, i, "{}" if v in ("unexpected", "left out") else value) for v, i in at.items() if v != "orphan"]
    results = [("t", 0, at[v], text) for v, texts in published.items() for text in texts]
    schema = "topic string, partition int, offset long, value string"
    found = audit.audit_published_results(
        spark.createDataFrame(messages, schema).withColumn("timestamp", F.lit(None).cast("timestamp")), spark.createDataFrame(results, schema)
    )
    assert {(r.offset, r.results, r.verdict) for r in found.collect()} == {(at[v], len(t), v) for v, t in published.items() if v != "left out"}


def test_results_of_the_analysis_are_found_right(spark):
    messages = spark.read.parquet(f"{tables_dir('sf0.001')}/relay_snapshots.parquet")
    value = encode_result(F.col("flights"), F.col("flight_count"), F.col("fastest_callsign"))
    results = summarise(decode_snapshots(messages)).select(*MESSAGE_KEYS, value.alias("value"))
    assert {r.verdict for r in audit.audit_published_results(messages, results).collect()} == {"ok"}
