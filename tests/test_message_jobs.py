"""Message, result and archive jobs against a plain-Python reading of the same rules."""

import re
from collections import Counter, defaultdict

import pytest

import message_model as mm
from airspace.plans import messages, results
from conftest import assert_same_bag, tables_dir

SCALES = ["sf0.01", "odd"]


def keyed(r):
    return (r["topic"], r["partition"], r["offset"])


@pytest.mark.parametrize("scale", SCALES)
def test_decode_quarantine(spark, scale):
    folder = tables_dir(scale)
    expected = []
    for m in mm.decoded_messages(folder):
        raw = m["value"].decode("utf-8", errors="replace") if m["is_malformed"] else None
        expected.append((*keyed(m), m["snapshot_ts"], m["is_malformed"],
                         None if m["is_malformed"] else len(m["states"]), raw))
    assert_same_bag(messages.snapshot_decode_quarantine(spark, folder).collect(), expected, "decode")


@pytest.mark.parametrize("scale", SCALES)
def test_snapshot_summary(spark, scale):
    folder = tables_dir(scale)
    assert_same_bag(messages.snapshot_summary(spark, folder).collect(), mm.summary(folder), "summary")


@pytest.mark.parametrize("scale", SCALES)
def test_states_flatten(spark, scale):
    folder = tables_dir(scale)
    expected = []
    for m in mm.decoded_messages(folder):
        if m["is_malformed"]:
            continue
        if not m["states"]:
            expected.append((*keyed(m), m["snapshot_ts"], None, None, None, None, None, None))
        for i, s in enumerate(m["states"]):
            expected.append((*keyed(m), m["snapshot_ts"], i, s.get("icao24"), s.get("callsign"),
                             s["latitude"], s["longitude"], s["velocity"]))
    df = messages.states_flatten(spark, folder).select(
        "topic", "partition", "offset", "snapshot_ts", "pos", "icao24", "callsign", "latitude", "longitude", "velocity")
    assert_same_bag(df.collect(), expected, "flatten")


@pytest.mark.parametrize("scale", SCALES)
def test_in_box_lists_and_rankings(spark, scale):
    folder = tables_dir(scale)
    proj, region, topk, dups = [], [], [], []
    for m in mm.decoded_messages(folder):
        if m["is_malformed"]:
            continue
        flights = [s for s in m["states"] if mm.box_contains(s)]
        proj += [(*keyed(m), i, s.get("callsign")) for i, s in enumerate(flights)]
        top = mm.fastest(flights)
        region.append((*keyed(m), top[1].get("callsign") if top else None, top[1]["velocity"] if top else None))
        cands = sorted([(-s["velocity"], i, s.get("callsign"), s["velocity"]) for i, s in enumerate(m["states"]) if mm.moving(s)])
        topk += [(*keyed(m), r + 1, c[1], c[2], c[3]) for r, c in enumerate(cands[:3])]
        by = defaultdict(list)
        for i, s in enumerate(m["states"]):
            if s.get("icao24") is not None:
                by[s["icao24"]].append(i)
        dups += [(*keyed(m), a, len(p), p[0]) for a, p in by.items() if len(p) >= 2]
    assert_same_bag(messages.callsign_project(spark, folder).collect(), proj, "callsign_project")
    assert_same_bag(messages.fastest_in_region(spark, folder).collect(), region, "fastest_in_region")
    assert_same_bag(messages.fastest_top_k(spark, folder).collect(), topk, "fastest_top_k")
    assert_same_bag(messages.duplicate_aircraft_in_snapshot(spark, folder).collect(), dups, "duplicates")


@pytest.mark.parametrize("scale", SCALES)
def test_multi_box(spark, scale):
    folder = tables_dir(scale)
    fences = mm.rows(folder, "geofences")
    counts, fast = [], []
    for m in mm.decoded_messages(folder):
        if m["is_malformed"]:
            continue
        for f in fences:
            box = dict(lat=(f["lat_min"], f["lat_max"], f["lat_min_closed"], f["lat_max_closed"]),
                       lon=(f["lon_min"], f["lon_max"], f["lon_min_closed"], f["lon_max_closed"]))
            inside = [s for s in m["states"] if mm.box_contains(s, box)]
            top = mm.fastest(inside)
            counts.append((*keyed(m), f["name"], len(inside)))
            fast.append((*keyed(m), f["name"], top[1].get("callsign") if top else None, top[1]["velocity"] if top else None))
    assert_same_bag(messages.multi_box_counts(spark, folder).collect(), counts, "multi_box_counts")
    assert_same_bag(messages.multi_box_fastest(spark, folder).collect(), fast, "multi_box_fastest")


@pytest.mark.parametrize("scale", SCALES)
def test_quality_reports(spark, scale):
    folder = tables_dir(scale)
    msgs = mm.decoded_messages(folder)
    late, per_topic, fields = [], defaultdict(Counter), defaultdict(lambda: [0, set()])
    seen = defaultdict(list)
    for m in sorted(msgs, key=lambda m: (m["topic"], m["partition"], m["offset"])):
        t = per_topic[m["topic"]]
        t["messages"] += 1
        d = mm.digest(m["value"])
        if d in seen[m["topic"]]:
            t["repeats"] += 1
        seen[m["topic"]].append(d)
        if m["is_malformed"]:
            t["malformed"] += 1
            continue
        t["empty"] += int(len(m["states"]) == 0)
        t["no_timestamp"] += int(m["snapshot_ts"] is None)
        t["states_as_text"] += int(m["as_text"])
        if m["snapshot_ts"] is not None:
            lateness = m["timestamp"].timestamp() - m["snapshot_ts"]
            if lateness > 60:
                late.append((*keyed(m), m["snapshot_ts"], m["timestamp"], lateness))
        for s in m["states"]:
            for k in set(s) - set(mm.FIELDS):
                fields[k][0] += 1
                fields[k][1].add(keyed(m))
    quality = [(tp, c["messages"], c["malformed"], c["empty"], c["no_timestamp"], c["states_as_text"], c["repeats"])
               for tp, c in per_topic.items()]
    assert_same_bag(results.message_quality_report(spark, folder).collect(), quality, "quality")
    assert_same_bag(results.late_message_report(spark, folder).collect(), late, "late")
    unknown = [(k, n, len(ms)) for k, (n, ms) in fields.items()]
    assert_same_bag(results.unknown_field_report(spark, folder).collect(), unknown, "unknown")


@pytest.mark.parametrize("scale", SCALES)
def test_fastest_changes_and_dedup(spark, scale):
    folder = tables_dir(scale)
    summ = [r for r in mm.summary(folder) if r[3] is not None and r[5] is not None]
    summ.sort(key=lambda r: (r[3], r[0], r[1], r[2]))
    changes, prev = [], None
    for r in summ:
        cur = r[5].strip(" ")
        if prev is None or cur != prev[1]:
            changes.append((r[0], r[1], r[2], r[3], prev[1] if prev else None, cur))
        prev = (r, cur)
    assert_same_bag(results.fastest_change_events(spark, folder).collect(), changes, "changes")

    groups = defaultdict(list)
    for m in mm.decoded_messages(folder):
        groups[mm.digest(m["value"])].append(m)
    by_key = {r[:3]: r for r in mm.summary(folder)}
    dedup = []
    for g in groups.values():
        first = min(g, key=lambda m: (m["timestamp"], m["topic"], m["partition"], m["offset"]))
        if not first["is_malformed"]:
            dedup.append((*by_key[keyed(first)][:7], len(g)))
    assert_same_bag(results.snapshot_dedup_summary(spark, folder).collect(), dedup, "dedup")


@pytest.mark.parametrize("scale", SCALES)
def test_summary_archive_and_merge(spark, scale):
    folder = tables_dir(scale)
    expected = []
    for m in mm.decoded_messages(folder):
        if m["is_malformed"]:
            continue
        flights = [s for s in m["states"] if mm.box_contains(s)]
        names = "{" + ",".join("null" if s.get("callsign") is None else s["callsign"] for s in flights) + "}"
        top = mm.fastest(m["states"])
        cs = top[1].get("callsign") if top else None
        expected.append((*keyed(m), names, str(len(flights)), "null" if cs is None else cs))
    df = results.summary_archive(spark, folder)
    assert_same_bag(df.select("topic", "partition", "offset", "names", "number", "highest").collect(), expected, "archive")
    keys = [r.row_key for r in df.collect()]
    assert len(set(keys)) == len(keys)
    assert sorted(keys) == sorted(r.row_key for r in results.summary_archive(spark, folder).collect())

    merged = results.archive_merge_replays(spark, folder)
    existing = mm.rows(folder, "planes_archive")
    new = {r.row_key: (r.row_key, r.names, r.number, r.highest) for r in df.collect()}
    exp = [(r["row_key"], r["names"], r["number"], r["highest"]) for r in existing if r["row_key"] not in new]
    assert_same_bag(merged.collect(), exp + list(new.values()), "merge")


def parse_names(names):
    if names is None:
        return None
    inner = names[1:] if names.startswith("{") else names
    inner = inner[:-1] if inner.endswith("}") else inner
    if inner == "":
        return []
    return [None if x == "null" else x for x in inner.split(",")]


@pytest.mark.parametrize("scale", SCALES)
def test_archive_parse_and_mismatch(spark, scale):
    folder = tables_dir(scale)
    parsed, bad = [], []
    for r in mm.rows(folder, "planes_archive"):
        lst = parse_names(r["names"])
        cnt = None if lst is None else len(lst)
        num = int(r["number"]) if r["number"] is not None and re.fullmatch(r"[0-9]+", r["number"]) else None
        hi = None if r["highest"] in (None, "null") else r["highest"]
        parsed.append((r["row_key"], lst, cnt, num, hi))
        if num is None or cnt is None or num != cnt:
            reason = "missing_names" if lst is None else ("bad_number" if num is None else "count_differs")
            bad.append((r["row_key"], cnt, r["number"], reason))
    assert_same_bag(results.archive_parse(spark, folder).collect(), parsed, "archive_parse")
    assert_same_bag(results.archive_count_mismatch(spark, folder).collect(), bad, "mismatch")


@pytest.mark.parametrize("scale", SCALES)
def test_result_monitor_and_split(spark, scale):
    folder = tables_dir(scale)
    mon, split = [], []
    for r in mm.rows(folder, "result_messages"):
        v = r["value"].decode("utf-8", errors="replace")
        parts = v.split("], [")
        k = (r["topic"], r["partition"], r["offset"])
        if len(parts) == 3:
            first = parts[0][2:] if parts[0].startswith("[[") else parts[0]
            objs = re.split(r"(?<=\}), (?=\{)", first) if first else []
            cnt = int(parts[1]) if re.fullmatch(r"\s*-?\d+\s*", parts[1]) else None
            fastest = parts[2].replace(" ", "").replace("]]", "")
            mon.append((*k, False, objs[0] if objs else None, cnt, fastest,
                        "number of planes: " + parts[1], "fastest plane: " + fastest))
        else:
            mon.append((*k, True, None, None, None, None, None))
        if len(parts) % 3 == 0:
            n = len(parts) // 3
            counts = parts[n:2 * n]
            if all(re.fullmatch(r"\s*-?\d+\s*", c) for c in counts):
                for i in range(n):
                    f = re.sub(r"^\[\[?", "", parts[i])
                    f = re.sub(r"\]$", "", f)
                    nobj = 0 if f == "" else len(re.split(r"(?<=\}), (?=\{)", f))
                    split.append((*k, n, i, int(counts[i]), nobj, parts[2 * n + i].replace(" ", "").replace("]]", "")))
    assert_same_bag(results.result_monitor(spark, folder).collect(), mon, "monitor")
    assert_same_bag(results.result_batch_split(spark, folder).collect(), split, "split")


def test_decoded_and_quarantine_tables(spark):
    import tempfile

    from airspace.operators import decode

    folder = tables_dir("sf0.01")
    base = tempfile.mkdtemp(prefix="airspace-decoded-")
    decoded = decode.decode_snapshots(spark.read.parquet(f"{folder}/snapshot_messages.parquet"))
    decode.write_snapshot_tables(decoded, f"{base}/snapshots", f"{base}/quarantine")
    msgs = mm.decoded_messages(folder)
    good = spark.read.parquet(f"{base}/snapshots")
    bad = spark.read.parquet(f"{base}/quarantine").collect()
    assert good.count() == sum(not m["is_malformed"] for m in msgs)
    assert sorted(r.offset for r in bad) == sorted(m["offset"] for m in msgs if m["is_malformed"])
    assert all(r.raw_value is not None for r in bad)
    one = next(m for m in msgs if not m["is_malformed"] and len(m["states"]) > 2)
    row = good.where(f"offset = {one['offset']}").collect()[0]
    assert [s.callsign for s in row.states] == [s.get("callsign") for s in one["states"]]


def test_archive_merge_in_place_is_idempotent(spark):
    import tempfile

    from airspace.operators import archive

    folder = tables_dir("sf0.01")
    path = tempfile.mkdtemp(prefix="airspace-archive-") + "/planes"
    spark.read.parquet(f"{folder}/planes_archive.parquet").write.parquet(path)
    new = results.summary_archive(spark, folder)
    once = sorted(tuple(r) for r in archive.merge_into_archive(spark, new, path).collect())
    twice = sorted(tuple(r) for r in archive.merge_into_archive(spark, new, path).collect())
    assert once == twice
    assert sorted(tuple(r) for r in results.archive_merge_replays(spark, folder).collect()) == once
