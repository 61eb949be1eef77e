"""Hand-traced edge cases for decoding, summaries, the result format and archive rows.

All messages here are made up for the tests.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from airspace.functions.geo import FRANCE, PARIS
from airspace.operators import archive, decode, results, summary
from conftest import assert_same_bag

# Made-up snapshot messages, one per case.
MESSAGES = [
    '{"timestamp":1,"states":[{"callsign":"AAA1    ","latitude":48.8,"longitude":2.3,"velocity":200},{"callsign":"BBB2    ","latitude":40.6,"longitude":-73.8,"velocity":300}]}',
    '{"timestamp":2,"states":[]}',
    '{"timestamp":3,"states":[{"callsign":"S","latitude":42.859,"longitude":0},{"callsign":"N","latitude":51.019025,"longitude":0},{"callsign":"W","latitude":45,"longitude":-4.6203},{"callsign":"E","latitude":45,"longitude":6.124652}]}',
    '{"timestamp":4,"states":[{"callsign":"M","velocity":250},{"callsign":"Z","velocity":250},{"callsign":"A","velocity":250}]}',
    '{"timestamp":5,"states":[{"callsign":"A","velocity":0},{"callsign":"B","velocity":-5}]}',
    '{"timestamp":6,"states":[{"callsign":"A","latitude":48,"velocity":9},{"callsign":"B","longitude":2}]}',
    '{"timestamp":7,"states":[{"callsign":"A B ","latitude":"48.5","longitude":"2.5","velocity":"10"}]}',
    '{"timestamp":8,"states":[{"callsign":"A","latitude":"NaN","longitude":2,"velocity":"NaN"},{"callsign":"B","velocity":1}]}',
    '{"timestamp":9,"states":"[{\\"callsign\\":\\"A\\",\\"velocity\\":5}]"}',
    '{"states":[{"callsign":"A","velocity":5}]}',
    '{"timestamp":11,"states":[{"velocity":5},{"callsign":"B","velocity":9}]}',
    '{"timestamp":12,"states":[{"callsign":"A","velocity":5},{"velocity":9}]}',
    '{"timestamp":13,"states":[{"callsign":"A","latitude":null,"longitude":2,"velocity":"fast"}]}',
    '{"timestamp":14}',
    '{"timestamp":15,"states":[1,2]}',
    '{"timestamp":16,"states":[null]}',
    "not json",
    '{"timestamp":18,"states":{"callsign":"A","velocity":5}}',
    '{"timestamp":19,"states":[{"callsign":"D","latitude":48,"longitude":2},{"callsign":"D","latitude":48,"longitude":2}]}',
    '{"timestamp":20,"states":null}',
    "",
    "null",
]

# Expected (snapshot_ts, flight_count, fastest_callsign, fastest_velocity, first_flight_callsign)
# per well-formed line (index into MESSAGES); malformed lines give no summary.
EXPECTED = {
    0: (1, 1, "BBB2    ", 300.0, "AAA1    "),
    1: (2, 0, None, None, None),
    2: (3, 3, None, None, "S"),
    3: (4, 0, "M", 250.0, None),
    4: (5, 0, None, None, None),
    5: (6, 0, "A", 9.0, None),
    6: (7, 1, "A B ", 10.0, "A B "),
    7: (8, 0, "B", 1.0, None),
    8: (9, 0, "A", 5.0, None),
    9: (None, 0, "A", 5.0, None),
    10: (11, 0, "B", 9.0, None),
    11: (12, 0, None, 9.0, None),
    12: (13, 0, None, None, None),
    18: (19, 2, None, None, "D"),
}
MALFORMED = {13, 14, 15, 16, 17, 19, 20, 21}


@pytest.fixture(scope="module")
def records(spark):
    rows = [("adsb_states", 0, i, bytearray(m.encode()), datetime.datetime(2026, 1, 5)) for i, m in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, value BINARY, timestamp TIMESTAMP")


def test_decode_flags(records):
    got = {r.offset: r for r in decode.decode_snapshots(records).collect()}
    assert {o for o, r in got.items() if r.is_malformed} == MALFORMED
    assert got[8].states_as_text and not got[0].states_as_text
    assert got[1].state_count == 0 and got[0].state_count == 2
    assert all(got[o].raw_value == MESSAGES[o] for o in MALFORMED)
    assert got[9].snapshot_ts is None
    nan_state = got[7].states[0]
    assert nan_state.latitude != nan_state.latitude and nan_state.velocity != nan_state.velocity


def test_summaries(records):
    got = summary.summarise(decode.decode_snapshots(records), FRANCE).select(
        "offset", "snapshot_ts", "flight_count", "fastest_callsign", "fastest_velocity", "first_flight_callsign"
    )
    assert_same_bag(got.collect(), [(o, *v) for o, v in EXPECTED.items()], "summaries")


def test_region_never_faster_than_global(records):
    snaps = decode.decode_snapshots(records)
    glob = {r.offset: r.fastest_velocity for r in summary.summarise(snaps).collect()}
    for r in summary.fastest_in_region(snaps).collect():
        if r.fastest_velocity is not None:
            assert r.fastest_velocity <= glob[r.offset]
    region = {r.offset: r.fastest_callsign for r in summary.fastest_in_region(snaps).collect()}
    assert region[0] == "AAA1    "


def test_box_edges():
    assert FRANCE.lon_min_closed is False and FRANCE.lat_min_closed and FRANCE.lon_max_closed
    assert PARIS.lat_min_closed and PARIS.lon_min_closed


def test_flatten_keeps_empty_and_repeats(records):
    flat = decode.flatten_states(decode.well_formed(decode.decode_snapshots(records)), keep_empty=True)
    empty = flat.where("offset = 1").collect()
    assert len(empty) == 1 and empty[0].pos is None
    assert flat.where("offset = 18").count() == 2


def test_encode_then_decode_round_trip(spark, records):
    snaps = decode.well_formed(decode.decode_snapshots(records))
    again = snaps.select(
        "topic", "partition", "offset", F.lit(None).cast("timestamp").alias("timestamp"),
        decode.encode_snapshot(F.col("snapshot_ts"), F.col("states")).cast("binary").alias("value"),
    )
    redecoded = decode.decode_snapshots(again)
    a = summary.summarise(snaps).select("offset", "flight_count", "fastest_callsign", "fastest_velocity").collect()
    b = summary.summarise(redecoded).select("offset", "flight_count", "fastest_callsign", "fastest_velocity").collect()
    assert_same_bag(a, b, "round trip")


# Made-up result-topic values.
RESULTS = [
    '[[{"callsign":"AAA1    "}, {"callsign":"CCC3    "}], [2], [BBB2    ]]',
    "[[], [0], [null]]",
    "[[], [0], [A B ]]",
    "[[], [], [0], [0], [A], [B]]",
    '[[{"callsign":"A|B"}], [1], [A|B]]',
    "garbage",
]


def test_monitor_and_batch_split(spark):
    rows = [("SResult", 0, i, bytearray(v.encode())) for i, v in enumerate(RESULTS)]
    df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, value BINARY")
    mon = {r.offset: r for r in results.monitor_report(df).collect()}
    assert mon[0].first_flight == '{"callsign":"AAA1    "}' and mon[0].flight_count == 2 and mon[0].fastest == "BBB2"
    assert mon[1].first_flight is None and mon[1].fastest == "null" and mon[1].count_line == "number of planes: 0"
    assert mon[2].fastest == "AB" and mon[2].fastest_line == "fastest plane: AB"
    assert mon[3].is_malformed and mon[5].is_malformed and mon[3].first_flight is None
    assert mon[4].first_flight == '{"callsign":"A|B"}'
    split = results.split_batches(df).select("offset", "batch_size", "batch_index", "flight_count", "flight_objects", "fastest")
    expected = [
        (0, 1, 0, 2, 2, "BBB2"), (1, 1, 0, 0, 0, "null"), (2, 1, 0, 0, 0, "AB"),
        (3, 2, 0, 0, 0, "A"), (3, 2, 1, 0, 0, "B"), (4, 1, 0, 1, 1, "A|B"),
    ]
    assert_same_bag(split.collect(), expected, "split")


def test_archive_rows_and_parse(spark):
    df = spark.createDataFrame(
        [("k1", "{a,b,c}", "123", "12"), ("k2", "{}", "0", "null"), ("k3", "{a,null}", "2", "a"),
         ("k4", None, "1", None), ("k5", "{x}", "", "x"), ("k6", "{ a , b}", "3", "b")],
        "row_key STRING, names STRING, number STRING, highest STRING",
    )
    parsed = {r.row_key: r for r in archive.parse_archive(df).collect()}
    assert parsed["k1"].names_list == ["a", "b", "c"] and parsed["k1"].number_value == 123
    assert parsed["k2"].names_list == [] and parsed["k2"].highest is None
    assert parsed["k3"].names_list == ["a", None] and parsed["k3"].name_count == 2
    assert parsed["k4"].names_list is None and parsed["k4"].name_count is None
    assert parsed["k6"].names_list == [" a ", " b"]
    bad = {r.row_key: r.reason for r in archive.count_mismatches(df).collect()}
    assert bad == {"k1": "count_differs", "k4": "missing_names", "k5": "bad_number", "k6": "count_differs"}
    names = spark.createDataFrame([(["a", "b", "c"],), ([],), (["a", None],)], "l ARRAY<STRING>")
    assert [r[0] for r in names.select(archive.names_text(F.col("l"))).collect()] == ["{a,b,c}", "{}", "{a,null}"]


def test_merge_is_idempotent(spark):
    old = spark.createDataFrame([("k1", "{a}", "1", "a"), ("k2", "{}", "0", "null")], "row_key STRING, names STRING, number STRING, highest STRING")
    new = spark.createDataFrame([("k2", "{b}", "1", "b"), ("k3", "{}", "0", "null")], "row_key STRING, names STRING, number STRING, highest STRING")
    once = archive.merge_archive(old, new)
    twice = archive.merge_archive(once, new)
    expected = [("k1", "{a}", "1", "a"), ("k2", "{b}", "1", "b"), ("k3", "{}", "0", "null")]
    assert_same_bag(once.collect(), expected, "once")
    assert_same_bag(twice.collect(), expected, "twice")
