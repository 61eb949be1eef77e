"""Single steps of the message jobs on small rows made up for the test."""

from airspace.functions.geo import FRANCE
from airspace.operators import archive, decode, results, summary
from airspace.schema import STATE_FIELD_NAMES
from airspace.sources.topics import message_value

KEYS = ["offset"]


def snapshots(spark, *values):
    return decode.decode_snapshots(spark.createDataFrame(list(enumerate(values)), "offset long, value string"), keys=KEYS)


def test_an_empty_snapshot_stays_empty_when_flattened_and_assembled(spark):
    given = snapshots(spark, '{"timestamp":1,"states":[]}', '{"timestamp":2,"states":[{"icao24":"b"},{"icao24":"a"}]}')
    again = decode.assemble_snapshots(decode.flatten_states(given, KEYS), KEYS).orderBy("offset").collect()
    assert [[s.icao24 for s in r.states] for r in again] == [[], ["b", "a"]]


def test_projected_states_have_all_fields_with_their_types(spark):
    table = spark.createDataFrame([(7, 3, "38.5", "abc123", "x")], "snapshot_id long, pos int, latitude string, icao24 string, other string")
    row = decode.project_states(table).first()
    assert row.asDict() == dict.fromkeys(STATE_FIELD_NAMES) | {"snapshot_id": 7, "pos": 3, "latitude": 38.5, "icao24": "abc123"}


def test_message_value_drops_the_key_and_reads_text(spark):
    record = spark.sql("select cast('0' as binary) key, cast('é|' as binary) value, 't' topic, 1 partition, 2L offset, timestamp_seconds(0) timestamp")
    found = message_value(record)
    assert found.columns == ["topic", "partition", "offset", "timestamp", "value"] and found.first().value == "é|"


def test_result_sections_hold_flights_count_and_fastest_in_order(spark):
    value = '{"timestamp":1,"states":[{"icao24":"in","latitude":45,"longitude":2},{"icao24":"out","velocity":9,"callsign":"F "}]}'
    found = results.result_sections(summary.summarise(snapshots(spark, value, '{"states":[]}'), FRANCE, KEYS), KEYS)
    assert [tuple(r) for r in found.orderBy("offset", "section").collect()] == [
        (0, 0, ['{"longitude":2.0,"latitude":45.0,"icao24":"in"}']), (0, 1, ["1"]), (0, 2, ["F "]), (1, 0, []), (1, 1, ["0"]), (1, 2, ["null"]),
    ]


def test_a_final_line_break_is_part_of_a_value(spark):
    rows = spark.createDataFrame([("k", "{a}\n", "12\n", "A")], "row_key string, names string, number string, highest string")
    found = archive.parse_archive(rows).first().asDict()
    assert 12 not in found.values() and ["a"] not in found.values()
