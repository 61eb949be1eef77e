"""Schemas shared by every job.

A state vector is one aircraft at one instant. On the wire a snapshot message holds
``{"timestamp": epoch seconds, "states": [state, ...]}``; a missing key means null.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen state-vector fields a snapshot message carries, in producer order, with their types.
STATE_FIELDS: list[tuple[str, T.DataType]] = [
    ("geoAltitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("velocity", T.DoubleType()),
    ("heading", T.DoubleType()),
    ("verticalRate", T.DoubleType()),
    ("icao24", T.StringType()),
    ("callsign", T.StringType()),
    ("lastContact", T.DoubleType()),
    ("lastPositionUpdate", T.DoubleType()),
    ("originCountry", T.StringType()),
    ("squawk", T.StringType()),
    ("baroAltitude", T.DoubleType()),
    ("positionSource", T.StringType()),
    ("serials", T.ArrayType(T.IntegerType())),
]

STATE_FIELD_NAMES: list[str] = [name for name, _ in STATE_FIELDS]

STATE_TYPE = T.StructType([T.StructField(n, t, True) for n, t in STATE_FIELDS])

# Every field read as raw JSON text first; numbers are converted afterwards so that quoted
# numbers, the text "NaN" and junk text are handled per field instead of failing the record.
STATE_TEXT_TYPE = T.ArrayType(
    T.StructType([T.StructField(n, T.StringType(), True) for n, _ in STATE_FIELDS])
)

# Key, value and metadata columns of a topic record, as Spark's Kafka source returns them.
TOPIC_RECORD_TYPE = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Columns that identify one message on a topic.
MESSAGE_KEYS: list[str] = ["topic", "partition", "offset"]

# One row of the flat state-vector history.
STATE_HISTORY_TYPE = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType(), True),
        T.StructField("snapshot_ts", T.LongType(), True),
        T.StructField("pos", T.IntegerType(), True),
        T.StructField("icao24", T.StringType(), True),
        T.StructField("callsign", T.StringType(), True),
        T.StructField("originCountry", T.StringType(), True),
        T.StructField("lastPositionUpdate", T.DoubleType(), True),
        T.StructField("lastContact", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("baroAltitude", T.DoubleType(), True),
        T.StructField("onGround", T.BooleanType(), True),
        T.StructField("velocity", T.DoubleType(), True),
        T.StructField("heading", T.DoubleType(), True),
        T.StructField("verticalRate", T.DoubleType(), True),
        T.StructField("geoAltitude", T.DoubleType(), True),
        T.StructField("squawk", T.StringType(), True),
        T.StructField("spi", T.BooleanType(), True),
        T.StructField("positionSource", T.StringType(), True),
        T.StructField("serials", T.ArrayType(T.IntegerType()), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
)

# Key-value archive of per-snapshot results; every cell is text.
ARCHIVE_TYPE = T.StructType(
    [
        T.StructField("row_key", T.StringType(), True),
        T.StructField("names", T.StringType(), True),
        T.StructField("number", T.StringType(), True),
        T.StructField("highest", T.StringType(), True),
    ]
)

ARCHIVE_COLUMNS: list[str] = [f.name for f in ARCHIVE_TYPE.fields]
