"""Topic records: Spark's Kafka connector, or Parquet files of the same shape.

Records have the columns of Spark's Kafka source (key, value, topic, partition, offset,
timestamp, timestampType). A folder of Parquet files with those columns stands in for a broker
where no connector is installed; the same downstream operators serve both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspace.schema import TOPIC_RECORD_TYPE

# Topics of the snapshot poller, and the result topic of the analysis job.
SNAPSHOT_TOPICS = ("adsb_states", "adsb_states_backfill")
RESULT_TOPIC = "SResult"
# Every record is published with this key.
MESSAGE_KEY = "0"
# Largest producer request, in bytes.
MAX_REQUEST_BYTES = 10485880


def read_topics(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str],
    streaming: bool = True,
    min_partitions: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Subscribe to several topics as one source of records."""
    reader = spark.readStream if streaming else spark.read
    r = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if min_partitions:
        r = r.option("minPartitions", str(min_partitions))
    return r.load()


def read_topic_files(
    spark: SparkSession,
    path: str,
    topics: Sequence[str] | None = None,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Topic records stored as Parquet, batch or streaming, optionally limited to ``topics``."""
    if streaming:
        r = spark.readStream.schema(TOPIC_RECORD_TYPE)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = r.parquet(path)
    else:
        df = spark.read.parquet(path)
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def message_value(records: DataFrame, keys: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Drop the record key and keep the value as text."""
    return records.select(*keys, F.col("timestamp"), F.col("value").cast("string").alias("value"))


def write_topic(
    records: DataFrame,
    servers: str,
    topic: str,
    checkpoint: str | None = None,
    trigger_seconds: float | None = None,
):
    """Publish ``key``/``value`` rows with all-replica acknowledgement.

    Batch frames are written once; streaming frames start a query with the given checkpoint and
    processing-time trigger.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.max.request.size": str(MAX_REQUEST_BYTES),
    }
    if records.isStreaming:
        w = records.writeStream.format("kafka").options(**opts)
        if checkpoint:
            w = w.option("checkpointLocation", checkpoint)
        if trigger_seconds:
            w = w.trigger(processingTime=f"{trigger_seconds} seconds")
        return w.start()
    records.write.format("kafka").options(**opts).save()
    return None


def topic_records(records: DataFrame, topic: str, key: str = MESSAGE_KEY) -> DataFrame:
    """``value`` rows as the records a topic holds.

    Rows get the record columns of the Kafka source: the constant key, the value as bytes, the
    topic name, and the source coordinates when ``records`` carries ``partition``/``offset``
    (else null).
    """
    cols = set(records.columns)
    return records.select(
        F.lit(key).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        (F.col("partition") if "partition" in cols else F.lit(None)).cast("int").alias("partition"),
        (F.col("offset") if "offset" in cols else F.lit(None)).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def write_topic_files(records: DataFrame, path: str, topic: str, key: str = MESSAGE_KEY) -> None:
    """Append ``value`` rows as topic records to a Parquet folder that stands in for a topic.

    Readers use ``read_topic_files``.
    """
    topic_records(records, topic, key).write.mode("append").parquet(path)
