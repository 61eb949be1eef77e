"""Snapshots landed as one file each: a writer for the landing folder and a whole-file scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _local_or_uri(folder: str) -> str:
    return folder.removeprefix("file:") if folder.startswith("file:") and not folder.startswith("file://") else folder


def land_values_as_files(records: DataFrame, folder: str) -> None:
    """Write each record's value bytes to its own file ``topic-partition-offset.json``.

    Executors write their own records through Arrow's filesystem layer, so the folder may be
    local, HDFS or object storage. A retried task rewrites the same names, so landing is
    idempotent.
    """
    target = _local_or_uri(folder).rstrip("/")

    def write_partition(rows):
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(target) if "://" in target else (pafs.LocalFileSystem(), target)
        fs.create_dir(base, recursive=True)
        for r in rows:
            with fs.open_output_stream(f"{base}/{r['topic']}-{r['partition']}-{r['offset']}.json") as out:
                out.write(bytes(r["value"] or b""))

    records.select("topic", "partition", "offset", "value").foreachPartition(write_partition)


def scan_snapshot_files(
    spark: SparkSession, folder: str, streaming: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One row per landed file: ``file_name`` (base name) and ``value`` (the whole text).

    Files that are empty or hold only white space are skipped.
    """
    reader = spark.readStream if streaming else spark.read
    r = reader.format("text").option("wholetext", "true")
    if streaming and max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = r.load(folder)
    return df.select(F.col("_metadata.file_name").alias("file_name"), "value").where(
        ~F.col("value").rlike(r"^\s*$")
    )
