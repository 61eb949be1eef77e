"""Readers for the stored tables and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "state_vectors",
    "snapshot_messages",
    "result_messages",
    "planes_archive",
    "geofences",
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder holding one Parquet dataset per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, sinks and intermediate tables.

    It is ``spark.checkpoint.dir`` (or the folder already given to ``setCheckpointDir``). Only a
    local-mode session without either gets a fresh temporary folder, which then also becomes the
    checkpoint folder; a cluster session without the setting is an error, since a machine-local
    folder would not be shared by the executors.
    """
    sc = spark.sparkContext
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airspace-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    path = f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` writes under the shared folder."""
    path = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{path}/rdd-checkpoints")
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where a frame feeds two branches of a plan (a summary and a join back): both read the
    stored rows instead of recomputing the frame's whole lineage, and the lineage is cut, so a
    lost executor does not force recomputation from the source. Partitioning is kept.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
