"""Keyed tables updated by upserts, and epoch-addressed changelogs for micro-batches.

Streaming jobs append each micro-batch of changed rows to ``path/epoch=N`` (``write_epoch``);
readers resolve the log (``latest_per_key``), so no micro-batch ever rewrites earlier output.

Batch loads into a small keyed table use numbered versions instead:
``path/version=N`` holds the whole table after commit N, and readers take the highest version
whose ``_SUCCESS`` marker exists. A micro-batch that is replayed after a failure writes the same
version again, so upserts are idempotent and a crash mid-write never exposes a partial table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession



def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def numbered_children(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers N of complete child folders ``path/prefix=N`` (those holding ``_SUCCESS``)."""
    fs, hpath, jvm = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                found.append(int(name.split("=", 1)[1]))
    return sorted(found)


class KeyedTable:
    """A table of rows unique by ``keys``, replaced version by version."""

    def __init__(self, path: str, schema: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)

    def current(self, spark: SparkSession) -> DataFrame:
        versions = numbered_children(spark, self.path, "version")
        if not versions:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/version={versions[-1]}")

    def commit(self, spark: SparkSession, table: DataFrame, version: int) -> None:
        """Commit ``table`` (already merged by the caller) as version ``version``."""
        cols = [c.split(" ")[0] for c in self._columns()]
        table.select(*cols).write.mode("overwrite").parquet(f"{self.path}/version={version}")

    def previous(self, spark: SparkSession, version: int) -> DataFrame:
        """The table as of the last commit before ``version``."""
        versions = [v for v in numbered_children(spark, self.path, "version") if v < version]
        if not versions:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/version={versions[-1]}")

    def _columns(self) -> list[str]:
        return [c.strip() for c in self.schema.split(",")]


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch to ``path/epoch=N``; a replayed batch overwrites its own folder."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/epoch={epoch_id}")


def read_epochs(spark: SparkSession, path: str, schema: str, with_epoch: bool = False) -> DataFrame:
    """Every complete micro-batch folder written by ``write_epoch``; with ``with_epoch`` the
    batch number is kept as column ``epoch``."""
    from pyspark.sql import functions as F

    epochs = numbered_children(spark, path, "epoch")
    full = f"{schema}, epoch BIGINT" if with_epoch else schema
    if not epochs:
        return spark.createDataFrame([], full)
    df = spark.read.schema(f"{schema}, epoch BIGINT").option("basePath", path).parquet(path)
    df = df.where(F.col("epoch").isin(epochs))
    return df if with_epoch else df.drop("epoch")


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Resolve a changelog of full rows: per key, the row of the highest ``epoch``."""
    from pyspark.sql import functions as F

    cols = [c for c in log.columns if c not in set(keys) and c != "epoch"]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("epoch")).alias("r"))
    return best.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


# Layout of a streaming keyed output: micro-batch changes, and compacted bases.
CHANGES = "changes"
COMPACTED = "compacted"


def read_changelog(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The live changelog of a keyed output, with column ``epoch``.

    The latest complete compacted base (``compacted/upto=N``) stands for every change up to
    micro-batch N, so only later micro-batches are read from ``changes``.
    """
    from pyspark.sql import functions as F

    bases = numbered_children(spark, f"{table_dir}/{COMPACTED}", "upto")
    log = read_epochs(spark, f"{table_dir}/{CHANGES}", schema, with_epoch=True)
    if not bases:
        return log
    base = bases[-1]
    compacted = spark.read.schema(schema).parquet(f"{table_dir}/{COMPACTED}/upto={base}")
    return compacted.withColumn("epoch", F.lit(base).cast("bigint")).unionByName(log.where(F.col("epoch") > base))


def compact_changelog(spark: SparkSession, table_dir: str, schema: str, resolve) -> int | None:
    """Write the resolved table as of the latest complete micro-batch as a new base.

    ``resolve`` turns a changelog (with ``epoch``) into current rows. Returns the micro-batch
    number the base covers, or None when nothing was logged yet. Re-running for the same
    number rewrites the same base. Earlier folders are left for a retention policy to remove.
    """
    from pyspark.sql import functions as F

    epochs = numbered_children(spark, f"{table_dir}/{CHANGES}", "epoch")
    if not epochs:
        return None
    upto = epochs[-1]
    current = resolve(read_changelog(spark, table_dir, schema).where(F.col("epoch") <= upto))
    current.write.mode("overwrite").parquet(f"{table_dir}/{COMPACTED}/upto={upto}")
    return upto
