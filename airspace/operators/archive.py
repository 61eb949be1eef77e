"""The key-value archive of per-snapshot results: build rows, parse them back, merge replays.

An archive row holds four texts: ``row_key``, ``names`` (callsigns as ``{a,b,c}``, ``{}`` when
empty, ``null`` for a missing one), ``number`` (the count) and ``highest`` (the fastest
callsign or the text ``null``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airspace.schema import ARCHIVE_COLUMNS, MESSAGE_KEYS
from airspace.sources.keyed import KeyedTable, numbered_children


def names_text(callsigns: Column) -> Column:
    """``{a,b,c}``: elements joined by commas, a null element written ``null``, ``{}`` when empty."""
    return F.concat(F.lit("{"), F.array_join(callsigns, ",", "null"), F.lit("}"))


def row_key(keys: Sequence[str] = MESSAGE_KEYS) -> Column:
    """A stable text key for a message: the SHA-256 of its topic coordinates.

    The same message gives the same key in every run, so a replayed summary overwrites its
    earlier archive row instead of adding one.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(k) for k in keys])), 256)


def archive_rows(summaries: DataFrame, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """Archive rows from per-message summaries (``flights``, ``flight_count``, ``fastest_callsign``)."""
    keys = list(keys)
    return summaries.select(
        *keys,
        row_key(keys).alias("row_key"),
        names_text(F.transform("flights", lambda s: s["callsign"])).alias("names"),
        F.col("flight_count").cast("string").alias("number"),
        F.coalesce(F.col("fastest_callsign"), F.lit("null")).alias("highest"),
    )


def _parsed_columns() -> dict[str, Column]:
    inner = F.regexp_replace(F.regexp_replace(F.col("names"), r"^\{", ""), r"\}\z", "")
    parts = F.when(F.length(inner) == 0, F.array().cast("array<string>")).otherwise(
        F.transform(F.split(inner, ",", -1), lambda x: F.when(x != "null", x))
    )
    names_list = F.when(F.col("names").isNotNull(), parts)
    number = F.col("number")
    return {
        "names_list": names_list,
        "name_count": F.when(names_list.isNotNull(), F.size(names_list)).cast("int"),
        "number_value": F.when(number.rlike(r"^[0-9]+\z"), number.try_cast("bigint")),
        "highest": F.when(F.col("highest") != "null", F.col("highest")),
    }


def parse_archive(archive: DataFrame) -> DataFrame:
    """Typed values back from archive rows.

    ``names_list`` drops one leading ``{`` and one trailing ``}`` and splits on commas, keeping
    spaces; ``{}`` is an empty list and an element that is exactly ``null`` is a null element.
    ``number_value`` is the count when ``number`` is only digits. ``highest`` is null for a null
    cell or the text ``null``.
    """
    cols = _parsed_columns()
    return archive.select("row_key", *[c.alias(n) for n, c in cols.items()])


def count_mismatches(archive: DataFrame) -> DataFrame:
    """Rows whose stored count is missing, not a number, or differs from the number of names."""
    cols = _parsed_columns()
    parsed = archive.select(
        "row_key", "number", cols["names_list"].alias("names_list"), cols["name_count"].alias("name_count"),
        cols["number_value"].alias("number_value"),
    )
    bad = parsed.where(
        F.col("number_value").isNull()
        | F.col("name_count").isNull()
        | (F.col("number_value") != F.col("name_count"))
    )
    reason = (
        F.when(F.col("names_list").isNull(), F.lit("missing_names"))
        .when(F.col("number_value").isNull(), F.lit("bad_number"))
        .otherwise(F.lit("count_differs"))
    )
    return bad.select("row_key", "name_count", "number", reason.alias("reason"))


def merge_archive(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert by ``row_key``: existing rows without a new row, plus every new row.

    Running it again with the same new rows gives the same table.
    """
    new = new_rows.select(*ARCHIVE_COLUMNS)
    kept = existing.select(*ARCHIVE_COLUMNS).join(new.select("row_key"), on="row_key", how="left_anti")
    return kept.unionByName(new)


_SCHEMA = "row_key STRING, names STRING, number STRING, highest STRING"


def _table(path: str) -> KeyedTable:
    return KeyedTable(path, _SCHEMA, ["row_key"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive table at ``path``, empty if there is none yet.

    Until the first merge its files lie in the folder itself, then in one folder per version.
    """
    if numbered_children(spark, path, "version"):
        return _table(path).current(spark)
    try:
        return spark.read.schema(_SCHEMA).parquet(f"{path}/*.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _SCHEMA)


def append_archive(rows: DataFrame, path: str) -> None:
    """Append rows to the archive table, creating it if absent and never overwriting it."""
    versions = numbered_children(rows.sparkSession, path, "version")
    rows.select(*ARCHIVE_COLUMNS).write.mode("append").parquet(f"{path}/version={versions[-1]}" if versions else path)


def merge_into_archive(spark: SparkSession, new_rows: DataFrame, path: str) -> DataFrame:
    """Merge new rows into the archive table at ``path`` by ``row_key``; safe to rerun.

    The merged table becomes a new version beside the old one, which readers use until the new one is
    complete. So neither a damaged file nor a crash while writing costs any rows. One job writes at a time.
    """
    version = max(numbered_children(spark, path, "version"), default=0) + 1
    _table(path).commit(spark, merge_archive(read_archive(spark, path), new_rows), version)
    return read_archive(spark, path)
