"""The bracketed result format of the analysis job: encode, decode, report and batch recovery.

A result value reads ``[[{flight}, {flight}], [N], [CALLSIGN]]``: the in-box aircraft as JSON
objects joined by ``, ``, their count, and the unquoted fastest callsign (padding kept) or the
text ``null``. It is not JSON. A batch that packed k snapshots gives 3k sections: all flight
lists, then all counts, then all callsigns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspace.operators.decode import parse_state
from airspace.schema import MESSAGE_KEYS

# Literal separator between sections, as a regular expression for ``split``.
_SECTION_SPLIT = r"\], \["
# Boundary between two flight objects inside a section; the braces stay with the objects.
_OBJECT_SPLIT = r"(?<=\}), (?=\{)"


def encode_result(flights: Column, flight_count: Column, fastest_callsign: Column) -> Column:
    """Render one summary as ``[[{...}, {...}], [N], [C]]``; a missing callsign is the text null."""
    objects = F.array_join(F.transform(flights, lambda s: F.to_json(s)), ", ")
    return F.concat(
        F.lit("[["),
        objects,
        F.lit("], ["),
        flight_count.cast("string"),
        F.lit("], ["),
        F.coalesce(fastest_callsign, F.lit("null")),
        F.lit("]]"),
    )


def result_sections(summaries: DataFrame, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """The three result lists of each summary as separate records, in order: section 0 holds the
    in-box flights as JSON, section 1 the count, section 2 the fastest callsign (or ``null``)."""
    keys = list(keys)
    lists = F.array(
        F.transform("flights", lambda s: F.to_json(s)),
        F.array(F.col("flight_count").cast("string")),
        F.array(F.coalesce(F.col("fastest_callsign"), F.lit("null"))),
    )
    return summaries.select(*keys, F.posexplode(lists).alias("section", "items")).select(
        *keys, F.col("section").cast("int").alias("section"), "items"
    )


def _parts(value: Column) -> Column:
    return F.split(value, _SECTION_SPLIT, -1)


def clean_callsign(part: Column) -> Column:
    """Every space (inner ones too) and every ``]]`` removed."""
    return F.replace(F.replace(part, F.lit(" "), F.lit("")), F.lit("]]"), F.lit(""))


def _objects(section: Column) -> Column:
    """Flight objects of a section, cut at ``}, {`` boundaries; empty text gives an empty list."""
    return F.when(F.length(section) == 0, F.array().cast("array<string>")).otherwise(
        F.split(section, _OBJECT_SPLIT, -1)
    )


def monitor_report(results: DataFrame, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """Per result record: the first aircraft, the count line and the fastest line.

    Only a value with exactly three sections is valid; anything else is flagged malformed with
    the other columns null. An object holding ``|`` is kept whole.
    """
    keys = list(keys)
    text = F.col("value").cast("string")
    staged = results.select(*keys, _parts(text).alias("parts"))
    ok = F.coalesce(F.size("parts") == 3, F.lit(False))
    first = F.regexp_replace(F.get(F.col("parts"), 0), r"^\[\[", "")
    count_text = F.get(F.col("parts"), 1)
    fastest = clean_callsign(F.get(F.col("parts"), 2))
    return staged.select(
        *keys,
        (~ok).alias("is_malformed"),
        F.when(ok, F.get(_objects(first), 0)).alias("first_flight"),
        F.when(ok, count_text.try_cast("bigint")).alias("flight_count"),
        F.when(ok, fastest).alias("fastest"),
        F.when(ok, F.concat(F.lit("number of planes: "), count_text)).alias("count_line"),
        F.when(ok, F.concat(F.lit("fastest plane: "), fastest)).alias("fastest_line"),
    )


def split_batches(results: DataFrame, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """One row per snapshot packed into a result value of 3k sections.

    Snapshot i of k owns sections i, k+i and 2k+i. A value whose section count is not a
    multiple of 3, or whose count sections are not all integers, gives no rows.
    """
    keys = list(keys)
    staged = results.select(*keys, _parts(F.col("value").cast("string")).alias("parts")).withColumn(
        "k", (F.size("parts") / 3).cast("int")
    )
    counts = F.transform(
        F.sequence(F.lit(0), F.col("k") - 1), lambda i: F.get(F.col("parts"), F.col("k") + i).try_cast("bigint")
    )
    valid = (F.size("parts") % 3 == 0) & (F.col("k") >= 1) & ~F.exists(counts, lambda c: c.isNull())
    rows = staged.where(valid).select(
        *keys, "parts", "k", F.posexplode(counts).alias("batch_index", "flight_count")
    )
    i, k = F.col("batch_index"), F.col("k")
    flights = F.regexp_replace(
        F.regexp_replace(F.get(F.col("parts"), i), r"^\[\[?", ""), r"\]$", ""
    )
    return rows.select(
        *keys,
        k.alias("batch_size"),
        i.cast("int").alias("batch_index"),
        "flight_count",
        F.size(_objects(flights)).cast("int").alias("flight_objects"),
        clean_callsign(F.get(F.col("parts"), 2 * k + i)).alias("fastest"),
    )


def decode_results(results: DataFrame, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """Split result values into their three texts; anything but three sections is malformed."""
    keys = list(keys)
    staged = results.select(*keys, _parts(F.col("value").cast("string")).alias("parts"))
    ok = F.coalesce(F.size("parts") == 3, F.lit(False))
    return staged.select(
        *keys,
        F.when(ok, F.get(F.col("parts"), 0)).alias("flights_text"),
        F.when(ok, F.get(F.col("parts"), 1).try_cast("bigint")).alias("flight_count"),
        F.when(ok, F.get(F.col("parts"), 2)).alias("fastest_text"),
        (~ok).alias("is_malformed"),
    )


def result_flights(results: DataFrame, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """One row per flight object of each valid result: its index, text and parsed state."""
    keys = list(keys)
    dec = decode_results(results, keys).where(~F.col("is_malformed"))
    objs = _objects(F.regexp_replace(F.col("flights_text"), r"^\[\[", ""))
    flat = dec.select(*keys, F.posexplode(objs).alias("flight_index", "flight_text"))
    return flat.select(
        *keys,
        F.col("flight_index").cast("int").alias("flight_index"),
        "flight_text",
        parse_state(F.col("flight_text")).alias("state"),
    )
