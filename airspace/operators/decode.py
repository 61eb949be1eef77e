"""Decode snapshot messages into typed, ordered state lists, and encode them back.

A message is kept as one row with its states as an array, so per-message results, list order and
empty snapshots survive without any shuffle. Flattening to one row per state is a narrow
``posexplode``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airspace.schema import MESSAGE_KEYS, STATE_FIELD_NAMES, STATE_FIELDS

# State fields the per-message summaries read; decoding only these skips converting the rest.
SUMMARY_FIELDS = ("longitude", "latitude", "velocity", "callsign")
# The smallest useful reading, for jobs that only need the envelope and the list shape.
ADDRESS_FIELDS = ("icao24",)


def _text_type(fields: Sequence[str]) -> T.ArrayType:
    wanted = set(fields)
    return T.ArrayType(
        T.StructType([T.StructField(n, T.StringType(), True) for n, _ in STATE_FIELDS if n in wanted])
    )


def _envelope(fields: Sequence[str]) -> T.StructType:
    return T.StructType(
        [
            T.StructField("timestamp", T.StringType(), True),
            T.StructField("states", _text_type(fields), True),
            T.StructField("end", T.BooleanType(), True),
        ]
    )


_STATES_AS_TEXT = T.StructType([T.StructField("states", T.StringType(), True)])


def _barrier(df: DataFrame, keep: Sequence[str], **cols: Column) -> DataFrame:
    """Project ``cols`` behind a one-row generator.

    Catalyst inlines aliases into later filters and projections; for JSON parsing that would
    repeat the parse of a multi-megabyte value once per use. A generator is a boundary the
    optimizer does not inline through, so each expression here is evaluated once per row.
    """
    packed = F.struct(*[c.alias(n) for n, c in cols.items()])
    return df.select(*keep, F.inline(F.array(packed)))


def _as_bigint(text: Column) -> Column:
    """An integer from JSON number text; integral doubles such as ``1.7E9`` are accepted."""
    d = text.try_cast("double")
    whole = F.when(d.isNotNull() & ~F.isnan(d) & (F.floor(d) == d) & (F.abs(d) < 9.0e18), d.cast("bigint"))
    return F.coalesce(text.try_cast("bigint"), whole)


def _typed_state(s: Column, wanted: Sequence[str]) -> Column:
    """Convert one state of raw JSON texts to the typed state struct.

    Doubles accept a number or numeric text; JSON null, an absent key or other text give null,
    and the text ``NaN`` gives NaN. Strings are kept as sent. ``serials`` is a list of ints.
    """
    fields = []
    for name, dtype in STATE_FIELDS:
        if name not in wanted:
            continue
        raw = s[name]
        if isinstance(dtype, T.DoubleType):
            fields.append(raw.try_cast("double").alias(name))
        elif isinstance(dtype, T.ArrayType):
            fields.append(F.from_json(raw, dtype).alias(name))
        else:
            fields.append(raw.alias(name))
    return F.struct(*fields)


def parse_state(text: Column) -> Column:
    """One state's JSON object as a typed struct, read by the same rules as a snapshot's states."""
    raw = F.from_json(text, _text_type(STATE_FIELD_NAMES).elementType)
    return F.when(raw.isNotNull(), _typed_state(raw, STATE_FIELD_NAMES))


def decode_snapshots(
    messages: DataFrame,
    keys: Sequence[str] = MESSAGE_KEYS,
    extra: Sequence[str] = (),
    fields: Sequence[str] = STATE_FIELD_NAMES,
) -> DataFrame:
    """Decode topic records into one validated snapshot row each.

    Output columns: ``keys``, ``broker_ts`` (the record timestamp), ``snapshot_ts``,
    ``is_malformed``, ``states_as_text``, ``state_count``, ``states`` (array of typed states,
    null when malformed) and ``raw_value`` (the text, only when malformed).

    A value is malformed when it is not one JSON object and nothing else, lacks ``states``, has ``states`` null, has
    ``states`` that is neither a JSON array nor a string holding one (a lone object is malformed),
    or has any element that is not an object (null included). Keys beyond the fifteen state
    fields are ignored. ``extra`` names input columns to carry along (``"text"`` carries the
    value as text). ``fields`` limits the state fields that are converted (all fifteen by
    default); validation is the same whatever the selection.
    """
    fields = [n for n in STATE_FIELD_NAMES if n in set(fields)]
    text_type = _text_type(fields)
    keys = list(keys)
    carried = [c for c in extra if c != "text"]
    broker = F.col("timestamp") if "timestamp" in messages.columns else F.lit(None).cast("timestamp")
    base = messages.select(
        *keys, *carried, broker.alias("broker_ts"), F.col("value").cast("string").alias("text")
    )

    parsed = _barrier(
        base,
        [*keys, *carried, "broker_ts"],
        text=F.col("text"),
        # Text after the object would go unnoticed, so the object is read as the first of two.
        env=F.from_json(F.concat(F.lit("["), "text", F.lit(',{"end":true}]')), T.ArrayType(_envelope(fields))),
    )

    alone = (F.size("env") == 2) & F.get("env", F.lit(1))["end"]
    is_object = F.coalesce(F.col("text").rlike(r"^\s*\{") & alone, F.lit(False))
    direct = F.get("env", F.lit(0))["states"]
    # Only values whose states did not parse as a list get the second, text-held reading.
    held = F.when(direct.isNull() & is_object, F.from_json("text", _STATES_AS_TEXT)["states"])
    first = _barrier(
        parsed,
        [*keys, *carried, "broker_ts"],
        text=F.col("text"),
        ts_text=F.get("env", F.lit(0))["timestamp"],
        is_object=is_object,
        direct=direct,
        held=held,
    )
    lists = F.from_json(F.concat(F.lit("["), "held", F.lit(",[]]")), T.ArrayType(text_type))
    nested = F.when(F.col("held").rlike(r"^\s*\["), lists)
    staged = _barrier(
        first,
        [*keys, *carried, "broker_ts"],
        text=F.col("text"),
        ts_text=F.col("ts_text"),
        is_object=F.col("is_object"),
        direct=F.col("direct"),
        nested=nested,
    )

    raw_states = F.coalesce(F.col("direct"), F.when(F.size("nested") == 2, F.get("nested", F.lit(0))))
    malformed = (
        ~F.col("is_object")
        | raw_states.isNull()
        | F.coalesce(F.exists(raw_states, lambda s: s.isNull()), F.lit(True))
    )
    out = staged.select(
        *keys,
        *carried,
        "broker_ts",
        F.when(~malformed, _as_bigint(F.col("ts_text"))).alias("snapshot_ts"),
        malformed.alias("is_malformed"),
        (~malformed & F.col("direct").isNull()).alias("states_as_text"),
        F.when(~malformed, F.size(raw_states)).alias("state_count"),
        F.when(~malformed, F.transform(raw_states, lambda x: _typed_state(x, fields))).alias("states"),
        F.when(malformed, F.col("text")).alias("raw_value"),
        *([F.col("text")] if "text" in extra else []),
    )
    return out


def state_object_keys(text: Column) -> Column:
    """Per state object of a snapshot value, its distinct top-level keys (list or text-held list)."""
    direct = F.from_json(text, "states ARRAY<STRING>")["states"]
    held = F.from_json(F.from_json(text, "states STRING")["states"], "ARRAY<STRING>")
    return F.transform(F.coalesce(direct, held), lambda e: F.array_distinct(F.json_object_keys(e)))


def write_snapshot_tables(
    snapshots: DataFrame, decoded_path: str, quarantine_path: str, keys: Sequence[str] = MESSAGE_KEYS
) -> None:
    """Append decoded snapshots (keys, times and the ordered, typed state list) to one table and
    malformed messages (keys, broker time and raw text) to a quarantine table.

    The decoded frame is persisted for the two writes so each value is parsed once.
    """
    keys = list(keys)
    snapshots.persist()
    try:
        snapshots.where(~F.col("is_malformed")).select(
            *keys, "broker_ts", "snapshot_ts", "states_as_text", "state_count", "states"
        ).write.mode("append").parquet(decoded_path)
        snapshots.where(F.col("is_malformed")).select(*keys, "broker_ts", "raw_value").write.mode(
            "append"
        ).parquet(quarantine_path)
    finally:
        snapshots.unpersist()


def well_formed(snapshots: DataFrame) -> DataFrame:
    """Decoded snapshots that are not malformed."""
    return snapshots.where(~F.col("is_malformed"))


def flatten_states(
    snapshots: DataFrame, keys: Sequence[str] = MESSAGE_KEYS, keep_empty: bool = True
) -> DataFrame:
    """One row per state with ``pos`` its 0-based list position.

    With ``keep_empty`` a snapshot with an empty list still gives one row, with ``pos`` and
    every state column null.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    present = set(snapshots.schema["states"].dataType.elementType.fieldNames())
    flat = snapshots.select(*keys, "snapshot_ts", explode("states").alias("pos", "s"))
    return flat.select(
        *keys,
        "snapshot_ts",
        "pos",
        *[F.col("s")[name].alias(name) for name, _ in STATE_FIELDS if name in present],
    )


def encode_snapshot(snapshot_ts: Column, states: Column) -> Column:
    """The snapshot message text ``{"timestamp": ..., "states": [...]}`` without null fields.

    Doubles are written as JSON numbers, except NaN and infinities, which are written as the
    texts ``"NaN"``, ``"Infinity"`` and ``"-Infinity"`` so that decoding gives them back.
    """
    return F.to_json(F.struct(snapshot_ts.alias("timestamp"), states.alias("states")))


def state_struct_from_columns(prefix: str = "") -> Column:
    """The typed state struct built from flat columns named after the fifteen fields."""
    return F.struct(*[F.col(f"{prefix}{name}").cast(dtype).alias(name) for name, dtype in STATE_FIELDS])


def assemble_snapshots(states: DataFrame, group_keys: Sequence[str] = ("snapshot_id",)) -> DataFrame:
    """Gather flat state rows into one row per snapshot with states ordered by ``pos``.

    Repeated rows of one ``(snapshot_id, pos)`` are collapsed first. A row without ``pos`` stands for an
    empty snapshot, as ``flatten_states`` writes it, and gives an empty list. The list of one snapshot is
    bounded by the size of one whole-sky poll, so collecting it per group is safe; grouping is
    on the snapshot key, so the work spreads over snapshots.
    """
    keys = list(group_keys)
    distinct = states.dropDuplicates([*keys, "pos"])
    state = F.when(F.col("pos").isNotNull(), F.struct(F.col("pos"), state_struct_from_columns().alias("s")))
    return distinct.groupBy(*keys).agg(
        F.first("snapshot_ts").alias("snapshot_ts"),
        F.transform(
            F.array_sort(F.collect_list(state)),
            lambda x: x["s"],
        ).alias("states"),
    )


def project_states(table: DataFrame, keys: Sequence[str] = ("snapshot_id", "snapshot_ts", "pos")) -> DataFrame:
    """Keep ``keys`` and the fifteen state fields with their types; a missing field is a typed null."""
    present = set(table.columns)
    cols = [F.col(k) for k in keys if k in present]
    for name, dtype in STATE_FIELDS:
        cols.append((F.col(name).cast(dtype) if name in present else F.lit(None).cast(dtype)).alias(name))
    return table.select(*cols)
