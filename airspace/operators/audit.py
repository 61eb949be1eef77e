"""Audits: is the flat state store what the snapshot messages hold, and do published results agree with them?

Message values are decoded where they are read. Only digests and small rows are shuffled; states are
compared one by one for messages whose digests differ, and for no others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airspace.operators.decode import decode_snapshots, flatten_states, well_formed
from airspace.operators.quality import value_digest
from airspace.operators.summary import summarise
from airspace.schema import MESSAGE_KEYS, STATE_FIELDS
from airspace.sources.tables import materialize

#: Columns in which a stored state can differ from the one in its message, in text order.
COMPARED = sorted(["snapshot_ts", *(name for name, _ in STATE_FIELDS)])


def without_repeated_sends(messages: DataFrame, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """The first delivery of every distinct value: earliest broker time, then smallest coordinates.

    Values are grouped by digest. The messages are then only held against the later deliveries, which
    are few and small.
    """
    keys = list(keys)
    sends = materialize(messages.select(value_digest().alias("digest"), F.struct("timestamp", *keys).alias("send")))
    first = sends.groupBy("digest").agg(F.min("send").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = sends.join(first, "digest").where("send > first").select(*(F.col(f"send.{k}").alias(k) for k in keys))
    return messages.join(later, keys, "left_anti")


def state_history(messages: DataFrame, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """The flat state history that the messages hold: one row per state of every first delivery.

    Malformed messages and empty lists give no rows. ``received_at`` is the broker time of the message.
    """
    decoded = well_formed(decode_snapshots(without_repeated_sends(messages, keys), keys))
    return flatten_states(decoded, [*keys, "broker_ts"], keep_empty=False).withColumnRenamed("broker_ts", "received_at")


def _state_digest(pos: Column, snapshot_ts: Column, field) -> Column:
    """Hash of one state; ``field`` gives a field's column by name.

    Hashes skip nulls, so the set of fields that are null is hashed too; lists are hashed as text, which
    shows their nulls.
    """
    values = [snapshot_ts, *(field(n).cast("string") if isinstance(t, T.ArrayType) else field(n) for n, t in STATE_FIELDS)]
    nulls = F.concat(*(F.when(v.isNull(), "0").otherwise("1") for v in values))
    return F.xxhash64(pos.cast("int"), nulls, *values)


def audit_state_store(messages: DataFrame, stored: DataFrame, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """Every state that is missing from the store, extra in it, or changed there, with the changed fields.

    States are matched by ``keys`` and ``pos``. Replayed rows count once, null equals only null, and NaN
    equals NaN. Both sides are first reduced to one digest per message, so a store that is mostly right
    costs one pass over each side.
    """
    keys = list(keys)
    firsts = without_repeated_sends(messages, keys)
    decoded = well_formed(decode_snapshots(firsts, keys)).where(F.size("states") > 0)
    of_state = F.transform("states", lambda s, i: _state_digest(i, F.col("snapshot_ts"), lambda name: s[name]))
    expected = decoded.select(*keys, F.size("states").cast("long").alias("n"), of_state.alias("h")).select(
        *keys, "n", F.aggregate("h", F.lit(0).cast("long"), lambda all_, h: all_.bitwiseXOR(h)).alias("digest")
    )
    # Thin rows are dealt by message once; a message has no more states than one poll of the sky.
    thin = stored.select(*keys, "pos", _state_digest(F.col("pos"), F.col("snapshot_ts"), F.col).alias("h"))
    held = thin.repartition(*keys).groupBy(*keys, "pos").agg(F.min("h").alias("h")).groupBy(*keys).agg(
        F.count("*").alias("stored_n"), F.bit_xor("h").alias("stored_digest")
    )
    same = F.col("n").eqNullSafe(F.col("stored_n")) & F.col("digest").eqNullSafe(F.col("stored_digest"))
    differing = materialize(expected.join(held, keys, "full").where(~same).select(*keys))

    one, other = _states_of(firsts, differing, keys), stored.join(differing, keys, "left_semi").dropDuplicates([*keys, "pos"])
    both = one.select(*keys, "pos", F.struct(*COMPARED).alias("expected")).join(
        other.select(*keys, "pos", F.struct(*COMPARED).alias("stored")), [*keys, "pos"], "full"
    )
    changed = F.filter(
        F.array(*(F.when(~F.col(f"expected.{c}").eqNullSafe(F.col(f"stored.{c}")), c) for c in COMPARED)), lambda c: c.isNotNull()
    )
    difference = F.when(F.col("stored").isNull(), "missing").when(F.col("expected").isNull(), "extra").when(F.size("fields") > 0, "changed")
    return (
        both.withColumn("fields", changed)
        .withColumn("difference", difference)
        .where("difference is not null")
        .select(*keys, F.col("pos").cast("int").alias("pos"), "difference", F.when(F.col("difference") == "changed", F.col("fields")).alias("fields"))
    )


def _states_of(messages: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """States of the wanted messages; no other message is decoded."""
    return flatten_states(well_formed(decode_snapshots(messages.join(wanted, keys, "left_semi"), keys)), keys, keep_empty=False)


_ADDRESSES = T.ArrayType(T.ArrayType(T.StructType([T.StructField("icao24", T.StringType())])))


def _address_digest(objects: Column) -> Column:
    """Digest of the aircraft addresses of a list, in order."""
    return F.sha2(F.to_json(F.transform(objects, lambda s: s["icao24"])), 256)


def read_published(results: DataFrame, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """Published result texts as ``readable``, ``addresses`` (a digest), ``count_text`` and ``fastest_text``.

    A text is readable when it has three sections and the first is a JSON list of objects.
    """
    parts = F.split(F.col("value").cast("string"), r"\], \[", -1)
    split = results.select(*keys, parts.alias("parts"))
    listed = F.concat(F.lit("["), F.regexp_replace(F.get("parts", F.lit(0)), r"^\[", ""), F.lit("],[]]"))
    # The list is read as the first of two, so that text after its end does not go unnoticed.
    read = split.select(*keys, "parts", F.inline(F.array(F.struct(F.from_json(listed, _ADDRESSES).alias("lists")))))
    objects = F.get("lists", F.lit(0))
    readable = (
        (F.size("parts") == 3) & (F.size("lists") == 2) & objects.isNotNull() & ~F.exists(objects, lambda o: o.isNull())
        & F.get("parts", F.lit(0)).startswith("[")
    )
    return read.select(
        *keys,
        F.coalesce(readable, F.lit(False)).alias("readable"),
        _address_digest(objects).alias("addresses"),
        F.get("parts", F.lit(1)).alias("count_text"),
        F.regexp_replace(F.get("parts", F.lit(2)), r"\]\]\z", "").alias("fastest_text"),
    )


def audit_published_results(messages: DataFrame, results: DataFrame, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """Per message or result coordinates: the number of results, and the first fault of any of them.

    Faults in order: ``orphan`` (no such message), ``unexpected`` (the message is malformed), ``missing``,
    ``unreadable``, ``wrong_flights``, ``wrong_count``, ``wrong_fastest``, ``repeated``; otherwise ``ok``.
    Malformed messages without a result are left out, as nothing is expected of them.
    """
    keys = list(keys)
    decoded = decode_snapshots(messages, keys, fields=("longitude", "latitude", "velocity", "callsign", "icao24"))
    good = summarise(decoded, keys=keys).select(
        *keys,
        F.lit(False).alias("malformed"),
        _address_digest(F.col("flights")).alias("own_addresses"),
        F.col("flight_count").cast("string").alias("own_count"),
        F.coalesce("fastest_callsign", F.lit("null")).alias("own_fastest"),
    )
    bad = decode_snapshots(messages, keys, fields=("icao24",)).where("is_malformed").select(
        *keys, F.lit(True).alias("malformed"), *(F.lit(None).cast("string").alias(c) for c in good.columns[-3:])
    )
    what = ["readable", "addresses", "count_text", "fastest_text"]
    published = read_published(results, keys).groupBy(*keys, *what).agg(F.count("*").alias("copies"))
    both = good.union(bad).join(published, keys, "full")

    def any_(fault: Column) -> Column:
        return F.coalesce(F.max(fault), F.lit(False))

    found = both.groupBy(*keys).agg(
        F.first("malformed").alias("malformed"),
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("results"),
        any_(~F.col("readable")).alias("unreadable"),
        any_(F.col("addresses") != F.col("own_addresses")).alias("wrong_flights"),
        any_(F.col("count_text") != F.col("own_count")).alias("wrong_count"),
        any_(F.col("fastest_text") != F.col("own_fastest")).alias("wrong_fastest"),
    )
    verdict = F.when(F.col("malformed").isNull(), "orphan").when(F.col("malformed"), "unexpected").when(F.col("results") == 0, "missing")
    for fault in ("unreadable", "wrong_flights", "wrong_count", "wrong_fastest"):
        verdict = verdict.when(F.col(fault), fault)
    verdict = verdict.when(F.col("results") > 1, "repeated").otherwise("ok")
    return found.where("results > 0 or not malformed").select(*keys, "results", verdict.alias("verdict"))
