"""Per-snapshot summaries computed with array functions on one row per message.

Every function here is a projection: no shuffle, no state, and the work per row is bounded by
the size of one message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspace.functions.geo import FRANCE, Box, StoredBox, positioned
from airspace.functions.geofences import boxes_near, geofence_index
from airspace.schema import MESSAGE_KEYS


def in_box(box: Box | StoredBox):
    """A lambda for ``F.filter`` that keeps states inside ``box``."""
    return lambda s: box.contains(s["latitude"], s["longitude"])


def box_flights(states: Column, box: Box | StoredBox = FRANCE) -> Column:
    """The states inside ``box``, in list order; an aircraft listed twice appears twice."""
    return F.filter(states, in_box(box))


def _candidates(states: Column) -> Column:
    """Moving states with their list position: velocity above 0 and not NaN."""
    tagged = F.transform(
        states,
        lambda s, i: F.struct(
            s["velocity"].alias("velocity"),
            (-i).alias("neg_pos"),
            i.alias("pos"),
            s["callsign"].alias("callsign"),
        ),
    )
    return F.filter(tagged, lambda c: c["velocity"].isNotNull() & ~F.isnan(c["velocity"]) & (c["velocity"] > 0))


def fastest(states: Column) -> Column:
    """The fastest moving state as ``struct(velocity, callsign)``, both null when none moves.

    One fold over the list; a later state replaces the leader only when strictly faster, so the
    earliest of equally fast states wins.
    """
    zero = F.struct(F.lit(None).cast("double").alias("velocity"), F.lit(None).cast("string").alias("callsign"))

    def step(acc: Column, s: Column) -> Column:
        v = s["velocity"]
        lead = v.isNotNull() & ~F.isnan(v) & (v > 0) & (acc["velocity"].isNull() | (v > acc["velocity"]))
        return F.when(lead, F.struct(v.alias("velocity"), s["callsign"].alias("callsign"))).otherwise(acc)

    return F.aggregate(states, zero, step)


def fastest_ranked(states: Column, k: int) -> Column:
    """The ``k`` fastest moving states, by velocity descending then list position ascending."""
    ranked = F.array_sort(
        F.transform(
            _candidates(states),
            lambda c: F.struct(
                (-c["velocity"]).alias("neg_velocity"),
                c["pos"].alias("pos"),
                c["callsign"].alias("callsign"),
                c["velocity"].alias("velocity"),
            ),
        )
    )
    return F.slice(ranked, 1, k)


def summarise(snapshots: DataFrame, box: Box = FRANCE, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """The flagship summary of each well-formed snapshot.

    ``flight_count`` counts states inside ``box``; the fastest is taken over the whole snapshot,
    not the box; ``first_flight_callsign`` is the callsign of the first in-box state. ``flights``
    keeps the in-box states for encoders and archives.
    """
    keys = list(keys)
    # The in-box list and the fold are computed once here; the next projection only reads them
    # (Catalyst does not inline a non-trivial expression that is used more than once).
    staged = snapshots.where(~F.col("is_malformed")).select(
        *keys,
        "broker_ts",
        "snapshot_ts",
        box_flights(F.col("states"), box).alias("flights"),
        fastest(F.col("states")).alias("top"),
    )
    return staged.select(
        *keys,
        "broker_ts",
        "snapshot_ts",
        "flights",
        F.size("flights").cast("long").alias("flight_count"),
        F.col("top.callsign").alias("fastest_callsign"),
        F.col("top.velocity").alias("fastest_velocity"),
        F.get(F.col("flights"), 0)["callsign"].alias("first_flight_callsign"),
    )


def fastest_in_region(snapshots: DataFrame, box: Box = FRANCE, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """The fastest moving aircraft among those inside ``box``; null when none moves there."""
    staged = snapshots.where(~F.col("is_malformed")).select(
        *keys, box_stats(F.col("states"), box).alias("st")
    )
    return staged.select(
        *keys,
        F.col("st.fastest.callsign").alias("fastest_callsign"),
        F.col("st.fastest.velocity").alias("fastest_velocity"),
    )


def fastest_top_k(snapshots: DataFrame, k: int = 3, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """The ``k`` fastest moving aircraft of each snapshot, ranked from 1."""
    keys = list(keys)
    ranked = snapshots.where(~F.col("is_malformed")).select(
        *keys, F.posexplode(fastest_ranked(F.col("states"), k)).alias("rank0", "c")
    )
    return ranked.select(
        *keys,
        (F.col("rank0") + 1).cast("int").alias("rank"),
        F.col("c.pos").cast("int").alias("pos"),
        F.col("c.callsign").alias("callsign"),
        F.col("c.velocity").alias("velocity"),
    )


def callsign_project(snapshots: DataFrame, box: Box = FRANCE, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """One row per in-box state: its position among the in-box states and its callsign as sent."""
    keys = list(keys)
    return snapshots.where(~F.col("is_malformed")).select(
        *keys,
        F.posexplode(F.transform(box_flights(F.col("states"), box), lambda s: s["callsign"])).alias(
            "box_pos", "callsign"
        ),
    ).select(*keys, F.col("box_pos").cast("int").alias("box_pos"), "callsign")


def box_stats(states: Column, box: Box | StoredBox) -> Column:
    """The number of states inside ``box`` and the fastest moving one among them, as
    ``struct(flight_count, fastest: struct(velocity, callsign))``.

    The count filters the list; the fastest is one fold that only allocates when the leader
    changes (a later state must be strictly faster, so the first wins a tie).
    """
    zero = F.struct(F.lit(None).cast("double").alias("velocity"), F.lit(None).cast("string").alias("callsign"))

    def step(acc: Column, s: Column) -> Column:
        v = s["velocity"]
        lead = (
            box.contains(s["latitude"], s["longitude"])
            & v.isNotNull()
            & ~F.isnan(v)
            & (v > 0)
            & (acc["velocity"].isNull() | (v > acc["velocity"]))
        )
        return F.when(lead, F.struct(v.alias("velocity"), s["callsign"].alias("callsign"))).otherwise(acc)

    return F.struct(
        F.size(box_flights(states, box)).cast("long").alias("flight_count"),
        F.aggregate(states, zero, step).alias("fastest"),
    )


def per_box(snapshots: DataFrame, boxes: DataFrame, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """One row per well-formed snapshot and box: in-box count and fastest in-box aircraft.

    ``boxes`` has the columns of ``geofences``. Each state is held against the boxes near it, found
    through an index, so the work does not grow with states times boxes. All states found are sorted by
    box, the fastest first and then in list order, with an end mark for every box, so boxes without
    states are counted too. No states are shuffled.
    """
    keys = list(keys)
    names = boxes.agg(F.collect_list("name")).scalar()
    held = snapshots.where(~F.col("is_malformed")).select(
        *keys, "states", geofence_index(boxes).alias("index"), names.alias("names")
    )
    present = snapshots.schema["states"].dataType.elementType.fieldNames()

    def value(s: Column, name: str, kind: str) -> Column:
        return s[name] if name in present else F.lit(None).cast(kind)

    def in_boxes(s: Column, i: Column) -> Column:
        v = value(s, "velocity", "double")
        moving = v.isNotNull() & ~F.isnan(v) & (v > 0)
        rest = [
            F.when(moving, 0).otherwise(1).alias("order"),
            F.when(moving, -v).alias("slowness"),
            i.alias("pos"),
            value(s, "callsign", "string").alias("callsign"),
        ]
        lat, lon = s["latitude"], s["longitude"]
        near = F.when(positioned(lat, lon), boxes_near(F.col("index"), lat, lon))
        holding = F.filter(F.coalesce(near, F.array()), lambda box: StoredBox(box).contains(lat, lon))
        return F.transform(holding, lambda box: F.struct(box["name"].alias("geofence"), *rest))

    end = [F.lit(2).alias("order"), F.lit(None).cast("double").alias("slowness"), F.lit(0).alias("pos"), F.lit(None).cast("string").alias("callsign")]
    ends = F.transform("names", lambda name: F.struct(name.alias("geofence"), *end))
    # Generators keep the optimizer from repeating the sort for each use.
    found = held.select(*keys, F.inline(F.array(F.struct(F.sort_array(F.concat(F.flatten(F.transform("states", in_boxes)), ends)).alias("found")))))
    last = F.filter(F.sequence(F.lit(0), F.size("found") - 1), lambda i: F.get("found", i)["order"] == 2)
    found = found.select(*keys, F.inline(F.array(F.struct(F.col("found"), last.alias("last")))))

    def entry(at: Column, i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get("last", i - 1) + 1)
        first = F.get("found", start)
        return F.struct(
            first["geofence"].alias("geofence"),
            (at - start).cast("long").alias("flight_count"),
            F.when(first["order"] == 0, first["callsign"]).alias("fastest_callsign"),
            F.when(first["order"] == 0, -first["slowness"]).alias("fastest_velocity"),
        )

    return found.select(*keys, F.inline(F.transform("last", entry)))
