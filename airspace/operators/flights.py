"""Flights and implausible jumps from the ordered states of each aircraft.

States are dealt by aircraft and ten-minute bucket, as one transponder address can hold a large share of
all rows. What a bucket needs to know of earlier ones is carried over in one summary row for each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airspace.functions.geo import EARTH_RADIUS_M, haversine_m, unit_xyz
from airspace.functions.geofences import with_geofences
from airspace.functions.text import normalise_callsign
from airspace.operators.history import BUCKET, STATE_ORDER, aircraft_hours
from airspace.operators.sequence import exact_median, with_previous
from airspace.sources.tables import materialize

#: A longer silence, in seconds, ends a flight.
MOST_SILENCE_S = 1800
#: Between two states no aircraft flies farther than this distance plus this speed allows.
JUMP_M, JUMP_M_PER_S = 10_000, 350


def _on_earth() -> Column:
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def _distance(a: Column) -> Column:
    return haversine_m(a["latitude"], a["longitude"], F.col("latitude"), F.col("longitude"))


def _is_jump(distance_m: Column, seconds: Column) -> Column:
    return distance_m > JUMP_M + JUMP_M_PER_S * seconds


def number_flights(states: DataFrame) -> DataFrame:
    """Add ``flight``, numbered from 1 for each ``icao24``, and the way from the flight's last state.

    That way is ``leg_m``, a distance, and ``leg_s``, its seconds; both are 0 for a flight's first state.

    A flight ends after a long silence, or where a callsign differs from the latest one of the flight. So
    within one stretch without long silence, a flight begins wherever two successive callsigns differ.
    ``states`` has ``icao24``, the columns of the state order, the bucket, the position and ``cs``, the callsign or null.
    """
    part = ["icao24", BUCKET]
    in_order = Window.partitionBy(*part).orderBy(*STATE_ORDER)
    here = F.struct("snapshot_ts", "latitude", "longitude")
    silent = F.col("snapshot_ts") - F.col("before.snapshot_ts") > MOST_SILENCE_S
    rows = states.withColumn("before", F.lag(here).over(in_order)).withColumn("silence", F.coalesce(silent.cast("int"), F.lit(0)))
    rows = rows.withColumn("stretch", F.sum("silence").over(in_order))
    named = F.when(F.col("cs").isNotNull(), F.struct("stretch", "cs"))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("latest", F.last(named, ignorenulls=True).over(earlier))
    renamed = (F.col("latest.stretch") == F.col("stretch")) & (F.col("latest.cs") != F.col("cs"))
    # The first callsign of a bucket's first stretch may differ from one in an earlier bucket.
    rows = rows.withColumn("begins", F.greatest("silence", F.coalesce(renamed.cast("int"), F.lit(0)))).withColumn(
        "open", F.col("cs").isNotNull() & (F.col("stretch") == 0) & F.col("latest").isNull()
    )

    order = F.struct(*STATE_ORDER)
    buckets = rows.groupBy(*part).agg(
        F.min("snapshot_ts").alias("first_ts"),
        F.max_by(here, order).alias("last"),
        F.max("stretch").alias("stretches"),
        F.max_by(named, F.when(F.col("cs").isNotNull(), order)).alias("last_named"),
        F.max(F.when(F.col("open"), F.col("cs"))).alias("open_cs"),
        F.sum("begins").alias("inner"),
    )
    over = Window.partitionBy("icao24").orderBy(BUCKET)
    buckets = buckets.withColumn("edge", F.lag("last").over(over))
    cut = F.col("edge").isNull() | (F.col("first_ts") - F.col("edge.snapshot_ts") > MOST_SILENCE_S)
    buckets = buckets.withColumn("cut", cut.cast("int"))
    # What a bucket hands on: its last callsign, no callsign after a silence, or null where it changes nothing.
    named_last = F.col("last_named.stretch") == F.col("stretches")
    reset = (F.col("cut") == 1) | (F.col("stretches") > 0)
    handed = F.when(named_last, F.struct(F.col("last_named.cs").alias("cs"))).when(reset, F.struct(F.lit(None).cast("string").alias("cs")))
    before = over.rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("carried", F.last(handed, ignorenulls=True).over(before))
    differs = (F.col("cut") == 0) & (F.col("carried.cs") != F.col("open_cs"))
    buckets = buckets.withColumn("opens", F.coalesce(differs.cast("int"), F.lit(0)))
    offset = F.coalesce(F.sum(F.col("inner") + F.col("cut") + F.col("opens")).over(before), F.lit(0))
    buckets = buckets.select(*part, "edge", "cut", "opens", offset.alias("offset"))

    first = F.col("before").isNull()
    joined = rows.join(buckets, part).withColumn("begins", F.col("begins") + F.when(F.col("open"), F.col("opens")).otherwise(0))
    joined = joined.withColumn("flight", (F.col("offset") + F.col("cut") + F.sum("begins").over(in_order)).cast("int"))
    begins = (F.col("begins") > 0) | (first & (F.col("cut") == 1))
    last = F.coalesce("before", "edge")
    leg_m = F.when(begins, 0.0).otherwise(_distance(last))
    leg_s = F.when(begins, 0).otherwise(F.col("snapshot_ts") - last["snapshot_ts"])
    return joined.select(*states.columns, "flight", leg_m.alias("leg_m"), leg_s.alias("leg_s"))


def _located_flights(states: DataFrame) -> DataFrame:
    """Numbered flights of the states with a position on Earth, replayed rows once."""
    located = states.where(_on_earth()).withColumn("cs", normalise_callsign(F.col("callsign")))
    return number_flights(aircraft_hours(located, ["latitude", "longitude", "cs"]))


def flight_log(states: DataFrame, geofences: DataFrame) -> DataFrame:
    """One row per flight: callsign, first and last time, states, distance flown, and the geofences passed.

    Only states with a position on Earth count, replayed rows once.
    """
    flights = with_geofences(_located_flights(states), geofences, "fences").groupBy("icao24", "flight").agg(
        F.max("cs").alias("callsign"),
        F.min("snapshot_ts").alias("start_ts"),
        F.max("snapshot_ts").alias("end_ts"),
        F.count("*").alias("states"),
        F.sum("leg_m").alias("distance_m"),
        F.collect_set("fences").alias("fences"),  # a flight passes few different sets of them
    )
    return flights.withColumn("geofences", F.array_sort(F.array_distinct(F.flatten("fences")))).drop("fences")


def shared_transponders(states: DataFrame) -> DataFrame:
    """Addresses whose successive states lie farther apart than any aircraft flies in the time between them.

    Returns ``icao24``, its number of ``states`` and ``jumps``, the longest jump, and the time of the first.
    """
    located = aircraft_hours(states.where(_on_earth()), ["latitude", "longitude"])
    steps = with_previous(located, ["icao24"], STATE_ORDER, ["snapshot_ts", "latitude", "longitude"], BUCKET, "before")
    steps = steps.withColumn("step_m", _distance(F.col("before")))
    jump = _is_jump(F.col("step_m"), F.col("snapshot_ts") - F.col("before.snapshot_ts"))
    return steps.groupBy("icao24").agg(
        F.count("*").alias("states"),
        F.count_if(jump).alias("jumps"),
        F.max(F.when(jump, F.col("step_m"))).alias("max_jump_m"),
        F.min(F.when(jump, F.col("snapshot_ts"))).alias("first_jump_ts"),
    ).where("jumps > 0")


def route_traffic(states: DataFrame) -> DataFrame:
    """Flights and aircraft between each pair of one-degree cells, with median duration and distance.

    A route leads from the cell of a flight's first state to that of its last. Flights of a single state, or
    with a jump that no aircraft flies, don't count. One route may hold a large share of all flights, so
    medians are found by rank over buckets of their values.
    """
    place, order = F.struct("latitude", "longitude"), F.struct(*STATE_ORDER)
    flights = _located_flights(states).groupBy("icao24", "flight").agg(
        F.min_by(place, order).alias("from"),
        F.max_by(place, order).alias("to"),
        (F.max("snapshot_ts") - F.min("snapshot_ts")).alias("duration_s"),
        F.sum("leg_m").alias("distance_m"),
        F.count("*").alias("states"),
        F.max(_is_jump(F.col("leg_m"), F.col("leg_s"))).alias("jumps"),
    ).where("states > 1 and not jumps")
    cells = [
        F.floor(f"{end}.{axis}").cast("int").alias(f"{end}_{axis[:3]}") for end in ("from", "to") for axis in ("latitude", "longitude")
    ]
    flown = materialize(flights.select(*cells, "icao24", "flight", "duration_s", "distance_m"))
    route = ["from_lat", "from_lon", "to_lat", "to_lon"]
    totals = flown.groupBy(*route).agg(F.count("*").alias("flights"), F.countDistinct("icao24").alias("aircraft"))
    for value, width in (("duration_s", 600), ("distance_m", 50_000)):
        totals = totals.join(exact_median(flown, route, value, width, ["icao24", "flight"], f"median_{value}"), route)
    return totals


def minute_positions(states: DataFrame) -> DataFrame:
    """Where each aircraft was at every full UTC minute: ``icao24, minute, latitude, longitude, is_observed``.

    A minute between two successive states gets a place on the great circle between them, if they are no long
    silence and no jump apart. At a minute with states of its own, the last of them counts.
    """
    located = aircraft_hours(states.where(_on_earth()), ["latitude", "longitude"])
    last = F.max_by(F.struct("latitude", "longitude"), F.struct("snapshot_id", "pos"))
    observed = located.where("snapshot_ts % 60 = 0").groupBy("icao24", BUCKET, "snapshot_ts").agg(last.alias("at"))
    observed = observed.select("icao24", F.timestamp_seconds("snapshot_ts").alias("minute"), "at.*", F.lit(True).alias("is_observed"))

    steps = with_previous(located, ["icao24"], STATE_ORDER, ["snapshot_ts", "latitude", "longitude"], BUCKET, "before")
    since, seconds = F.col("before.snapshot_ts"), F.col("snapshot_ts") - F.col("before.snapshot_ts")
    steps = steps.withColumn("step_m", _distance(F.col("before"))).where((seconds <= MOST_SILENCE_S) & ~_is_jump(F.col("step_m"), seconds))
    first, final = F.floor(since / 60) + 1, F.ceil(F.col("snapshot_ts") / 60) - 1
    between = steps.where(first <= final).withColumn("at", F.explode(F.sequence(first * 60, final * 60, F.lit(60).cast("long"))))
    share = (F.col("at") - since) / seconds
    angle = F.col("step_m") / EARTH_RADIUS_M
    # Weights of the two ends on the arc; on a vanishing arc they are the plain shares.
    weights = [F.when(angle > 1e-9, F.sin(part * angle) / F.sin(angle)).otherwise(part) for part in (1 - share, share)]
    ends = unit_xyz(F.col("before.latitude"), F.col("before.longitude")), unit_xyz(F.col("latitude"), F.col("longitude"))
    x, y, z = (weights[0] * a + weights[1] * b for a, b in zip(*ends))
    filled = between.select(
        "icao24",
        F.timestamp_seconds("at").alias("minute"),
        F.degrees(F.atan2(z, F.hypot(x, y))).alias("latitude"),
        F.degrees(F.atan2(y, x)).alias("longitude"),
        F.lit(False).alias("is_observed"),
    )
    return observed.unionByName(filled)
