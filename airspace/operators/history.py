"""Analytics over the flat state-vector history (one row per aircraft per snapshot).

Replayed loads store exact copies of a state, so a state is one ``(snapshot_id, pos)`` and
copies are collapsed before counting. Aggregations rely on partial (map-side) aggregation, so a
hot key costs one partial row per task; per-aircraft sequences use the bucketed helpers of
``airspace.operators.sequence``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airspace.functions.checks import finite, utc_day, utc_hour_start, valid_velocity
from airspace.functions.geo import FRANCE, PARIS, Box, positioned
from airspace.functions.text import normalise_callsign, normalise_country, strip_ws
from airspace.sources.tables import materialize
from airspace.operators.sequence import (
    cluster,
    with_runs,
    top_k_per_group,
    with_global_rank,
    with_previous,
    with_running_sum,
)

# States of one aircraft are ordered by time, then snapshot, then list position.
STATE_ORDER = ["snapshot_ts", "snapshot_id", "pos"]
# Sequence buckets: ten minutes of snapshot time for per-aircraft work (so even an address
# shared by a third of all rows is split into small tasks), one day for global orders of
# snapshots or messages.
AIRCRAFT_BUCKET_S = 600
HOUR_S = 3600
DAY_S = 86400


# Name of the bucket column the sequence helpers partition by.
BUCKET = "bucket"


def day_bucket(ts: Column | str = "snapshot_ts") -> Column:
    return F.floor(F.col(ts) / DAY_S) if isinstance(ts, str) else F.floor(ts / DAY_S)


def distinct_states(states: DataFrame, cluster_by: str | None = None) -> DataFrame:
    """Collapse replayed copies: one row per ``(snapshot_id, pos)``.

    With ``cluster_by="snapshot_id"`` the rows are hash-partitioned by snapshot first, so a
    following per-snapshot aggregation reuses that partitioning instead of shuffling again.
    """
    if cluster_by:
        states = states.repartition(cluster_by)
    return states.dropDuplicates(["snapshot_id", "pos"])


def in_box_col(box: Box = FRANCE) -> Column:
    return box.contains(F.col("latitude"), F.col("longitude"))


def positioned_col() -> Column:
    return positioned(F.col("latitude"), F.col("longitude"))


# ---------------------------------------------------------------- per-snapshot views


def snapshot_box_counts(states: DataFrame, box: Box = FRANCE) -> DataFrame:
    """Per snapshot: ``snapshot_ts`` and ``flight_count`` (in-box states, 0 if none)."""
    d = distinct_states(states, cluster_by="snapshot_id")
    return d.groupBy("snapshot_id").agg(
        F.max("snapshot_ts").alias("snapshot_ts"),
        F.sum(F.when(in_box_col(box), 1).otherwise(0)).cast("long").alias("flight_count"),
    )


def state_table_summary(states: DataFrame, box: Box = FRANCE) -> DataFrame:
    """Flat-history flagship: per snapshot, in-box count and the fastest state of the whole snapshot."""
    d = distinct_states(states, cluster_by="snapshot_id")
    v = F.col("velocity")
    rank = F.when(valid_velocity(v), F.struct(v, -F.col("pos")))
    top = F.max_by(F.struct(F.col("callsign"), v.alias("velocity")), rank)
    out = d.groupBy("snapshot_id").agg(
        F.max("snapshot_ts").alias("snapshot_ts"),
        F.sum(F.when(in_box_col(box), 1).otherwise(0)).cast("long").alias("flight_count"),
        top.alias("top"),
    )
    return out.select(
        "snapshot_id",
        "snapshot_ts",
        "flight_count",
        F.col("top.callsign").alias("fastest_callsign"),
        F.col("top.velocity").alias("fastest_velocity"),
    )


def box_count_hourly(states: DataFrame, box: Box = FRANCE) -> DataFrame:
    """Per UTC hour: snapshots, mean and peak in-box count per snapshot."""
    per = snapshot_box_counts(states, box)
    return per.groupBy(utc_hour_start(F.col("snapshot_ts")).alias("hour_start")).agg(
        F.count("*").cast("long").alias("snapshots"),
        F.avg("flight_count").cast("double").alias("avg_flight_count"),
        F.max("flight_count").cast("long").alias("max_flight_count"),
    )


def box_count_moving_average(states: DataFrame, box: Box = FRANCE, window: int = 10) -> DataFrame:
    """Per snapshot, in-box count and its mean over this and up to ``window - 1`` earlier snapshots.

    The global order is numbered with bucketed running totals, and the running sum of counts is
    differenced against the snapshot ``window`` places back through an equi-join on the rank.
    """
    per = materialize(cluster(snapshot_box_counts(states, box).withColumn(BUCKET, day_bucket()), [], BUCKET))
    order = ["snapshot_ts", "snapshot_id"]
    ranked = materialize(with_global_rank(per, order, BUCKET, "g"))
    summed = materialize(with_running_sum(ranked, [], order, F.col("flight_count"), BUCKET, "cum"))
    back = summed.select((F.col("g") + window).alias("g"), F.col("cum").alias("cum_back"))
    joined = summed.join(back, on="g", how="left")
    n = F.least(F.col("g"), F.lit(window))
    return joined.select(
        "snapshot_id",
        "snapshot_ts",
        "flight_count",
        ((F.col("cum") - F.coalesce(F.col("cum_back"), F.lit(0))) / n).cast("double").alias("moving_avg"),
    )


def snapshot_gap_report(states: DataFrame, max_gap_s: int = 10) -> DataFrame:
    """Consecutive distinct snapshot times more than ``max_gap_s`` seconds apart."""
    # Distinct times first (combined map-side), so only one row per instant is bucketed by day.
    ts = states.select("snapshot_ts").where(F.col("snapshot_ts").isNotNull()).distinct()
    ts = materialize(cluster(ts.withColumn(BUCKET, day_bucket()), [], BUCKET))
    prev = with_previous(ts, [], ["snapshot_ts"], ["snapshot_ts"], BUCKET, "prev")
    gaps = prev.select(
        F.col("prev.snapshot_ts").alias("gap_start"),
        F.col("snapshot_ts").alias("gap_end"),
    ).withColumn("gap_s", F.col("gap_end") - F.col("gap_start"))
    return gaps.where(F.col("gap_s") > max_gap_s)


def snapshot_scan_time_box(states: DataFrame, at: int = 1767873600, box: Box = PARIS) -> DataFrame:
    """States inside ``box`` of the snapshots of the latest instant at or before ``at``.

    The instant is a scalar subquery over the pushed-down filter ``snapshot_ts <= at``; the box
    bounds and the time bound are pushed to the scan as well.
    """
    upto = states.where(F.col("snapshot_ts") <= at)
    instant = upto.agg(F.max("snapshot_ts")).scalar()
    hits = upto.where((F.col("snapshot_ts") == instant) & in_box_col(box))
    return distinct_states(hits).select(
        "snapshot_id", "pos", "snapshot_ts", "icao24", "callsign", "latitude", "longitude", "velocity"
    )


# ---------------------------------------------------------------- per-aircraft sequences


def aircraft_hours(states: DataFrame, cols: list) -> DataFrame:
    """States partitioned by (aircraft, time bucket) with replayed copies dropped there.

    Copies share aircraft and time, so de-duplication needs no shuffle of its own, and every
    later per-aircraft step reuses this partitioning.
    """
    d = states.select(*STATE_ORDER, "icao24", *cols).withColumn(
        BUCKET, F.floor(F.col("snapshot_ts") / AIRCRAFT_BUCKET_S)
    )
    return materialize(cluster(d, ["icao24"], BUCKET, distinct_on=["snapshot_id", "pos"]))


def _positioned_sequence(states: DataFrame, box: Box = FRANCE) -> DataFrame:
    located = states.where(positioned_col()).withColumn("in_box", in_box_col(box))
    return aircraft_hours(located, ["latitude", "longitude", "in_box"])


def aircraft_track(states: DataFrame, max_gap_s: int = 1800) -> DataFrame:
    """Track segments per aircraft, split where consecutive positioned states are over ``max_gap_s`` apart."""
    seq = _positioned_sequence(states)
    numbered = with_runs(
        seq,
        ["icao24"],
        STATE_ORDER,
        ["snapshot_ts"],
        BUCKET,
        lambda prev, cur: cur["snapshot_ts"] - prev["snapshot_ts"] > max_gap_s,
        name="segment",
    )
    order = F.struct(*[F.col(c) for c in STATE_ORDER])
    pos = F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    out = numbered.groupBy("icao24", "segment").agg(
        F.min("snapshot_ts").alias("start_ts"),
        F.max("snapshot_ts").alias("end_ts"),
        F.count("*").cast("long").alias("states"),
        F.min_by(pos, order).alias("first"),
        F.max_by(pos, order).alias("last"),
    )
    return out.select(
        "icao24",
        F.col("segment").cast("int").alias("segment"),
        "start_ts",
        "end_ts",
        "states",
        F.col("first.lat").alias("first_lat"),
        F.col("first.lon").alias("first_lon"),
        F.col("last.lat").alias("last_lat"),
        F.col("last.lon").alias("last_lon"),
    )


def aircraft_box_entries(states: DataFrame, box: Box = FRANCE) -> DataFrame:
    """Each positioned state whose in-box status differs from the aircraft's previous one."""
    seq = _positioned_sequence(states, box)
    prev = with_previous(seq, ["icao24"], STATE_ORDER, ["in_box"], BUCKET, "prev")
    changed = prev.where(F.col("prev").isNotNull() & (F.col("prev.in_box") != F.col("in_box")))
    return changed.select(
        "icao24",
        "snapshot_id",
        "pos",
        "snapshot_ts",
        F.when(F.col("in_box"), F.lit("enter")).otherwise(F.lit("exit")).alias("event"),
    )


def box_dwell_time(states: DataFrame, box: Box = FRANCE, max_step_s: int = 600) -> DataFrame:
    """Seconds per aircraft and UTC day between consecutive in-box states at most ``max_step_s`` apart.

    Each step is credited to the day of its earlier state.
    """
    seq = _positioned_sequence(states, box)
    prev = with_previous(seq, ["icao24"], STATE_ORDER, ["snapshot_ts", "in_box"], BUCKET, "prev")
    step = F.col("snapshot_ts") - F.col("prev.snapshot_ts")
    pairs = prev.where(F.col("in_box") & F.col("prev.in_box") & (step <= max_step_s)).select(
        "icao24", utc_day(F.col("prev.snapshot_ts")).alias("day"), step.alias("step")
    )
    out = pairs.groupBy("icao24", "day").agg(F.sum("step").cast("long").alias("dwell_s"))
    return out.where(F.col("dwell_s") > 0)


def callsign_history(states: DataFrame) -> DataFrame:
    """One period per run of the same normalised callsign, with the next period's start as its end.

    A row that starts period p also ends period p - 1, so each start contributes its time both
    as ``valid_from`` of its own period and as ``valid_to`` of the one before; a single
    aggregation per (aircraft, period) collects both, with no self-join.
    """
    named = states.withColumn("cs", normalise_callsign(F.col("callsign"))).where(F.col("cs").isNotNull())
    seq = aircraft_hours(named, ["cs"])
    numbered = with_runs(
        seq, ["icao24"], STATE_ORDER, ["cs"], BUCKET, lambda prev, cur: prev["cs"] != cur["cs"], name="period"
    )
    first = F.struct(*[F.col(c) for c in STATE_ORDER], F.col("cs"))
    own = F.struct(F.col("period").alias("period"), first.alias("first"), F.lit(None).cast("long").alias("valid_to"))
    closes = F.struct(
        (F.col("period") - 1).alias("period"),
        F.when(F.lit(False), first).alias("first"),
        F.col("snapshot_ts").alias("valid_to"),
    )
    parts = numbered.select(
        "icao24",
        F.explode(
            F.when(F.col("period_start") & (F.col("period") > 1), F.array(own, closes)).otherwise(F.array(own))
        ).alias("p"),
    )
    periods = parts.groupBy("icao24", F.col("p.period").alias("period")).agg(
        F.min("p.first").alias("first"), F.max("p.valid_to").alias("valid_to")
    )
    return periods.select(
        "icao24",
        F.col("period").cast("int").alias("period"),
        F.col("first.cs").alias("callsign"),
        F.col("first.snapshot_ts").alias("valid_from"),
        "valid_to",
    )


# ---------------------------------------------------------------- per-aircraft aggregates


def aircraft_first_last_seen(states: DataFrame) -> DataFrame:
    d = distinct_states(states)
    return d.groupBy("icao24").agg(
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
        F.countDistinct("snapshot_id").cast("long").alias("snapshots"),
        F.count("*").cast("long").alias("states"),
        F.countDistinct(normalise_callsign(F.col("callsign"))).cast("long").alias("callsigns"),
    )


def aircraft_max_speed(states: DataFrame) -> DataFrame:
    """Highest valid speed per aircraft and the first state (in time order) that reached it."""
    v = F.col("velocity")
    order = F.when(
        valid_velocity(v), F.struct(v, -F.col("snapshot_ts"), -F.col("snapshot_id"), -F.col("pos"))
    )
    top = F.max_by(F.struct(v.alias("v"), "snapshot_ts", "snapshot_id", "pos", "callsign"), order)
    out = states.where(valid_velocity(v)).groupBy("icao24").agg(top.alias("t"))
    return out.select(
        "icao24",
        F.col("t.v").alias("max_velocity"),
        F.col("t.snapshot_ts").alias("at_ts"),
        F.col("t.snapshot_id").alias("snapshot_id"),
        F.col("t.pos").alias("pos"),
        F.col("t.callsign").alias("callsign"),
    )


def daily_speed_leaderboard(states: DataFrame, k: int = 10, spread_buckets: int = 64) -> DataFrame:
    """The ``k`` aircraft with the highest valid speed of each UTC day."""
    per = (
        states.where(valid_velocity(F.col("velocity")))
        .groupBy(utc_day(F.col("snapshot_ts")).alias("day"), "icao24")
        .agg(F.max("velocity").alias("max_velocity"))
    )
    spread = F.pmod(F.xxhash64("icao24"), F.lit(spread_buckets))
    top = top_k_per_group(per, ["day"], [F.col("max_velocity").desc(), F.col("icao24").asc()], k, spread)
    return top.select("day", "rank", "icao24", "max_velocity")


# ---------------------------------------------------------------- daily / spatial aggregates


def box_daily_transits(states: DataFrame, box: Box = FRANCE) -> DataFrame:
    hits = states.where(in_box_col(box))
    return hits.groupBy(utc_day(F.col("snapshot_ts")).alias("day")).agg(
        F.countDistinct("icao24").cast("long").alias("aircraft"),
        F.countDistinct("snapshot_id").cast("long").alias("snapshots"),
    )


def country_daily_traffic(states: DataFrame) -> DataFrame:
    d = distinct_states(states)
    return d.groupBy(
        utc_day(F.col("snapshot_ts")).alias("day"), normalise_country(F.col("originCountry")).alias("country")
    ).agg(
        F.countDistinct("icao24").cast("long").alias("aircraft"),
        F.count("*").cast("long").alias("states"),
    )


def position_source_mix(states: DataFrame) -> DataFrame:
    per = distinct_states(states).groupBy("positionSource").agg(F.count("*").cast("long").alias("states"))
    # One row per source value: the total is taken over a handful of rows.
    total = F.sum("states").over(Window.partitionBy())
    return per.select("positionSource", "states", (F.col("states") / total).cast("double").alias("share"))


def receiver_coverage(states: DataFrame) -> DataFrame:
    d = distinct_states(states.where(F.col("serials").isNotNull()))
    ids = d.select("icao24", F.explode(F.array_distinct("serials")).alias("receiver_id")).where(
        F.col("receiver_id").isNotNull()
    )
    return ids.groupBy("receiver_id").agg(
        F.count("*").cast("long").alias("states"),
        F.countDistinct("icao24").cast("long").alias("aircraft"),
    )


def grid_density_hourly(states: DataFrame) -> DataFrame:
    d = distinct_states(states.where(positioned_col()))
    return d.groupBy(
        utc_hour_start(F.col("snapshot_ts")).alias("hour_start"),
        F.floor("latitude").cast("int").alias("cell_lat"),
        F.floor("longitude").cast("int").alias("cell_lon"),
    ).agg(
        F.count("*").cast("long").alias("states"),
        F.countDistinct("icao24").cast("long").alias("aircraft"),
    )


def altitude_band_counts(states: DataFrame, band_m: int = 1000) -> DataFrame:
    alt = F.col("baroAltitude")
    band = F.when(finite(alt), (F.floor(alt / band_m) * band_m).cast("long"))
    return distinct_states(states).groupBy(band.alias("band_m")).agg(
        F.count("*").cast("long").alias("states"),
        F.countDistinct("icao24").cast("long").alias("aircraft"),
    )


def speed_histogram(states: DataFrame, width: int = 25) -> DataFrame:
    v = F.col("velocity")
    d = distinct_states(states.where(valid_velocity(v)))
    return d.groupBy((F.floor(v / width) * width).cast("long").alias("bucket_start")).agg(
        F.count("*").cast("long").alias("states")
    )


# ---------------------------------------------------------------- row checks


# Emergency transponder codes and what they mean.
EMERGENCY_SQUAWKS = {
    "7500": "unlawful interference",
    "7600": "radio failure",
    "7700": "general emergency",
}


def emergency_squawk_alerts(states: DataFrame) -> DataFrame:
    sq = strip_ws(F.col("squawk"))
    meaning = F.create_map(*[F.lit(x) for kv in EMERGENCY_SQUAWKS.items() for x in kv])[sq]
    hits = states.where(sq.isin(list(EMERGENCY_SQUAWKS)))
    return distinct_states(hits).select(
        "snapshot_id", "pos", "snapshot_ts", "icao24", "callsign", sq.alias("squawk"), meaning.alias("meaning")
    )


def stale_position_report(states: DataFrame, max_age_s: float = 60.0) -> DataFrame:
    lc, lp = F.col("lastContact"), F.col("lastPositionUpdate")
    age = lc - lp
    hits = states.where(finite(lc) & finite(lp) & (age > max_age_s))
    return distinct_states(hits).select("snapshot_id", "pos", "icao24", age.alias("staleness_s"))


def _failed_checks() -> Column:
    """The codes of the checks a state fails, in a fixed order (nulls removed)."""
    lat, lon, v = F.col("latitude"), F.col("longitude"), F.col("velocity")
    baro, geo = F.col("baroAltitude"), F.col("geoAltitude")
    checks = [
        ("no_position", ~finite(lat) | ~finite(lon)),
        ("lat_range", finite(lat) & ((lat < -90) | (lat > 90))),
        ("lon_range", finite(lon) & ((lon < -180) | (lon > 180))),
        ("bad_velocity", v.isNotNull() & (F.isnan(v) | (v < 0))),
        ("bad_icao24", ~F.coalesce(F.col("icao24").rlike(r"^[0-9a-f]{6}\z"), F.lit(False))),
        ("alt_disagree", finite(baro) & finite(geo) & (F.abs(baro - geo) > 500)),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))


def validated_states(states: DataFrame) -> DataFrame:
    """Every distinct state with its stored values, ``reasons`` and ``is_valid``."""
    return (
        distinct_states(states)
        .withColumn("reasons", _failed_checks())
        .withColumn("is_valid", F.size("reasons") == 0)
    )


def state_range_validation(states: DataFrame) -> DataFrame:
    """Per state, the failed checks in a fixed order, and whether none failed."""
    return validated_states(states).select("snapshot_id", "pos", "is_valid", "reasons")


def write_invalid_states(states: DataFrame, path: str) -> None:
    """Append the states that fail a check, with their stored values and reasons, to the
    quarantine table at ``path``."""
    validated_states(states).where(~F.col("is_valid")).drop("is_valid").write.mode("append").parquet(path)


def compacted_states(states: DataFrame) -> DataFrame:
    """The history without replayed copies, with its UTC ``day`` for partitioning."""
    return distinct_states(states).withColumn("day", utc_day(F.col("snapshot_ts")))


def latest_states(states: DataFrame) -> DataFrame:
    """Per aircraft, the state with the greatest ``(snapshot_ts, snapshot_id, pos)``."""
    order = F.struct(*[F.col(c) for c in STATE_ORDER])
    cols = ["snapshot_ts", "snapshot_id", "pos", "callsign", "latitude", "longitude", "velocity", "baroAltitude"]
    best = states.groupBy("icao24").agg(F.max_by(F.struct(*cols), order).alias("s"))
    return best.select("icao24", *[F.col(f"s.{c}").alias(c) for c in cols])


def merge_latest(existing: DataFrame, load: DataFrame) -> DataFrame:
    """Upsert a load of states into a latest-state table: per aircraft the newer state wins.

    The comparison is on ``(snapshot_ts, snapshot_id, pos)`` only, so the result does not depend
    on ingestion time or on how rows are split into loads.
    """
    return latest_states(existing.unionByName(latest_states(load)))


def snapshot_messages_from_history(states: DataFrame) -> DataFrame:
    """One snapshot message per stored snapshot: ``snapshot_id``, ``key`` (always ``0``), ``value``.

    States are ordered by ``pos``; null fields are left out; NaN is written as ``"NaN"``.
    """
    from airspace.operators.decode import assemble_snapshots, encode_snapshot

    snaps = assemble_snapshots(states.repartition("snapshot_id"))
    return snaps.select(
        "snapshot_id",
        F.lit("0").alias("key"),
        encode_snapshot(F.col("snapshot_ts"), F.col("states")).alias("value"),
    )


def write_day_partitions(compacted: DataFrame, path: str) -> None:
    """Write the compacted history partitioned by ``day``, replacing only the days present.

    Rerunning over the same history rewrites each day's partition instead of adding to it.
    """
    (
        compacted.hint("rebalance", F.col("day"))  # splits a large day over several tasks
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


LATEST_TABLE_SCHEMA = (
    "icao24 STRING, snapshot_ts BIGINT, snapshot_id BIGINT, pos INT, callsign STRING, "
    "latitude DOUBLE, longitude DOUBLE, velocity DOUBLE, baroAltitude DOUBLE"
)


def upsert_latest_table(spark, load: DataFrame, path: str, version: int) -> None:
    """Upsert one load into the latest-state table at ``path`` as commit ``version``.

    Re-running a load with the same version number rewrites the same commit, so a retried load
    is harmless; a late row never replaces a newer state.
    """
    from airspace.sources.keyed import KeyedTable

    table = KeyedTable(path, LATEST_TABLE_SCHEMA, ["icao24"])
    table.commit(spark, merge_latest(table.previous(spark, version), load), version)
