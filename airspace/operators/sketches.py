"""Approximate per-day statistics over the state history, with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspace.functions.checks import utc_day, valid_velocity
from airspace.functions.text import normalise_callsign
from airspace.operators.history import distinct_states

# Relative standard deviation of the distinct-count sketch (HyperLogLog++); 1% keeps every
# daily estimate well within 5% of the exact count.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: the rank error is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Callsigns whose share of all states reaches this value are reported as frequent.
FREQUENT_SHARE = 0.001


def approx_distinct_aircraft_daily(states: DataFrame) -> DataFrame:
    """Distinct transponder addresses per UTC day, from a mergeable HyperLogLog++ sketch.

    Repeated rows do not change a distinct count, so no de-duplication pass is needed.
    """
    return states.groupBy(utc_day(F.col("snapshot_ts")).alias("day")).agg(
        F.approx_count_distinct("icao24", DISTINCT_RSD).cast("long").alias("aircraft_estimate")
    )


def approx_velocity_quantiles(states: DataFrame) -> DataFrame:
    """Daily median, 90th and 99th percentile of valid ground speed from a quantile sketch."""
    v = F.col("velocity")
    d = distinct_states(states.where(valid_velocity(v)))
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = d.groupBy(utc_day(F.col("snapshot_ts")).alias("day")).agg(q.alias("q"))
    return per.select("day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_frequent_callsigns(states: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Callsigns holding at least ``share`` of all states with a callsign.

    Counting per callsign with map-side combining keeps one partial counter per callsign and
    task, so the counts are exact; the threshold is compared with the total, a one-row
    aggregate evaluated as a scalar subquery.
    """
    cs = distinct_states(states).select(normalise_callsign(F.col("callsign")).alias("callsign")).where(
        F.col("callsign").isNotNull()
    )
    counts = cs.groupBy("callsign").agg(F.count("*").cast("long").alias("count_estimate"))
    total = counts.agg(F.sum("count_estimate")).scalar()
    return counts.where(F.col("count_estimate") >= total * F.lit(share))
