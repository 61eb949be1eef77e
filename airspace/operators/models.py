"""Models learnt from the state history: traffic hot spots, occupancy forecast, speed outliers."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airspace.functions.checks import valid_velocity
from airspace.functions.geo import EARTH_RADIUS_M, FRANCE, Box, haversine_m, unit_xyz
from airspace.operators.history import box_count_hourly, day_bucket, distinct_states, positioned_col
from airspace.sources.tables import materialize

# Number of traffic hot spots, and the seed that makes the clustering repeatable.
HOTSPOTS = 12
HOLDOUT_HOTSPOTS = 8
SEED = 7
# Hours of occupancy to forecast after the last observed hour.
FORECAST_HOURS = 24
# A speed is anomalous when its modified z-score, 0.6745 x |v - median| / MAD, exceeds 3.5
# (the usual robust rule). With fewer valid speeds than this an aircraft has no usual speed of its own.
OUTLIER_SCORE = 3.5
MIN_PROFILE_STATES = 5
# Parts into which the states of one address are dealt.
SALTS = 32


def _utc_hour(ts: str) -> F.Column:
    """Hour of day in UTC, whatever the session time zone."""
    return (F.floor(F.unix_seconds(ts) / 3600) % 24).cast("int")


def _unit_vectors(states: DataFrame) -> DataFrame:
    """Add the position as a unit vector ``x, y, z``, so distances are right at the poles and the 180th meridian."""
    xyz = unit_xyz(F.col("latitude"), F.col("longitude"))
    return states.withColumns({name: c / EARTH_RADIUS_M for name, c in zip("xyz", xyz)})


def learn_hotspots(states: DataFrame, k: int) -> list[tuple[float, float]]:
    """Latitude and longitude of at most ``k`` hot spots, by k-means on the unit sphere; none without states.

    The states are dealt and ordered in a fixed way first, so equal states give equal hot spots.
    """
    partitions = int(states.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = _unit_vectors(states).repartition(partitions, "snapshot_id", "pos").sortWithinPartitions("snapshot_id", "pos")
    features = materialize(ordered.select(array_to_vector(F.array("x", "y", "z")).alias("features")))
    if features.isEmpty():
        return []
    centres = KMeans(k=k, seed=SEED).fit(features).clusterCenters()
    return [(math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))) for x, y, z in (c.tolist() for c in centres)]


def assign_hotspots(states: DataFrame, k: int = HOLDOUT_HOTSPOTS) -> DataFrame:
    """The nearest hot spot of every state with a position on Earth.

    The states of the last UTC day are held out: hot spots are learned from the earlier ones, unless there is
    a single day. Returns ``snapshot_id, pos, is_held_out, hotspot, hotspot_lat, hotspot_lon, distance_m``.
    """
    on_earth = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    located = distinct_states(states.where(on_earth)).select("snapshot_id", "pos", "latitude", "longitude", day_bucket().alias("day"))
    located = materialize(located)
    first, last = located.agg(F.min("day"), F.max("day")).first()
    located = located.withColumn("is_held_out", F.lit(first != last) & (F.col("day") == last))
    centres = learn_hotspots(located.where(~F.col("is_held_out")), k)
    spots = F.array(*(F.struct(F.lit(i).alias("hotspot"), F.lit(lat).alias("lat"), F.lit(lon).alias("lon")) for i, (lat, lon) in enumerate(centres)))
    if not centres:
        spots = F.lit(None).cast("array<struct<hotspot:int,lat:double,lon:double>>")
    to_spot = lambda c: haversine_m(F.col("latitude"), F.col("longitude"), c["lat"], c["lon"])
    nearest = F.array_min(F.transform(spots, lambda c: F.struct(to_spot(c).alias("distance_m"), c.alias("spot"))))
    return located.withColumn("nearest", nearest).select(
        "snapshot_id",
        "pos",
        "is_held_out",
        F.col("nearest.spot.hotspot").alias("hotspot"),
        F.col("nearest.spot.lat").alias("hotspot_lat"),
        F.col("nearest.spot.lon").alias("hotspot_lon"),
        "nearest.distance_m",
    )


def traffic_hotspots(states: DataFrame, k: int = HOTSPOTS) -> DataFrame:
    """Cluster positioned states by location with k-means on the unit sphere.

    Positions are clustered as Earth-centred unit vectors, so distances are right across the
    180th meridian and near the poles; the centre is the normalised mean vector. Returns one
    row per hot spot: ``hotspot``, ``center_lat``, ``center_lon``, ``states``, ``aircraft``; none without states.
    """
    points = _unit_vectors(distinct_states(states.where(positioned_col()))).select(
        "icao24", "x", "y", "z", array_to_vector(F.array("x", "y", "z")).alias("features")
    )
    if points.isEmpty():
        assigned = points.withColumn("hotspot", F.lit(0))
    else:
        assigned = KMeans(k=k, seed=SEED, predictionCol="hotspot").fit(points).transform(points)
    per = assigned.groupBy("hotspot").agg(
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.avg("z").alias("mz"),
        F.count("*").cast("long").alias("states"),
        F.countDistinct("icao24").cast("long").alias("aircraft"),
    )
    return per.select(
        F.col("hotspot").cast("int").alias("hotspot"),
        F.degrees(F.atan2("mz", F.sqrt(F.col("mx") ** 2 + F.col("my") ** 2))).alias("center_lat"),
        F.degrees(F.atan2("my", F.col("mx"))).alias("center_lon"),
        "states",
        "aircraft",
    )


def forecast_occupancy(history: DataFrame, hours: DataFrame) -> DataFrame:
    """Add ``forecast`` to ``hours``, learned from ``history`` (``hour_start, avg_flight_count``).

    A linear model of the hourly mean on a time trend and an hour-of-day profile. A forecast is never below 0 or
    above twice the highest value of the history, however steep the trend. No rows without a history.
    """
    highest = history.agg(F.max("avg_flight_count")).first()[0]
    if highest is None:
        return hours.limit(0).withColumn("forecast", F.lit(0.0))
    of_day = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: (h == _utc_hour("hour_start")).cast("double"))
    features = array_to_vector(F.concat(F.array(F.unix_seconds("hour_start") / 3600), of_day)).alias("features")
    model = LinearRegression(labelCol="avg_flight_count", regParam=0.1).fit(history.select("avg_flight_count", features))
    bounded = F.greatest(F.lit(0.0), F.least(F.lit(2.0 * highest), F.col("prediction")))
    return model.transform(hours.select("*", features)).withColumn("forecast", bounded).drop("features", "prediction")


def box_count_forecast(states: DataFrame, hours: int = FORECAST_HOURS, box: Box = FRANCE) -> DataFrame:
    """Forecast mean in-box aircraft per snapshot for the ``hours`` hours after the last observed one.

    Returns ``hour_start``, ``forecast_avg_flight_count`` and ``hour_of_day``; no rows without observed hours.
    """
    history = materialize(box_count_hourly(states, box).select("hour_start", "avg_flight_count"))
    next_hours = F.transform(F.sequence(F.lit(1), F.lit(hours)), lambda h: F.timestamp_seconds(F.col("last") + h * 3600))
    future = history.agg(F.max(F.unix_seconds("hour_start")).alias("last")).select(F.explode(next_hours).alias("hour_start"))
    return forecast_occupancy(history, future).select(
        "hour_start", F.col("forecast").alias("forecast_avg_flight_count"), _utc_hour("hour_start").alias("hour_of_day")
    )


def backtest_forecast(states: DataFrame, hours: int = FORECAST_HOURS, box: Box = FRANCE) -> DataFrame:
    """The forecast of the last ``hours`` hours from all earlier ones, next to what was observed.

    ``mae`` is the mean absolute error of all forecasts, ``baseline_mae`` that of always forecasting the mean of the
    history. No rows if all observed hours are held out.
    """
    series = materialize(box_count_hourly(states, box).select("hour_start", "avg_flight_count"))
    last = series.agg(F.max(F.unix_seconds("hour_start"))).first()[0]
    held_out = F.unix_seconds("hour_start") > F.lit(last) - hours * 3600
    history = series.where(~held_out)
    usual = history.agg(F.avg("avg_flight_count")).first()[0]
    tested = forecast_occupancy(history, series.where(held_out)).withColumnRenamed("avg_flight_count", "actual")
    every = Window.partitionBy()  # a row for each held-out hour
    return tested.select(
        "hour_start",
        "actual",
        "forecast",
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).over(every).alias("mae"),
        F.avg(F.abs(F.lit(usual) - F.col("actual"))).over(every).alias("baseline_mae"),
    )


def velocity_outliers(states: DataFrame) -> DataFrame:
    """Every valid speed scored against its aircraft's usual speed, anomalous ones flagged.

    Each aircraft's profile is the median and median absolute deviation of its valid speeds
    (quantile sketches, merged map-side). Aircraft with few speeds, and states without an address, are
    held against the profile of the whole fleet. States meet their profile by address and salt, so
    a very common address is spread over many tasks. Returns ``snapshot_id, pos, icao24, velocity,
    median_velocity, mad, score, is_outlier`` for every valid speed.
    """
    v = F.col("velocity")
    # Read several times (medians, deviations, scoring): written once instead of recomputed.
    d = materialize(
        distinct_states(states.where(valid_velocity(v))).select("snapshot_id", "pos", "icao24", "velocity")
        .withColumn("salt", F.pmod(F.xxhash64("snapshot_id", "pos"), F.lit(SALTS)))
    )

    def with_profile(profile: DataFrame) -> DataFrame:
        salted = profile.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)).cast("array<bigint>")))
        return d.join(salted, ["icao24", "salt"], "left")

    def middle(c: F.Column | str) -> F.Column:
        return F.percentile_approx(c, 0.5, 10_000)

    fleet_median = d.agg(middle("velocity")).first()[0]
    fleet_mad = d.agg(middle(F.abs(v - F.lit(fleet_median)))).first()[0]
    med = d.groupBy("icao24").agg(middle("velocity").alias("median_velocity"), F.count("*").alias("n"))
    med = med.where(F.col("icao24").isNotNull() & (F.col("n") >= MIN_PROFILE_STATES)).drop("n")
    mad = with_profile(med).groupBy("icao24").agg(middle(F.abs(v - F.col("median_velocity"))).alias("mad"))
    profiled = with_profile(med.join(mad, on="icao24")).withColumns({
        "median_velocity": F.coalesce("median_velocity", F.lit(fleet_median).cast("double")),
        "mad": F.coalesce("mad", F.lit(fleet_mad).cast("double")),
    })
    scored = profiled.withColumn(
        "score",
        F.lit(0.6745) * F.abs(v - F.col("median_velocity")) / F.greatest(F.col("mad"), F.lit(0.5)),
    )
    return scored.select(
        "snapshot_id",
        "pos",
        "icao24",
        "velocity",
        "median_velocity",
        "mad",
        "score",
        (F.col("score") > OUTLIER_SCORE).alias("is_outlier"),
    )


def judge_outliers(states: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """The outlier model's verdict on labelled speeds, and its precision and recall.

    ``label`` is a boolean column that says which speeds are anomalous; the model does not see it. Returns all
    valid speeds as ``snapshot_id, pos, icao24, velocity``, the label and ``is_flagged``, and one row with
    ``precision`` and ``recall``, null where nothing is flagged or anomalous.
    """
    labels = distinct_states(states.where(valid_velocity(F.col("velocity")))).select("snapshot_id", "pos", label)
    judged = velocity_outliers(states).select("snapshot_id", "pos", "icao24", "velocity", F.coalesce("is_outlier", F.lit(False)).alias("is_flagged"))
    judged = materialize(judged.join(labels, ["snapshot_id", "pos"]))
    right = F.count_if(F.col("is_flagged") & F.col(label))
    share = lambda of: F.when(F.count_if(F.col(of)) > 0, right / F.count_if(F.col(of)))
    return judged, judged.agg(share("is_flagged").alias("precision"), share(label).alias("recall"))
