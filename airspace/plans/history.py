"""Jobs over the flat state-vector history table ``state_vectors``.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspace.operators import history as h
from airspace.operators import conflicts, flights, models, occupancy, proximity, sketches
from airspace.sources.keyed import KeyedTable
from airspace.sources.tables import read_table, run_dir
from airspace.sources.topics import SNAPSHOT_TOPICS, read_topic_files, write_topic_files


def _states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "state_vectors")


def state_table_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored snapshot: FRANCE box count and fastest aircraft of the whole snapshot."""
    return h.state_table_summary(_states(spark, tables_dir))


def box_count_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly occupancy of the FRANCE box."""
    return h.box_count_hourly(_states(spark, tables_dir))


def box_count_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FRANCE box count per snapshot and its moving average over the last ten snapshots."""
    return h.box_count_moving_average(_states(spark, tables_dir))


def daily_speed_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten fastest aircraft of each UTC day."""
    return h.daily_speed_leaderboard(_states(spark, tables_dir))


def aircraft_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track segments per aircraft, split at gaps of more than thirty minutes."""
    return h.aircraft_track(_states(spark, tables_dir))


def aircraft_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sighting, snapshot count and callsign count per aircraft."""
    return h.aircraft_first_last_seen(_states(spark, tables_dir))


def aircraft_max_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest valid ground speed per aircraft and when it was reached."""
    return h.aircraft_max_speed(_states(spark, tables_dir))


def aircraft_box_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries into and exits from the FRANCE box."""
    return h.aircraft_box_entries(_states(spark, tables_dir))


def box_dwell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds per aircraft and day spent inside the FRANCE box."""
    return h.box_dwell_time(_states(spark, tables_dir))


def box_daily_transits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct aircraft and snapshots inside the FRANCE box per UTC day."""
    return h.box_daily_transits(_states(spark, tables_dir))


def callsign_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of each aircraft's callsign."""
    return h.callsign_history(_states(spark, tables_dir))


def snapshot_scan_time_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States inside the PARIS box at the latest instant at or before 1767873600."""
    return h.snapshot_scan_time_box(_states(spark, tables_dir))


def state_range_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write invalid states to a quarantine table; per state, the range and format checks it fails."""
    states, path = _states(spark, tables_dir), f"{run_dir(spark, 'state_range_validation')}/quarantine"
    h.write_invalid_states(states, path)
    invalid = spark.read.parquet(path).select("snapshot_id", "pos", F.lit(False).alias("is_valid"), "reasons")
    return h.state_range_validation(states).where("is_valid").union(invalid)


def snapshot_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps of more than ten seconds between consecutive snapshot times."""
    return h.snapshot_gap_report(_states(spark, tables_dir))


def country_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft and states per UTC day and country of registration."""
    return h.country_daily_traffic(_states(spark, tables_dir))


def position_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of states by position source."""
    return h.position_source_mix(_states(spark, tables_dir))


def receiver_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States and distinct aircraft per receiver id."""
    return h.receiver_coverage(_states(spark, tables_dir))


def grid_density_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States and distinct aircraft per one-degree cell and UTC hour."""
    return h.grid_density_hourly(_states(spark, tables_dir))


def altitude_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States and aircraft per 1,000-metre barometric altitude band."""
    return h.altitude_band_counts(_states(spark, tables_dir))


def speed_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ground speeds in 25 m/s buckets."""
    return h.speed_histogram(_states(spark, tables_dir))


def emergency_squawk_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States squawking 7500, 7600 or 7700."""
    return h.emergency_squawk_alerts(_states(spark, tables_dir))


def stale_position_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States whose position is more than a minute older than their last contact."""
    return h.stale_position_report(_states(spark, tables_dir))


def state_archive_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history without replayed copies as a table partitioned by UTC day."""
    compacted, path = h.compacted_states(_states(spark, tables_dir)), f"{run_dir(spark, 'state_archive_compaction')}/states"
    h.write_day_partitions(compacted, path)
    return spark.read.schema(compacted.schema).parquet(path)


def aircraft_latest_state_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the whole history into a new table of each aircraft's latest state."""
    path = f"{run_dir(spark, 'aircraft_latest_state_merge')}/latest"
    h.upsert_latest_table(spark, _states(spark, tables_dir), path, version=1)
    return KeyedTable(path, h.LATEST_TABLE_SCHEMA, ["icao24"]).current(spark)


def snapshot_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one message per stored snapshot with key 0; the snapshot's number serves as offset."""
    messages, path = h.snapshot_messages_from_history(_states(spark, tables_dir)), f"{run_dir(spark, 'snapshot_ingest')}/topic"
    write_topic_files(messages.withColumnRenamed("snapshot_id", "offset"), path, SNAPSHOT_TOPICS[0])
    return read_topic_files(spark, path).select(
        F.col("offset").alias("snapshot_id"), F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def close_approach_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of aircraft in one snapshot within five nautical miles and 300 metres."""
    return proximity.close_approach_pairs(_states(spark, tables_dir))


def conflict_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of aircraft in one snapshot that come too close within ten minutes if both keep their course."""
    return conflicts.conflict_forecast(_states(spark, tables_dir))


def proximity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of aircraft linked by close approaches, per snapshot."""
    return proximity.connected_components(close_approach_pairs(spark, tables_dir))


def approx_distinct_aircraft_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct aircraft per UTC day."""
    return sketches.approx_distinct_aircraft_daily(_states(spark, tables_dir))


def approx_velocity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median, 90th and 99th percentile of valid ground speed."""
    return sketches.approx_velocity_quantiles(_states(spark, tables_dir))


def approx_frequent_callsigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Callsigns with a noticeable share of all states."""
    return sketches.approx_frequent_callsigns(_states(spark, tables_dir))


def traffic_hotspot_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic hot spots: k-means clusters of positioned states."""
    return models.traffic_hotspots(_states(spark, tables_dir))


def box_count_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of FRANCE box occupancy for the next 24 hours."""
    return models.box_count_forecast(_states(spark, tables_dir))


def velocity_outlier_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid speeds scored against each aircraft's profile, anomalous ones flagged."""
    return models.velocity_outliers(_states(spark, tables_dir))


def flight_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flight with its callsign, times, distance and the geofences it passed."""
    return flights.flight_log(_states(spark, tables_dir), read_table(spark, tables_dir, "geofences"))


def shared_transponder_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that several aircraft share, found by jumps that no aircraft could fly."""
    return flights.shared_transponders(_states(spark, tables_dir))


def occupancy_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision of the hourly FRANCE box occupancy as the daily loads come in."""
    store = run_dir(spark, "occupancy_revisions")
    occupancy.add_daily_loads(_states(spark, tables_dir), store)
    return occupancy.read_revisions(spark, store)


def route_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, aircraft and median duration and distance of each route between one-degree cells."""
    return flights.route_traffic(_states(spark, tables_dir))


def minute_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position of each aircraft at every full minute, filled in between its observations."""
    return flights.minute_positions(_states(spark, tables_dir))


def hotspot_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every positioned state with its traffic hot spot, learned without the last day."""
    return models.assign_hotspots(_states(spark, tables_dir))


def box_count_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The FRANCE box occupancy forecast, scored on a final day that it has not seen."""
    return models.backtest_forecast(_states(spark, tables_dir))
