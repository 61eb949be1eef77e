WITH s AS (SELECT * FROM state_vectors QUALIFY row_number() OVER (PARTITION BY snapshot_id, pos) = 1),
p AS (SELECT icao24, snapshot_ts, snapshot_id, pos, latitude, longitude FROM s
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
g AS (SELECT *, CASE WHEN lag(snapshot_ts) OVER w IS NULL OR snapshot_ts - lag(snapshot_ts) OVER w > 1800 THEN 1 ELSE 0 END AS new_seg
      FROM p WINDOW w AS (PARTITION BY icao24 ORDER BY snapshot_ts, snapshot_id, pos)),
n AS (SELECT *, sum(new_seg) OVER (PARTITION BY icao24 ORDER BY snapshot_ts, snapshot_id, pos ROWS UNBOUNDED PRECEDING) AS segment FROM g)
SELECT icao24, CAST(segment AS INTEGER) AS segment, min(snapshot_ts) AS start_ts, max(snapshot_ts) AS end_ts,
       CAST(count(*) AS BIGINT) AS states,
       arg_min(latitude, (snapshot_ts, snapshot_id, pos)) AS first_lat, arg_min(longitude, (snapshot_ts, snapshot_id, pos)) AS first_lon,
       arg_max(latitude, (snapshot_ts, snapshot_id, pos)) AS last_lat, arg_max(longitude, (snapshot_ts, snapshot_id, pos)) AS last_lon
FROM n GROUP BY icao24, segment
