WITH s AS (SELECT * FROM state_vectors QUALIFY row_number() OVER (PARTITION BY snapshot_id, pos) = 1)
SELECT make_timestamp(CAST(floor(snapshot_ts / 3600) * 3600 AS BIGINT) * 1000000) AS hour_start,
       CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       CAST(count(*) AS BIGINT) AS states, CAST(count(DISTINCT icao24) AS BIGINT) AS aircraft
FROM s WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY 1, 2, 3
