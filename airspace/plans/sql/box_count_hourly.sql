WITH s AS (SELECT * FROM state_vectors QUALIFY row_number() OVER (PARTITION BY snapshot_id, pos) = 1),
c AS (
  SELECT snapshot_id, max(snapshot_ts) AS snapshot_ts,
         sum(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
                   AND latitude BETWEEN 42.859 AND 51.019025 AND longitude > -4.6203 AND longitude <= 6.124652
                  THEN 1 ELSE 0 END) AS flight_count
  FROM s GROUP BY snapshot_id)
SELECT make_timestamp(CAST(floor(snapshot_ts / 3600) * 3600 AS BIGINT) * 1000000) AS hour_start,
       CAST(count(*) AS BIGINT) AS snapshots, avg(flight_count) AS avg_flight_count,
       CAST(max(flight_count) AS BIGINT) AS max_flight_count
FROM c GROUP BY 1
