WITH s AS (SELECT * FROM state_vectors QUALIFY row_number() OVER (PARTITION BY snapshot_id, pos) = 1),
c AS (
  SELECT snapshot_id, max(snapshot_ts) AS snapshot_ts,
         CAST(sum(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
                   AND latitude BETWEEN 42.859 AND 51.019025 AND longitude > -4.6203 AND longitude <= 6.124652
                  THEN 1 ELSE 0 END) AS BIGINT) AS flight_count
  FROM s GROUP BY snapshot_id)
SELECT snapshot_id, snapshot_ts, flight_count,
       avg(flight_count) OVER (ORDER BY snapshot_ts, snapshot_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS moving_avg
FROM c
