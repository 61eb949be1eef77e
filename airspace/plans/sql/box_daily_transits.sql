SELECT DATE '1970-01-01' + CAST(floor(snapshot_ts / 86400) AS INTEGER) AS day,
       CAST(count(DISTINCT icao24) AS BIGINT) AS aircraft, CAST(count(DISTINCT snapshot_id) AS BIGINT) AS snapshots
FROM state_vectors
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND latitude BETWEEN 42.859 AND 51.019025 AND longitude > -4.6203 AND longitude <= 6.124652
GROUP BY 1
