WITH s AS (SELECT * FROM state_vectors QUALIFY row_number() OVER (PARTITION BY snapshot_id, pos) = 1)
SELECT snapshot_id, pos, snapshot_ts, icao24, callsign, latitude, longitude, velocity FROM s
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM state_vectors WHERE snapshot_ts <= 1767873600)
  AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND latitude BETWEEN 48.051967 AND 49.514905 AND longitude BETWEEN 1.204102 AND 4.302246
