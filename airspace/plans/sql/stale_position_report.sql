WITH s AS (SELECT * FROM state_vectors QUALIFY row_number() OVER (PARTITION BY snapshot_id, pos) = 1)
SELECT snapshot_id, pos, icao24, lastContact - lastPositionUpdate AS staleness_s FROM s
WHERE lastPositionUpdate IS NOT NULL AND lastContact IS NOT NULL AND NOT isnan(lastPositionUpdate) AND NOT isnan(lastContact)
  AND lastContact - lastPositionUpdate > 60
