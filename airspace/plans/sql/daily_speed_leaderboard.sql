WITH m AS (
  SELECT DATE '1970-01-01' + CAST(floor(snapshot_ts / 86400) AS INTEGER) AS day, icao24, max(velocity) AS max_velocity
  FROM state_vectors WHERE velocity IS NOT NULL AND NOT isnan(velocity) AND velocity > 0
  GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, icao24, max_velocity FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY max_velocity DESC, icao24) AS rank FROM m)
WHERE rank <= 10
