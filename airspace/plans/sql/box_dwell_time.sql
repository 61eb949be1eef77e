WITH s AS (SELECT * FROM state_vectors QUALIFY row_number() OVER (PARTITION BY snapshot_id, pos) = 1),
p AS (SELECT icao24, snapshot_ts, snapshot_id, pos,
             (latitude BETWEEN 42.859 AND 51.019025 AND longitude > -4.6203 AND longitude <= 6.124652) AS in_box
      FROM s WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
l AS (SELECT *, lag(in_box) OVER w AS prev_in, lag(snapshot_ts) OVER w AS prev_ts
      FROM p WINDOW w AS (PARTITION BY icao24 ORDER BY snapshot_ts, snapshot_id, pos))
SELECT icao24, DATE '1970-01-01' + CAST(floor(prev_ts / 86400) AS INTEGER) AS day, CAST(sum(snapshot_ts - prev_ts) AS BIGINT) AS dwell_s
FROM l WHERE in_box AND prev_in AND snapshot_ts - prev_ts <= 600
GROUP BY 1, 2 HAVING sum(snapshot_ts - prev_ts) > 0
