WITH s AS (SELECT * FROM state_vectors QUALIFY row_number() OVER (PARTITION BY snapshot_id, pos) = 1),
p AS (SELECT icao24, snapshot_ts, snapshot_id, pos,
             (latitude BETWEEN 42.859 AND 51.019025 AND longitude > -4.6203 AND longitude <= 6.124652) AS in_box
      FROM s WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
l AS (SELECT *, lag(in_box) OVER (PARTITION BY icao24 ORDER BY snapshot_ts, snapshot_id, pos) AS prev_in FROM p)
SELECT icao24, snapshot_id, pos, snapshot_ts, CASE WHEN in_box THEN 'enter' ELSE 'exit' END AS event
FROM l WHERE prev_in IS NOT NULL AND prev_in <> in_box
