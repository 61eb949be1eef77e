WITH s AS (SELECT * FROM state_vectors QUALIFY row_number() OVER (PARTITION BY snapshot_id, pos) = 1),
c AS (SELECT icao24, snapshot_ts, snapshot_id, pos, nullif(upper(regexp_replace(callsign, '^\s+|\s+$', '', 'g')), '') AS cs FROM s),
f AS (SELECT *, CASE WHEN lag(cs) OVER w IS NULL OR lag(cs) OVER w <> cs THEN 1 ELSE 0 END AS new_p
      FROM c WHERE cs IS NOT NULL WINDOW w AS (PARTITION BY icao24 ORDER BY snapshot_ts, snapshot_id, pos)),
n AS (SELECT *, sum(new_p) OVER (PARTITION BY icao24 ORDER BY snapshot_ts, snapshot_id, pos ROWS UNBOUNDED PRECEDING) AS period FROM f),
p AS (SELECT icao24, period, arg_min(cs, (snapshot_ts, snapshot_id, pos)) AS callsign, min(snapshot_ts) AS valid_from FROM n GROUP BY 1, 2)
SELECT icao24, CAST(period AS INTEGER) AS period, callsign, valid_from,
       lead(valid_from) OVER (PARTITION BY icao24 ORDER BY period) AS valid_to
FROM p
