WITH s AS (SELECT * FROM state_vectors QUALIFY row_number() OVER (PARTITION BY snapshot_id, pos) = 1),
q AS (SELECT *, regexp_replace(squawk, '^\s+|\s+$', '', 'g') AS sq FROM s)
SELECT snapshot_id, pos, snapshot_ts, icao24, callsign, sq AS squawk,
       CASE sq WHEN '7500' THEN 'unlawful interference' WHEN '7600' THEN 'radio failure' ELSE 'general emergency' END AS meaning
FROM q WHERE sq IN ('7500', '7600', '7700')
