WITH s AS (SELECT * FROM state_vectors QUALIFY row_number() OVER (PARTITION BY snapshot_id, pos) = 1)
SELECT icao24, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       CAST(count(DISTINCT snapshot_id) AS BIGINT) AS snapshots, CAST(count(*) AS BIGINT) AS states,
       CAST(count(DISTINCT nullif(upper(regexp_replace(callsign, '^\s+|\s+$', '', 'g')), '')) AS BIGINT) AS callsigns
FROM s GROUP BY icao24
