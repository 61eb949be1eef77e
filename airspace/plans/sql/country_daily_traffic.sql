WITH s AS (SELECT * FROM state_vectors QUALIFY row_number() OVER (PARTITION BY snapshot_id, pos) = 1)
SELECT DATE '1970-01-01' + CAST(floor(snapshot_ts / 86400) AS INTEGER) AS day,
       lower(regexp_replace(originCountry, '^\s+|\s+$', '', 'g')) AS country,
       CAST(count(DISTINCT icao24) AS BIGINT) AS aircraft, CAST(count(*) AS BIGINT) AS states
FROM s GROUP BY 1, 2
