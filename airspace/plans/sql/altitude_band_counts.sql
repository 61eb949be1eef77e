WITH s AS (SELECT * FROM state_vectors QUALIFY row_number() OVER (PARTITION BY snapshot_id, pos) = 1)
SELECT CASE WHEN baroAltitude IS NOT NULL AND NOT isnan(baroAltitude) THEN CAST(floor(baroAltitude / 1000) * 1000 AS BIGINT) END AS band_m,
       CAST(count(*) AS BIGINT) AS states, CAST(count(DISTINCT icao24) AS BIGINT) AS aircraft
FROM s GROUP BY 1
