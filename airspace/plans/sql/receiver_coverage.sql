WITH s AS (SELECT * FROM state_vectors QUALIFY row_number() OVER (PARTITION BY snapshot_id, pos) = 1),
r AS (SELECT DISTINCT snapshot_id, pos, icao24, unnest(serials) AS receiver_id FROM s WHERE serials IS NOT NULL)
SELECT receiver_id, CAST(count(*) AS BIGINT) AS states, CAST(count(DISTINCT icao24) AS BIGINT) AS aircraft
FROM r WHERE receiver_id IS NOT NULL GROUP BY receiver_id
