WITH s AS (SELECT * FROM state_vectors QUALIFY row_number() OVER (PARTITION BY snapshot_id, pos) = 1)
SELECT positionSource, CAST(count(*) AS BIGINT) AS states, count(*) / sum(count(*)) OVER () AS share
FROM s GROUP BY positionSource
