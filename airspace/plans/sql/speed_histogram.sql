WITH s AS (SELECT * FROM state_vectors QUALIFY row_number() OVER (PARTITION BY snapshot_id, pos) = 1)
SELECT CAST(floor(velocity / 25) * 25 AS BIGINT) AS bucket_start, CAST(count(*) AS BIGINT) AS states
FROM s WHERE velocity IS NOT NULL AND NOT isnan(velocity) AND velocity > 0 GROUP BY 1
