WITH t AS (SELECT DISTINCT snapshot_ts FROM state_vectors WHERE snapshot_ts IS NOT NULL),
l AS (SELECT lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS gap_start, snapshot_ts AS gap_end FROM t)
SELECT gap_start, gap_end, gap_end - gap_start AS gap_s FROM l WHERE gap_end - gap_start > 10
