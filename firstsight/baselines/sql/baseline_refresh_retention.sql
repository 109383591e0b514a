-- uses: feeds
WITH builds AS (
    SELECT built_at, built_at - INTERVAL 1 MONTH AS window_start
    FROM generate_series(TIMESTAMP '2025-03-26 02:00:00', TIMESTAMP '2025-03-29 02:00:00', INTERVAL 1 DAY) b (built_at)
),
added AS (SELECT DISTINCT built_at, key FROM builds JOIN vpn_attempts ON ts BETWEEN window_start AND built_at::DATE),
previous AS (SELECT built_at + INTERVAL 1 DAY AS built_at, key FROM added)
SELECT
    built_at, window_start,
    (SELECT count(*) FROM added AS c WHERE c.built_at = b.built_at) AS rows_added,
    (SELECT count(*) FROM previous AS c WHERE c.built_at = b.built_at) AS rows_removed,
    (SELECT count(*) FROM added AS c WHERE c.built_at = b.built_at) AS rows_stored,
    (SELECT count(*) FROM (FROM added EXCEPT FROM previous) AS c WHERE c.built_at = b.built_at) AS pairs_gained,
    (SELECT count(*) FROM (FROM previous EXCEPT FROM added) AS c WHERE c.built_at = b.built_at) AS pairs_lost
FROM builds AS b
