-- uses: feeds
WITH RECURSIVE runs (run_time, read_from, mark_after) AS (
    SELECT TIMESTAMP '2025-03-31 11:30:00', NULL::TIMESTAMP, NULL::TIMESTAMP
    UNION ALL
    SELECT
        next_run, next_from,
        coalesce(
            (SELECT max(ts) FROM mail WHERE ts BETWEEN next_from AND next_run AND end_time > next_run - INTERVAL 1 DAY),
            mark_after
        )
    FROM (SELECT *, run_time + INTERVAL 5 MINUTE AS next_run, coalesce(mark_after, run_time) AS next_from FROM runs)
    WHERE next_run <= '2025-03-31 12:00:00'
),
baselines AS (
    SELECT DISTINCT run_time, key
    FROM runs JOIN mail ON ts BETWEEN run_time - INTERVAL 1 MONTH AND '2025-03-31 00:00:00'
)
SELECT run_time, sender_address, recipient_address, min(ts) AS ts, mark_after
FROM runs JOIN mail ON ts BETWEEN read_from AND run_time AND end_time > run_time - INTERVAL 1 DAY
ANTI JOIN baselines USING (run_time, key)
WHERE run_time IN (SELECT run_time FROM baselines)
GROUP BY ALL
