-- uses: feeds
WITH runs AS (
    SELECT run_time, lag(run_time, 1, TIMESTAMP '2025-03-31 00:00:00') OVER (ORDER BY run_time) AS previous_run
    FROM generate_series(TIMESTAMP '2025-03-31 09:00:00', TIMESTAMP '2025-03-31 12:00:00', INTERVAL 1 HOUR) r (run_time)
)
SELECT
    target_user_name, device_host,
    min(run_time) AS opened_run, max(run_time) AS latest_run, count(DISTINCT run_time) AS runs,
    min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT record_id) AS records
FROM shell_attempts
ANTI JOIN (FROM shell_attempts WHERE in_baseline) USING (key)
JOIN runs ON ts > previous_run AND ts <= run_time AND end_time > run_time - INTERVAL 1 DAY
GROUP BY ALL
