-- uses: feeds
WITH RECURSIVE runs (run_time, read_from, mark) AS (
    SELECT TIMESTAMP '2025-03-31 09:00:00', NULL::TIMESTAMP, TIMESTAMP '2025-03-31 09:00:00'
    UNION ALL
    SELECT
        next_run, mark,
        (
            SELECT coalesce(max(ts), mark) FROM desk_events
            WHERE ts BETWEEN mark AND next_run AND end_time > next_run - INTERVAL 1 DAY
        )
    FROM (SELECT *, run_time + INTERVAL 1 HOUR AS next_run FROM runs)
    WHERE next_run <= '2025-03-31 12:00:00'
),
baselines AS (
    SELECT DISTINCT run_time, key
    FROM runs JOIN desk_events ON ts BETWEEN run_time - INTERVAL 1 MONTH AND '2025-03-31 00:00:00'
)
SELECT
    target_user_name, device_host, run_time, ts,
    sha256(to_json({'0': 'new_host', '1': 'windows_logons', '2': key, '3': '2025-03-31'})::VARCHAR) AS anomaly_id
FROM runs JOIN desk_events ON ts BETWEEN read_from AND run_time AND end_time > run_time - INTERVAL 1 DAY
ANTI JOIN baselines USING (run_time, key)
WHERE run_time IN (SELECT run_time FROM baselines)
QUALIFY row_number() OVER (PARTITION BY key ORDER BY run_time, ts) = 1
