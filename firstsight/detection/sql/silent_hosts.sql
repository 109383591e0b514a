-- uses: events
SELECT
    source_table, device_host,
    count(DISTINCT event_day) FILTER (in_baseline) AS baseline_days,
    max(ts) FILTER (in_baseline) AS last_seen,
    date_sub('hour', last_seen, TIMESTAMP '2025-03-31 12:00:00') AS silent_hours
FROM events
WHERE source_table IN ('windows_logons', 'unix_logons') AND device_host IS NOT NULL
GROUP BY source_table, device_host
HAVING baseline_days >= 5 AND NOT bool_or(ts > '2025-03-30 12:00:00' AND ts <= '2025-03-31 12:00:00')
