-- uses: feeds
SELECT
    target_user_name, device_host, logon_type,
    min(e.ts) FILTER (is_recent) AS ts,
    min(e.ts) FILTER (e.ts > '2025-03-31 00:00:00' AND e.ts < '2025-03-31 11:55:00') AS seen_earlier_at,
    seen_earlier_at IS NULL AS raised
FROM desk_events AS e
GROUP BY target_user_name, device_host, logon_type
HAVING bool_or(is_recent) AND NOT bool_or(in_baseline)
