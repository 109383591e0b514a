-- uses: feeds
SELECT
    date_trunc('minute', ts) - to_minutes(minutes_back) AS window_start, attacker_address,
    count(DISTINCT target_user_name) AS accounts, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM desk_events)
WHERE event_class_id = 'LOGON_FAILED' AND is_timely AND attacker_address IS NOT NULL AND target_user_name IS NOT NULL
GROUP BY ALL
HAVING accounts >= 5
