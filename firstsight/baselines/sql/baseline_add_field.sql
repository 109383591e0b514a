-- uses: feeds
SELECT target_user_name, device_host, logon_type, min(ts) AS first_occurrence, max(ts) AS last_occurrence
FROM desk_events WHERE in_baseline GROUP BY ALL
