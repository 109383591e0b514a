-- uses: feeds
SELECT target_user_name, device_host, logon_type, max(ts) AS last_occurrence
FROM (FROM desk_events UNION ALL FROM shell_attempts)
GROUP BY target_user_name, device_host, logon_type
QUALIFY last_occurrence >= max(last_occurrence) OVER () - INTERVAL 1 MONTH
