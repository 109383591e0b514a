-- uses: feeds
WITH baselines AS (
    SELECT DISTINCT days.event_day, key
    FROM (SELECT DISTINCT event_day FROM vpn_attempts) AS days
    JOIN vpn_attempts ON ts BETWEEN days.event_day - INTERVAL 1 MONTH AND days.event_day
)
SELECT event_day, target_user_name, attacker_address, min(ts) AS ts
FROM vpn_attempts ANTI JOIN baselines USING (event_day, key)
WHERE is_timely AND event_day IN (SELECT event_day FROM baselines)
GROUP BY ALL
