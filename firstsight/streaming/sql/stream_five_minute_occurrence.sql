-- uses: feeds
SELECT
    time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, target_user_name, device_host,
    min(ts) AS first_occurrence, max(ts) AS last_occurrence, count(*) AS row_count
FROM desk_events WHERE is_timely GROUP BY ALL
