-- uses: feeds
WITH baselines AS (
    SELECT DISTINCT days.event_day, key
    FROM (SELECT DISTINCT event_day FROM mail) AS days
    JOIN mail ON ts BETWEEN days.event_day - INTERVAL 1 MONTH AND days.event_day
)
SELECT event_day, sender_address, recipient_address, ts, message_id
FROM mail ANTI JOIN baselines USING (event_day, key)
WHERE is_timely AND event_day IN (SELECT event_day FROM baselines)
QUALIFY row_number() OVER (PARTITION BY event_day, key ORDER BY ts, record_id) = 1
