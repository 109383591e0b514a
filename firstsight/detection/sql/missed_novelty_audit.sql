-- uses: feeds
WITH baselines AS (
    SELECT DISTINCT days.event_day, key
    FROM (SELECT DISTINCT event_day FROM desk_events) AS days
    JOIN desk_events ON ts BETWEEN days.event_day - INTERVAL 1 MONTH AND days.event_day
),
missed AS (
    SELECT event_day, key, target_user_name, device_host, min(ts) AS ts, count(DISTINCT record_id) AS late_records
    FROM desk_events ANTI JOIN baselines USING (event_day, key)
    WHERE event_day IN (SELECT event_day FROM baselines)
    GROUP BY ALL
    HAVING NOT bool_or(is_timely)
)
SELECT
    * EXCLUDE (key),
    (
        SELECT min(e.ts) FROM desk_events AS e
        WHERE e.key = missed.key AND e.is_timely AND e.event_day > missed.event_day
    ) AS next_timely_ts
FROM missed
