-- uses: feeds
WITH pairs AS (
    SELECT
        sender_address, recipient_address,
        min(ts) FILTER (is_today) AS first_today,
        max(ts) FILTER (in_baseline) AS fresh,
        max(ts) FILTER (ts BETWEEN '2025-02-24 12:00:00' AND '2025-03-24 00:00:00') AS stale
    FROM mail GROUP BY ALL
)
SELECT
    sender_address, recipient_address, if(fresh IS NULL, 'missed_alert', 'false_alert') AS effect,
    first_today AS ts, coalesce(fresh, stale) AS last_seen
FROM pairs
WHERE first_today IS NOT NULL AND (fresh IS NULL) <> (stale IS NULL)
