-- uses: feeds
SELECT
    target_user_name, device_host, min(ts) AS first_occurrence, max(ts) AS last_occurrence,
    CASE
        WHEN last_occurrence < '2025-02-27 12:00:00' THEN 'expired'
        WHEN first_occurrence > '2025-03-26 00:00:00' THEN 'inserted'
        WHEN last_occurrence > '2025-03-26 00:00:00' THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM desk_events
WHERE ts BETWEEN '2025-02-26 12:00:00' AND '2025-03-27 00:00:00'
GROUP BY target_user_name, device_host
