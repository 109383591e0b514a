-- uses: feeds
WITH summaries AS (
    SELECT
        sender_address, recipient_address, event_day,
        min(ts) AS earliest, max(ts) AS latest, count(DISTINCT record_id) AS records
    FROM mail GROUP BY ALL
)
SELECT
    sender_address, recipient_address, min(earliest) AS first_occurrence, max(latest) AS last_occurrence,
    count(*) AS active_days, sum(records)::BIGINT AS records
FROM summaries
WHERE event_day < '2025-03-31' AND latest >= '2025-02-28 12:00:00'
GROUP BY ALL
