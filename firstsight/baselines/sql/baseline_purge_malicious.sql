-- uses: feeds
WITH verdicts AS (
    SELECT record_id, last(verdict ORDER BY reviewed_at, review_id) AS verdict
    FROM mail_reviews WHERE verdict IN ('benign', 'malicious') AND reviewed_at <= '2025-03-31 12:00:00' GROUP BY ALL
)
SELECT
    sender_address, recipient_address,
    count(DISTINCT record_id) FILTER (in_baseline AND verdict = 'malicious') AS malicious_records,
    max(ts) FILTER (in_baseline) AS last_occurrence,
    bool_or(is_today) AS recurs_today
FROM mail LEFT JOIN verdicts USING (record_id)
GROUP BY ALL
HAVING malicious_records > 0
