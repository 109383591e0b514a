-- uses: feeds
WITH addresses AS (SELECT unnest(key) FROM addressed_mail WHERE in_baseline),
new_pairs AS (
    SELECT sender_address, recipient_address, key, min(ts) FILTER (is_today) AS first_today, min(ts) AS first_ever
    FROM addressed_mail GROUP BY ALL HAVING bool_or(is_today) AND NOT bool_or(in_baseline)
)
SELECT
    sender_address, recipient_address, first_today AS ts,
    CASE
        WHEN list_reverse(key) IN (SELECT key FROM addressed_mail WHERE in_baseline) THEN 'reply'
        WHEN first_ever < '2025-02-28 12:00:00' THEN 'lapsed'
        WHEN sender_address NOT IN (FROM addresses) AND recipient_address NOT IN (FROM addresses) THEN 'both_unknown'
        WHEN sender_address NOT IN (FROM addresses) THEN 'unknown_sender'
        WHEN recipient_address NOT IN (FROM addresses) THEN 'unknown_recipient'
        ELSE 'new_link'
    END AS reason
FROM new_pairs
