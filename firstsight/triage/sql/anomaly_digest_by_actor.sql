-- uses: feeds
WITH pairs AS (
    SELECT sender_address, recipient_address, min(ts) FILTER (is_today) AS first_today, bool_or(in_baseline) AS known
    FROM addressed_mail WHERE is_today OR in_baseline GROUP BY ALL
)
SELECT
    sender_address,
    list(recipient_address ORDER BY first_today, recipient_address) FILTER (NOT known) AS new_recipients,
    min(first_today) FILTER (NOT known) AS first_ts,
    count(first_today) AS today_recipients,
    count(*) FILTER (known) AS baseline_recipients,
    len(new_recipients) / today_recipients AS new_share
FROM pairs
GROUP BY sender_address
HAVING NOT bool_and(known)
