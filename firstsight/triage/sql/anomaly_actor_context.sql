-- uses: feeds
WITH new_pairs AS (
    SELECT sender_address, key, true AS unseen
    FROM mail GROUP BY ALL HAVING bool_or(is_recent) AND NOT bool_or(in_baseline)
)
SELECT
    sender_address, recipient_address, server_hostname, client_hostname, message_id, event_id, device_product,
    min(ts) AS ts, unseen IS NOT NULL AS is_new, sender_new_pairs
FROM mail
JOIN (SELECT sender_address, count(*) AS sender_new_pairs FROM new_pairs GROUP BY ALL) USING (sender_address)
LEFT JOIN new_pairs USING (sender_address, key)
WHERE is_recent
GROUP BY ALL
