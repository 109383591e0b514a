-- uses: feeds
WITH RECURSIVE pairs AS (
    SELECT sender_address, recipient_address, bool_or(in_baseline) AS known
    FROM mail
    WHERE sender_address <> '' AND recipient_address <> '' AND sender_address <> recipient_address
        AND (in_baseline OR is_today)
    GROUP BY ALL
),
walks (sender_address, recipient_address, length) AS (
    SELECT DISTINCT sender_address, sender_address, 0 FROM pairs WHERE NOT known
    UNION
    SELECT w.sender_address, p.recipient_address, length + 1
    FROM walks AS w JOIN pairs AS p ON p.known AND p.sender_address = w.recipient_address
    WHERE length < 4
)
SELECT sender_address, recipient_address, min(length) AS distance
FROM pairs LEFT JOIN walks USING (sender_address, recipient_address)
WHERE NOT known
GROUP BY ALL
