-- uses: feeds
-- Any qualifying row may stand for its pair. With deliveries in time order it is the earliest.
SELECT sender_address, recipient_address, record_id, ts, message_id
FROM mail ANTI JOIN (FROM mail WHERE in_baseline) USING (key)
WHERE ts > '2025-03-31 00:00:00' AND is_timely AND EXISTS (FROM mail WHERE in_baseline)
QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts, record_id) = 1
