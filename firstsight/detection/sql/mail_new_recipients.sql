-- uses: feeds
SELECT
    sender_address, recipient_address, server_hostname, client_hostname, message_id, event_id, device_product, ts,
    'First letter to this address' AS anomaly,
    sha256(to_json({'0': 'new_recipient', '1': 'mail_tracking', '2': key, '3': '2025-03-31'})::VARCHAR) AS uuid
FROM mail ANTI JOIN (FROM mail WHERE in_baseline) USING (key)
WHERE is_recent AND EXISTS (FROM mail WHERE in_baseline)
QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts, record_id) = 1
