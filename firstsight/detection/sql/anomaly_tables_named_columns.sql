-- uses: rules
SELECT
    anomaly_code, product, source_table, record_id, anomaly, ts,
    if('sender_address' IN req_fields, sender_address, NULL) AS sender_address,
    if('recipient_address' IN req_fields, recipient_address, NULL) AS recipient_address,
    if('server_hostname' IN req_fields, server_hostname, NULL) AS server_hostname,
    if('client_hostname' IN req_fields, client_hostname, NULL) AS client_hostname,
    if('message_id' IN req_fields, message_id, NULL) AS message_id,
    if('event_id' IN req_fields, event_id, NULL) AS event_id,
    if('device_product' IN req_fields, device_product, NULL) AS device_product,
    if('target_user_name' IN req_fields, target_user_name, NULL) AS target_user_name,
    if('attacker_user_name' IN req_fields, attacker_user_name, NULL) AS attacker_user_name,
    if('device_host' IN req_fields, device_host, NULL) AS device_host,
    if('logon_type' IN req_fields, logon_type, NULL) AS logon_type,
    if('attacker_address' IN req_fields, attacker_address, NULL) AS attacker_address,
    if('target_address' IN req_fields, target_address, NULL) AS target_address,
    if('operation' IN req_fields, operation, NULL) AS operation,
    if('source_region' IN req_fields, source_region, NULL) AS source_region,
    if('group_name' IN req_fields, group_name, NULL) AS group_name,
    sha256(to_json({'0': anomaly_code, '1': product, '2': key_values, '3': '2025-03-31'})::VARCHAR) AS uuid
FROM unknown_rows JOIN class_columns USING (anomaly_class)
WHERE is_recent
QUALIFY row_number() OVER (PARTITION BY anomaly_code, product, key_values ORDER BY ts, source_table, record_id) = 1
