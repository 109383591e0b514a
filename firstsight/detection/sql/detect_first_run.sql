-- uses: rules
SELECT
    anomaly_code, product, key_values, anomaly, target_value, ts, context_values,
    sha256(to_json({'0': anomaly_code, '1': product, '2': key_values, '3': '2025-03-31'})::VARCHAR) AS uuid
FROM unknown_rows
WHERE is_recent
QUALIFY row_number() OVER (PARTITION BY anomaly_code, product, key_values ORDER BY ts, source_table, record_id) = 1
