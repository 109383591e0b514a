-- uses: rules
SELECT
    time_bucket(INTERVAL 5 MINUTE, ts) AS slot_start, anomaly_code, product, target_value, anomaly,
    min(ts) AS ts, count(DISTINCT key_values) AS recent_keys
FROM rule_rows
WHERE rule_kind = 'aggregate' AND ts > '2025-03-31 00:00:00' AND is_timely
GROUP BY slot_start, anomaly_code, product, target_value, anomaly, threshold
HAVING count(DISTINCT key_values) >= threshold
