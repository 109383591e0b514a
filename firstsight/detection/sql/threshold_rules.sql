-- uses: rules
SELECT
    anomaly_code, product, target_value, anomaly,
    count(DISTINCT key_values) FILTER (is_recent) AS recent_keys,
    count(DISTINCT key_values) FILTER (in_baseline) AS baseline_keys,
    min(ts) FILTER (is_recent) AS ts
FROM rule_rows
WHERE rule_kind = 'aggregate'
GROUP BY ALL
HAVING recent_keys >= max(threshold)
