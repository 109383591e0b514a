-- uses: rules
WITH anomalies AS (
    SELECT target_value, anomaly_code, product, key_values, anomaly, min(ts) AS ts
    FROM unknown_rows WHERE is_recent GROUP BY ALL
    UNION ALL
    SELECT target_value, anomaly_code, product, [target_value], anomaly, min(ts)
    FROM rule_rows WHERE rule_kind = 'aggregate' AND is_recent
    GROUP BY ALL HAVING count(DISTINCT key_values) >= max(threshold)
)
SELECT
    *,
    row_number() OVER (
        ORDER BY target_value NULLS FIRST, ts DESC, anomaly_code, product,
            [(item IS NOT NULL, item) FOR item IN key_values]
    ) AS queue_position
FROM anomalies
