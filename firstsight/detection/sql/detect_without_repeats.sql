-- uses: rules
WITH unknown AS (
    SELECT *, ts >= '2025-02-28 12:00:00' AND ts <= '2025-03-31 11:55:00' AS is_known
    FROM rule_rows
    WHERE rule_kind = 'listlike'
    QUALIFY bool_or(is_known) OVER (PARTITION BY anomaly_code, product)
        AND NOT bool_or(is_known) OVER (PARTITION BY anomaly_code, product, key_values)
)
SELECT anomaly_code, product, key_values, anomaly, target_value, min(ts) AS ts
FROM unknown WHERE is_recent GROUP BY ALL
