-- uses: routes
WITH unknown AS (
    SELECT *
    FROM rule_rows LEFT JOIN month_tables USING (anomaly_class)
    WHERE rule_kind = 'listlike'
    QUALIFY bool_or(in_baseline) OVER (PARTITION BY anomaly_code, coalesce(month_table, product))
        AND NOT bool_or(in_baseline) OVER (PARTITION BY anomaly_code, coalesce(month_table, product), key_values)
)
SELECT anomaly_code, product, key_values, min(ts) AS ts, month_table, destination
FROM unknown JOIN routes USING (anomaly_code, product) WHERE is_recent GROUP BY ALL
