-- uses: rules
WITH unknown AS (
    SELECT *, if(month_table IS NULL, 'source', 'month_table') AS baseline_from
    FROM rule_rows LEFT JOIN month_tables USING (anomaly_class)
    WHERE rule_kind = 'listlike'
    QUALIFY bool_or(in_baseline) OVER (PARTITION BY anomaly_code, coalesce(month_table, product))
        AND NOT bool_or(in_baseline) OVER (PARTITION BY anomaly_code, coalesce(month_table, product), key_values)
)
SELECT anomaly_code, product, key_values, anomaly, target_value, min(ts) AS ts, baseline_from
FROM unknown WHERE is_recent GROUP BY ALL
