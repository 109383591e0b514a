-- uses: rules
todays_alerts AS (
    SELECT anomaly_code, product, key_values, NULL::TIMESTAMP AS slot_start, ts, target_value AS actor
    FROM todays_anomalies
    UNION ALL
    SELECT anomaly_code, product, [target_value], time_bucket(INTERVAL 5 MINUTE, ts) AS slot, min(ts), target_value
    FROM rule_rows WHERE rule_kind = 'aggregate' AND is_today
    GROUP BY anomaly_code, product, target_value, slot, threshold HAVING count(DISTINCT key_values) >= threshold
)
