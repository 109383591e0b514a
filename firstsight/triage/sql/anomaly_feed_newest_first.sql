-- uses: rules
SELECT
    anomaly_code, product, key_values, target_value, ts,
    row_number() OVER (
        ORDER BY ts DESC, target_value NULLS FIRST, anomaly_code, product,
            [(item IS NOT NULL, item) FOR item IN key_values]
    ) AS feed_position
FROM todays_anomalies
