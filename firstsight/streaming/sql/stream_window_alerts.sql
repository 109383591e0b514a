-- uses: rules
SELECT
    time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, anomaly_code, product, key_values,
    min(ts) AS first_occurrence, max(ts) AS last_occurrence
FROM unknown_rows
WHERE ts > '2025-03-31 00:00:00' AND is_timely
GROUP BY ALL
