-- uses: rules
SELECT anomaly_code, product, key_values, anomaly, min(u.ts) AS ts, max(u.ts) AS last_occurrence
FROM unknown_rows AS u WHERE u.ts > '2025-03-31 00:00:00' AND is_timely GROUP BY ALL
