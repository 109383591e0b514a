-- uses: routes
WITH anomalies AS (
    SELECT anomaly_code, product, key_values, target_value, min(ts) AS ts FROM unknown_rows WHERE is_recent GROUP BY ALL
)
SELECT
    destination, anomaly_code, product,
    count(*) AS anomalies, count(DISTINCT [target_value]) AS actors, max(ts) AS newest_ts
FROM anomalies JOIN routes USING (anomaly_code, product)
GROUP BY ALL
