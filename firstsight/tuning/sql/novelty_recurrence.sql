-- uses: rules
WITH keys AS (
    SELECT
        anomaly_code, product, key_values,
        bool_or(ts BETWEEN '2025-02-24 00:00:00' AND '2025-03-24 00:00:00') AS known,
        bool_or(ts > '2025-03-24 00:00:00' AND ts <= '2025-03-25 00:00:00' AND is_timely) AS seen,
        bool_or(ts > '2025-03-25 00:00:00' AND ts <= '2025-03-31 12:00:00') AS came_back
    FROM rule_rows WHERE rule_kind = 'listlike'
    GROUP BY anomaly_code, product, key_values
    QUALIFY bool_or(known) OVER (PARTITION BY anomaly_code, product)
)
SELECT
    anomaly_code, product, count(*) AS anomalies, count(*) FILTER (came_back) AS recurred,
    recurred / anomalies AS recurrence_rate
FROM keys WHERE seen AND NOT known
GROUP BY anomaly_code, product
