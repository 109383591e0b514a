-- uses: rules
WITH slots AS (
    SELECT anomaly_code, product, target_value, time_bucket(INTERVAL 5 MINUTE, ts), count(DISTINCT key_values) AS size
    FROM rule_rows WHERE rule_kind = 'aggregate' AND is_timely GROUP BY ALL
)
SELECT
    anomaly_code, product, threshold,
    count(*) FILTER (size >= threshold) AS alerts,
    count(DISTINCT [target_value]) FILTER (size >= threshold) AS actors,
    alerts / count(*) AS alert_share
FROM (SELECT DISTINCT anomaly_code, product, size AS threshold FROM slots) JOIN slots USING (anomaly_code, product)
GROUP BY anomaly_code, product, threshold
