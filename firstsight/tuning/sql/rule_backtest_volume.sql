-- uses: rules
WITH listlike AS (
    SELECT anomaly_code, product, key_values, target_value, event_day, ts, is_timely
    FROM rule_rows WHERE rule_kind = 'listlike'
),
baselines AS (
    SELECT DISTINCT anomaly_code, product, key_values, days.event_day, true AS known
    FROM (SELECT DISTINCT event_day FROM listlike) AS days
    JOIN listlike ON ts BETWEEN days.event_day - INTERVAL 1 MONTH AND days.event_day
)
SELECT
    anomaly_code, product, event_day,
    count(DISTINCT key_values) AS active_keys,
    count(DISTINCT key_values) FILTER (warm AND known IS NULL) AS anomalies,
    count(DISTINCT [target_value]) FILTER (warm AND known IS NULL) AS actors,
    warm IS NULL AS cold_start
FROM listlike
LEFT JOIN baselines USING (anomaly_code, product, event_day, key_values)
LEFT JOIN (SELECT DISTINCT anomaly_code, product, event_day, true AS warm FROM baselines)
    USING (anomaly_code, product, event_day)
WHERE is_timely
GROUP BY ALL
