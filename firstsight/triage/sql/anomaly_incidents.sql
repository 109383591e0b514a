-- uses: rules
WITH paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY target_value ORDER BY ts) > INTERVAL 30 MINUTE AS opens
    FROM todays_anomalies WHERE target_value IS NOT NULL
)
SELECT
    target_value, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS anomalies,
    list_sort(list(DISTINCT anomaly_code)) AS rule_codes
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY target_value ORDER BY ts) AS incident FROM paused)
GROUP BY target_value, incident
