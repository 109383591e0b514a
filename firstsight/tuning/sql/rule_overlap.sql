-- uses: rules
WITH actors AS (
    SELECT *, count(*) OVER (PARTITION BY anomaly_code) AS total
    FROM (SELECT DISTINCT anomaly_code, target_value FROM todays_anomalies WHERE target_value IS NOT NULL)
)
SELECT
    a.anomaly_code AS code_a, b.anomaly_code AS code_b, a.total AS actors_a, b.total AS actors_b,
    count(*) AS shared_actors, count(*) / (a.total + b.total - count(*)) AS jaccard
FROM actors AS a JOIN actors AS b ON a.target_value = b.target_value AND a.anomaly_code < b.anomaly_code
GROUP BY a.anomaly_code, b.anomaly_code, a.total, b.total
