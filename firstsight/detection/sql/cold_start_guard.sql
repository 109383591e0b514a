-- uses: events
WITH keys AS (
    SELECT device_product, target_user_name, device_host, bool_or(in_baseline) AS known, bool_or(is_recent) AS recent
    FROM events WHERE source_table IN ('windows_logons', 'unix_logons') AND (in_baseline OR is_recent) GROUP BY ALL
)
SELECT
    device_product,
    count(*) FILTER (known) AS baseline_keys,
    count(*) FILTER (recent) AS recent_keys,
    baseline_keys = 0 AS cold_start,
    if(cold_start, 0, count(*) FILTER (recent AND NOT known)) AS anomalies,
    if(cold_start, recent_keys, 0) AS suppressed
FROM keys
GROUP BY device_product
