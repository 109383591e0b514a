-- uses: alerts
SELECT
    alert.anomaly_code, product, key_values, ts, alert.actor,
    count(exemption_id) > 0 AS hidden, min(exemption_id) AS exemption_id
FROM todays_alerts AS alert
LEFT JOIN rule_exemptions AS exemption
    ON exemption.anomaly_code = alert.anomaly_code AND exemption.actor = alert.actor
    AND coalesce(valid_until >= ts, true)
GROUP BY ALL
