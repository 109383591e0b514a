-- uses: alerts
SELECT
    exemption_id, anomaly_code, actor, valid_until,
    (
        SELECT count(*) FROM todays_alerts AS alert
        WHERE alert.anomaly_code = ending.anomaly_code AND alert.actor = ending.actor
    ) AS alerts_today,
    EXISTS (
        FROM rule_exemptions AS other
        WHERE other.anomaly_code = ending.anomaly_code AND other.actor = ending.actor
            AND coalesce(other.valid_until > '2025-04-07 12:00:00', true)
    ) AS is_renewed
FROM rule_exemptions AS ending
WHERE anomaly_code IS NOT NULL AND actor IS NOT NULL
    AND valid_until BETWEEN '2025-03-31 12:00:00' AND '2025-04-07 12:00:00'
