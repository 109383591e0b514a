-- uses: rules
WITH pooled AS (
    SELECT *, coalesce(month_table, product) AS pool FROM rule_rows LEFT JOIN month_tables USING (anomaly_class)
),
judged AS (
    SELECT
        anomaly_code, product, pool, rule_kind, threshold, target_value, key_values, min(ts) AS ts,
        if(
            rule_kind = 'listlike', (ts - INTERVAL 1 MICROSECOND)::DATE::TIMESTAMP, time_bucket(INTERVAL 5 MINUTE, ts)
        ) AS period_start
    FROM pooled WHERE ts BETWEEN '2025-03-30 12:00:00' AND '2025-03-31 12:00:00' AND is_timely
    GROUP BY ALL
),
baselines AS (
    SELECT DISTINCT anomaly_code, pool, key_values, period_start
    FROM pooled JOIN (VALUES (TIMESTAMP '2025-03-30'), (TIMESTAMP '2025-03-31')) AS days(period_start)
        ON ts BETWEEN period_start - INTERVAL 1 MONTH AND period_start
),
alerts AS (
    SELECT anomaly_code, product, period_start, key_values, ts, ts AS warranted_at
    FROM judged
    SEMI JOIN baselines USING (anomaly_code, pool, period_start)
    ANTI JOIN baselines AS known USING (anomaly_code, pool, period_start, key_values)
    WHERE rule_kind = 'listlike'
    UNION ALL
    SELECT anomaly_code, product, period_start, [target_value], min(ts), list(ts ORDER BY ts)[threshold]
    FROM judged WHERE rule_kind = 'aggregate'
    GROUP BY anomaly_code, product, period_start, target_value, threshold HAVING count(*) >= threshold
),
runs AS (
    SELECT unnest(
        ['2025-03-30 23:55', '2025-03-31 00:05', '2025-03-31 08:00', '2025-03-31 11:57', '2025-03-31 12:00']
    )::TIMESTAMP AS run_time
)
SELECT anomaly_code, product, period_start, key_values, ts, min(run_time) AS run_time
FROM alerts JOIN runs ON run_time >= warranted_at GROUP BY ALL
