-- uses: rules
WITH carried AS (
    SELECT
        anomaly_class, product, source_table, [cells ->> name FOR name IN req_fields] AS carried_values, month_table,
        ts, ts <= '2025-03-30 00:00:00' AS in_previous_build
    FROM source_rows JOIN class_columns USING (anomaly_class) JOIN month_tables USING (anomaly_class)
    WHERE ts BETWEEN '2025-02-28 02:00:00' AND '2025-03-31 00:00:00'
),
parts AS (
    SELECT * EXCLUDE (ts), min(ts) AS first_ts, max(ts) AS last_ts
    FROM carried GROUP BY ALL HAVING last_ts >= '2025-02-28 12:00:00'
)
SELECT
    anomaly_class, product, source_table, carried_values, month_table,
    min(first_ts) AS ts, max(last_ts) AS last_occurrence
FROM parts GROUP BY ALL
