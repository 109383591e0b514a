-- uses: rules
WITH condensed AS (
    SELECT
        anomaly_class, product, source_table, [cells ->> name FOR name IN req_fields] AS carried_values, month_table,
        min(r.ts) AS ts, max(r.ts) AS last_occurrence
    FROM source_rows AS r JOIN class_columns USING (anomaly_class) JOIN month_tables USING (anomaly_class)
    WHERE in_baseline
    GROUP BY ALL
)
SELECT
    *,
    sha256(to_json(
        {'0': '2025-03-31T12:00:00.000', '1': anomaly_class, '2': product, '3': source_table, '4': carried_values}
    )::VARCHAR) AS uuid
FROM condensed
