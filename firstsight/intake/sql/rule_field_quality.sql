-- uses: rules
WITH fields AS (
    SELECT anomaly_class, product, source_table, unnest(key_fields) AS column_name
    FROM sources JOIN class_columns USING (anomaly_class)
)
SELECT
    anomaly_class, product, source_table, column_name,
    count(record_id) AS total_rows,
    count(record_id) - count(value) AS null_rows,
    count(*) FILTER (trim(value, ' ') IN ('', '-')) AS blank_rows,
    count(DISTINCT value) AS distinct_values,
    count(DISTINCT lower(trim(value, ' '))) AS distinct_folded,
    max(length(value))::INTEGER AS max_length
FROM (
    SELECT *, cells ->> column_name AS value
    FROM fields LEFT JOIN source_rows USING (anomaly_class, product, source_table)
)
GROUP BY ALL
