-- uses: rules
SELECT *
FROM class_columns
JOIN (
    SELECT anomaly_class, list_sort(list(DISTINCT source_table)) AS source_tables, count(DISTINCT product) AS products
    FROM sources GROUP BY ALL
) USING (anomaly_class)
LEFT JOIN month_tables USING (anomaly_class)
