-- uses: rules, marks
SELECT anomaly_code, product, key_values, anomaly, target_value, min(ts) AS ts
FROM unknown_rows LEFT JOIN marks USING (database_name, source_table)
WHERE is_fresh AND ts BETWEEN coalesce(mark, '2025-03-31 11:55:00') AND '2025-03-31 12:00:00'
GROUP BY ALL
