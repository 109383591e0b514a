-- uses: sources, marks
SELECT
    s.anomaly_class, s.product, s.source_table,
    mark AS old_mark, count(ts) AS rows_read, coalesce(max(ts), mark) AS new_mark
FROM sources AS s
LEFT JOIN marks USING (database_name, source_table)
LEFT JOIN source_rows AS r
    ON r.anomaly_class = s.anomaly_class AND r.product = s.product AND r.source_table = s.source_table
    AND is_fresh AND ts BETWEEN coalesce(mark, '2025-03-31 11:55:00') AND '2025-03-31 12:00:00'
GROUP BY s.anomaly_class, s.product, s.source_table, mark
