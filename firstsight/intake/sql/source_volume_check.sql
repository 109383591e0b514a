-- uses: sources
WITH weekly AS (
    SELECT anomaly_class, product, source_table, event_day, count(ts) AS row_count
    FROM (
        SELECT anomaly_class, product, source_table, DATE '2025-03-31' - unnest([0, 7, 14, 21, 28]) AS event_day
        FROM sources
    )
    LEFT JOIN (FROM source_rows WHERE ts::TIME > '00:00:00' AND ts::TIME <= '12:00:00')
        USING (anomaly_class, product, source_table, event_day)
    GROUP BY ALL
)
SELECT
    anomaly_class, product, source_table,
    max(row_count) FILTER (event_day = '2025-03-31') AS today_rows,
    median(row_count) FILTER (event_day < '2025-03-31') AS usual_rows,
    today_rows < usual_rows / 2 AS is_low
FROM weekly
GROUP BY anomaly_class, product, source_table
