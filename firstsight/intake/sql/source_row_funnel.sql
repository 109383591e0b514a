-- uses: sources
WITH fates AS (
    SELECT
        anomaly_class, product, source_table,
        CASE
            WHEN NOT passes THEN 'filtered'
            WHEN ts < '2025-02-28 12:00:00' THEN 'expired'
            WHEN in_baseline THEN 'baseline'
            WHEN ts < '2025-03-31 11:55:00' THEN 'gap'
            WHEN ts > '2025-03-31 12:00:00' THEN 'future'
            WHEN NOT is_fresh THEN 'late'
            ELSE 'recent'
        END AS fate
    FROM offered_rows
)
SELECT
    anomaly_class, product, source_table,
    count(fate) AS total_rows,
    count(*) FILTER (fate = 'filtered') AS filtered_rows,
    count(*) FILTER (fate = 'expired') AS expired_rows,
    count(*) FILTER (fate = 'baseline') AS baseline_rows,
    count(*) FILTER (fate = 'gap') AS gap_rows,
    count(*) FILTER (fate = 'future') AS future_rows,
    count(*) FILTER (fate = 'late') AS late_rows,
    count(*) FILTER (fate = 'recent') AS recent_rows
FROM sources LEFT JOIN fates USING (anomaly_class, product, source_table)
GROUP BY ALL
