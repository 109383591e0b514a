-- uses: events
SELECT
    source_table, event_day, count(DISTINCT record_id) AS stored_rows, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) - count(DISTINCT record_id) AS copies_dropped
FROM events GROUP BY ALL
