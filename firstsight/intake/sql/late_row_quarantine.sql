-- uses: events
SELECT DISTINCT
    source_table, record_id, ts, end_time, if(end_time IS NULL, 'no_end_time', 'late') AS reason,
    date_sub('second', end_time, ts) AS lag_seconds
FROM events WHERE NOT is_timely
