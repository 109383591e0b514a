-- uses: events
SELECT DISTINCT
    record_id, ts, operation, target_user_name,
    if(operation IN ('Access granted', 'Access denied'), if(is_timely, 'accepted', 'late'), 'filtered') AS route
FROM events WHERE source_table = 'vpn_access'
