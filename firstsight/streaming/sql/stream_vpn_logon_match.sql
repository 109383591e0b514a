SELECT DISTINCT
    g.record_id AS grant_id, l.record_id AS logon_id, g.target_user_name, g.attacker_address AS outside_address,
    l.device_host, g.ts AS grant_ts, l.ts AS logon_ts
FROM vpn_access AS g
JOIN windows_logons AS l ON l.target_user_name = g.target_user_name AND l.attacker_address = g.target_address
    AND l.ts BETWEEN g.ts AND g.ts + INTERVAL 30 MINUTE
WHERE g.operation = 'Access granted' AND l.event_class_id = 'LOGON'
