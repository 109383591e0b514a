-- uses: feeds
WITH grants AS (
    FROM vpn_attempts WHERE operation = 'Access granted' AND attacker_address IS NOT NULL
    QUALIFY is_today AND NOT bool_or(in_baseline) OVER (PARTITION BY key)
),
logons AS (
    FROM desk_logons WHERE device_host IS NOT NULL
    QUALIFY is_today AND NOT bool_or(in_baseline) OVER (PARTITION BY key)
)
SELECT
    g.record_id AS grant_id, l.device_host, g.target_user_name, g.attacker_address,
    g.ts AS grant_ts, min(l.ts) AS logon_ts
FROM grants AS g
JOIN logons AS l ON l.target_user_name = g.target_user_name AND l.ts BETWEEN g.ts AND g.ts + INTERVAL 60 MINUTE
GROUP BY ALL
