-- uses: feeds
WITH attempts AS (SELECT DISTINCT * FROM vpn_attempts WHERE attacker_address IS NOT NULL),
grants AS (FROM attempts WHERE operation = 'Access granted')
SELECT
    g.record_id, g.target_user_name, g.attacker_address, g.ts,
    count(*) AS denials, count(*) FILTER (d.key = g.key) AS same_address_denials, min(d.ts) AS first_denial_ts
FROM grants AS g
JOIN attempts AS d ON d.operation = 'Access denied' AND d.target_user_name = g.target_user_name
    AND d.ts >= g.ts - INTERVAL 10 MINUTE AND d.ts < g.ts
WHERE NOT EXISTS (FROM grants AS b WHERE b.key = g.key AND b.ts BETWEEN g.event_day - INTERVAL 1 MONTH AND g.event_day)
GROUP BY ALL
HAVING denials >= 3
