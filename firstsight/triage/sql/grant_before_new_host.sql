-- uses: feeds
WITH new_pairs AS (
    SELECT target_user_name, device_host, min(ts) FILTER (is_today) AS ts
    FROM desk_logons WHERE target_user_name IS NOT NULL AND device_host IS NOT NULL
    GROUP BY ALL HAVING bool_or(is_today) AND NOT bool_or(in_baseline)
)
SELECT
    n.*, g.group_name, g.attacker_user_name AS granted_by, g.ts AS granted_at,
    coalesce(granted_by = n.target_user_name, false) AS self_granted
FROM new_pairs AS n
LEFT JOIN group_member_actions AS g ON g.operation = 'member_added' AND g.target_user_name = n.target_user_name
    AND g.ts BETWEEN n.ts - INTERVAL 24 HOUR AND n.ts
QUALIFY row_number() OVER (PARTITION BY n.target_user_name, n.device_host ORDER BY g.ts DESC, g.record_id DESC) = 1
