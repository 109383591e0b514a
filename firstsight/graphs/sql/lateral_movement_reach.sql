-- uses: feeds
WITH RECURSIVE new_hops AS (
    SELECT DISTINCT target_user_name, attacker_address, target_address, ts
    FROM desk_logons
    WHERE target_user_name IS NOT NULL AND target_address IS NOT NULL
        AND attacker_address NOT IN ('127.0.0.1', '::1', '-')
    QUALIFY is_today AND NOT bool_or(in_baseline) OVER (PARTITION BY target_user_name, attacker_address, target_address)
),
chains (target_user_name, origin_address, reached_address, ts, length) AS (
    SELECT *, 1 FROM new_hops
    UNION
    SELECT c.target_user_name, origin_address, h.target_address, h.ts, length + 1
    FROM chains AS c
    JOIN new_hops AS h ON h.target_user_name = c.target_user_name AND h.attacker_address = reached_address
        AND h.ts > c.ts AND h.ts <= c.ts + INTERVAL 60 MINUTE
)
SELECT target_user_name, origin_address, reached_address, min(length) AS hops, min(ts) AS reached_at
FROM chains WHERE origin_address <> reached_address GROUP BY ALL
