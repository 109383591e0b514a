-- uses: feeds
WITH RECURSIVE logons AS (
    FROM desk_logons
    WHERE attacker_address <> target_address
        AND attacker_address NOT IN ('127.0.0.1', '::1', '-') AND target_address NOT IN ('127.0.0.1', '::1', '-')
),
links AS (
    SELECT attacker_address, target_address, count(*) OVER (PARTITION BY attacker_address) AS out_links
    FROM (SELECT DISTINCT attacker_address, target_address FROM logons WHERE in_baseline)
),
ranks (iteration, address, importance) AS (
    SELECT 0, address, 1 / count(*) OVER ()
    FROM (SELECT attacker_address AS address FROM links UNION SELECT target_address FROM links)
    UNION ALL
    SELECT
        iteration + 1, address,
        0.15 / count(*) OVER () + 0.85 * (
            coalesce(received, 0) + avg(if(address IN (SELECT attacker_address FROM links), 0, importance)) OVER ()
        )
    FROM ranks
    LEFT JOIN (
        SELECT target_address AS address, sum(importance / out_links) AS received
        FROM ranks JOIN links ON attacker_address = ranks.address GROUP BY target_address
    ) USING (address)
    WHERE iteration < 20
),
newcomers AS (
    SELECT target_address AS address, target_user_name
    FROM logons GROUP BY ALL HAVING bool_or(is_today) AND NOT bool_or(in_baseline)
)
SELECT address, importance, count(target_user_name) AS new_accounts
FROM ranks LEFT JOIN newcomers USING (address) WHERE iteration = 20 GROUP BY ALL
