-- uses: feeds
WITH RECURSIVE new_pairs AS (
    SELECT target_user_name, device_host
    FROM desk_logons WHERE target_user_name IS NOT NULL AND device_host IS NOT NULL
    GROUP BY ALL HAVING bool_or(is_today) AND NOT bool_or(in_baseline)
),
neighbours AS (
    SELECT DISTINCT a.target_user_name AS account, b.target_user_name AS other
    FROM new_pairs AS a JOIN new_pairs AS b USING (device_host)
),
linked (account, other) AS (
    FROM neighbours
    UNION
    SELECT linked.account, neighbours.other FROM linked JOIN neighbours ON neighbours.account = linked.other
)
SELECT
    target_user_name, device_host, cluster_id,
    count(DISTINCT target_user_name) OVER members AS accounts,
    count(DISTINCT device_host) OVER members AS hosts,
    count(*) OVER members AS pairs
FROM new_pairs JOIN (SELECT account, min(other) AS cluster_id FROM linked GROUP BY ALL) ON account = target_user_name
WINDOW members AS (PARTITION BY cluster_id)
