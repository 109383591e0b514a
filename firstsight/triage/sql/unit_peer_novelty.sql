-- uses: feeds
WITH logons AS (
    SELECT
        target_user_name, device_host, ts, in_baseline, is_today,
        (
            SELECT last(new_ou ORDER BY c.ts, c.record_id) FROM ou_changes AS c
            WHERE c.target_user_name = e.target_user_name AND c.new_ou IS NOT NULL AND c.ts <= e.ts
        ) AS unit
    FROM desk_events AS e WHERE target_user_name IS NOT NULL AND device_host IS NOT NULL
),
new_pairs AS (
    SELECT
        target_user_name, device_host,
        min(l.ts) FILTER (is_today) AS ts, first(l.unit ORDER BY l.ts) FILTER (is_today) AS unit
    FROM logons AS l GROUP BY ALL HAVING bool_or(is_today) AND NOT bool_or(in_baseline)
)
SELECT n.*, if(n.unit IS NULL, NULL, count(DISTINCT b.target_user_name)) AS peers, peers = 0 AS new_for_unit
FROM new_pairs AS n LEFT JOIN logons AS b ON b.in_baseline AND b.device_host = n.device_host AND b.unit = n.unit
GROUP BY n.target_user_name, n.device_host, n.ts, n.unit
