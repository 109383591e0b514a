-- uses: events
SELECT
    attacker_user_name, group_name,
    count(DISTINCT event_day) FILTER (in_baseline) AS baseline_days,
    min(e.ts) FILTER (is_today) AS ts,
    max(e.ts) FILTER (in_baseline) AS last_seen
FROM events AS e
WHERE source_table IN ('group_actions', 'group_member_actions')
GROUP BY ALL
HAVING bool_or(is_today) AND baseline_days < 3
