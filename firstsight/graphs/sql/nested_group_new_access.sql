WITH RECURSIVE links AS (
    SELECT moment, member_kind, target_user_name AS member, group_name
    FROM group_member_actions
    JOIN (SELECT unnest([TIMESTAMP '2025-03-31 00:00:00', TIMESTAMP '2025-03-31 12:00:00']) AS moment) ON ts <= moment
    WHERE operation IN ('member_added', 'member_removed') AND group_name IS NOT NULL AND target_user_name IS NOT NULL
    GROUP BY ALL
    HAVING last(operation ORDER BY ts, record_id) = 'member_added'
),
belongs (moment, account, group_name, depth) USING KEY (moment, account, group_name) AS (
    SELECT moment, member, group_name, 1 FROM links WHERE member_kind = 'account'
    UNION ALL
    SELECT DISTINCT b.moment, b.account, l.group_name, b.depth + 1
    FROM belongs AS b
    JOIN links AS l ON l.moment = b.moment AND l.member_kind = 'group' AND l.member = b.group_name
    ANTI JOIN recurring.belongs AS r ON r.moment = b.moment AND r.account = b.account AND r.group_name = l.group_name
)
SELECT account, group_name, min(depth) AS depth FROM belongs GROUP BY ALL HAVING min(moment) = '2025-03-31 12:00:00'
