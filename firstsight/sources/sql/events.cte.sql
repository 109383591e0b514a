-- Every row of every event table, with the periods that it lies in.
events AS (
    SELECT
        *,
        ts::DATE AS event_day,
        ts BETWEEN '2025-02-28 12:00:00' AND '2025-03-31 00:00:00' AS in_baseline,
        coalesce(end_time > '2025-03-30 12:00:00', false) AS is_fresh,
        ts BETWEEN '2025-03-31 11:55:00' AND '2025-03-31 12:00:00' AND is_fresh AS is_recent,
        ts > '2025-03-31 00:00:00' AND ts <= '2025-03-31 12:00:00' AND is_fresh AS is_today,
        coalesce(end_time > ts - INTERVAL 1 DAY, false) AS is_timely
    FROM (
        SELECT 'mail_tracking' AS source_table, * FROM mail_tracking
        UNION ALL BY NAME SELECT 'windows_logons' AS source_table, * FROM windows_logons
        UNION ALL BY NAME SELECT 'unix_logons' AS source_table, * FROM unix_logons
        UNION ALL BY NAME SELECT 'vpn_access' AS source_table, * FROM vpn_access
        UNION ALL BY NAME SELECT 'account_actions' AS source_table, * FROM account_actions
        UNION ALL BY NAME SELECT 'ou_changes' AS source_table, * FROM ou_changes
        UNION ALL BY NAME SELECT 'group_actions' AS source_table, * FROM group_actions
        UNION ALL BY NAME SELECT 'group_member_actions' AS source_table, * FROM group_member_actions
    )
)
