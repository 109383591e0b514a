-- uses: events
SELECT
    source_table, attacker_user_name, target_user_name, operation, device_host,
    min(ts) AS first_occurrence, max(ts) AS last_occurrence
FROM events WHERE source_table IN ('account_actions', 'ou_changes') AND is_recent GROUP BY ALL
