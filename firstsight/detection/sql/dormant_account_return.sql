-- uses: feeds
WITH entries AS (
    SELECT
        *,
        regexp_replace(regexp_replace(lower(trim(target_user_name, ' ')), '^quorvale\\', ''), '@quorvale\.example$', '')
            AS account
    FROM (
        FROM desk_logons
        UNION ALL FROM shell_attempts WHERE outcome = 'success'
        UNION ALL FROM vpn_attempts WHERE operation = 'Access granted'
    )
)
SELECT
    account,
    min(e.ts) FILTER (is_today) AS ts,
    first(e.source_table ORDER BY e.ts, e.source_table) FILTER (is_today) AS source_table,
    max(e.ts) FILTER (e.ts < '2025-02-28 12:00:00') AS last_seen,
    if(last_seen IS NULL, 'first_seen', 'returned') AS status
FROM entries AS e
WHERE account NOT IN ('', '-')
GROUP BY account
HAVING bool_or(is_today) AND NOT bool_or(in_baseline)
