-- uses: feeds
WITH named AS (
    SELECT
        *,
        split(split(lower(trim(target_user_name, ' ')), '\')[-1], '@')[1] AS account,
        split(lower(trim(device_host, ' ')), '.')[1] AS host
    FROM (FROM desk_events UNION ALL FROM shell_attempts)
)
SELECT account, host, min(ts) FILTER (is_today) AS ts, count(DISTINCT key) FILTER (is_today) AS spellings
FROM named
WHERE account NOT IN ('', '-') AND host NOT IN ('', '-')
GROUP BY ALL
HAVING bool_or(is_today) AND NOT bool_or(in_baseline)
