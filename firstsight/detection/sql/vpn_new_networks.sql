-- uses: feeds
WITH attempts AS (
    SELECT
        *,
        if(
            regexp_full_match(attacker_address, '[0-9]{1,3}(\.[0-9]{1,3}){3}(:[0-9]+)?'),
            array_to_string(split(attacker_address, '.')[1:3], '.') || '.0/24',
            attacker_address
        ) AS network
    FROM vpn_attempts WHERE target_user_name IS NOT NULL AND attacker_address IS NOT NULL
)
SELECT
    target_user_name, network,
    min(ts) FILTER (is_today) AS ts,
    bool_or(is_today AND operation = 'Access granted') AS granted,
    (
        SELECT count(DISTINCT b.target_user_name) FROM attempts AS b WHERE b.in_baseline AND b.network = a.network
    ) AS baseline_accounts
FROM attempts AS a
GROUP BY target_user_name, network
HAVING bool_or(is_today) AND NOT bool_or(in_baseline)
