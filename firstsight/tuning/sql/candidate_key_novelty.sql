-- uses: feeds
WITH candidates AS (
    SELECT list_filter(
        ['attacker_address', 'attacker_user_name', 'device_host', 'logon_type', 'target_address', 'target_user_name'],
        lambda name, place: (chosen >> (place - 1)) & 1 = 1
    ) AS names
    FROM range(64) AS subsets (chosen) WHERE bit_count(chosen) BETWEEN 1 AND 3
),
logons AS (SELECT in_baseline, is_today, to_json(e) AS cells FROM desk_events AS e WHERE in_baseline OR is_today),
keys AS (
    SELECT names, [cells ->> name FOR name IN names], bool_or(in_baseline) AS known, bool_or(is_today) AS today
    FROM candidates LEFT JOIN logons ON true GROUP BY ALL
)
SELECT
    array_to_string(names, ',') AS candidate,
    count(*) FILTER (known) AS baseline_keys,
    count(*) FILTER (today) AS today_keys,
    count(*) FILTER (today AND NOT known) AS new_keys,
    new_keys / nullif(today_keys, 0) AS novelty_rate
FROM keys
GROUP BY names
