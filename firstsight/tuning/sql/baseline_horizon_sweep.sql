-- uses: feeds
WITH horizons AS (SELECT unnest([1, 3, 7, 14, 21, 30, 45]) AS horizon_days),
keys AS (
    SELECT
        horizon_days, key, bool_or(is_today) AS today,
        bool_or(ts BETWEEN DATE '2025-03-31' - horizon_days AND DATE '2025-03-31') AS known
    FROM horizons JOIN desk_events ON ts >= DATE '2025-03-31' - horizon_days
    GROUP BY horizon_days, key
)
SELECT
    horizon_days, count(*) FILTER (known) AS baseline_keys, count(*) FILTER (today) AS today_keys,
    count(*) FILTER (today AND NOT known) AS new_keys, count(DISTINCT key[1:1]) FILTER (today AND NOT known) AS actors
FROM horizons LEFT JOIN keys USING (horizon_days)
GROUP BY ALL
