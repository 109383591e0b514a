-- uses: rules
SELECT
    regexp_replace(regexp_replace(lower(trim(target_value, ' ')), '^quorvale\\', ''), '@quorvale\.example$', '')
        AS account,
    count(DISTINCT anomaly_class) AS classes,
    count(*) AS anomalies,
    list_sort(list(DISTINCT anomaly_code)) AS rule_codes,
    min(ts) AS first_ts
FROM todays_anomalies
WHERE target_field IN ('target_user_name', 'attacker_user_name', 'sender_address') AND account NOT IN ('', '-')
GROUP BY ALL
HAVING classes >= 2
