-- uses: feeds
WITH days AS (
    SELECT sender_address, event_day, count(DISTINCT recipient_address) AS recipients
    FROM addressed_mail WHERE in_baseline GROUP BY ALL
),
today AS (
    SELECT sender_address, count(DISTINCT recipient_address) AS today_recipients
    FROM addressed_mail WHERE is_today GROUP BY ALL
)
SELECT
    sender_address, today_recipients,
    count(*) AS active_days, max(recipients) AS peak_recipients, avg(recipients) AS mean_recipients
FROM today JOIN days USING (sender_address)
GROUP BY sender_address, today_recipients
HAVING today_recipients > peak_recipients
