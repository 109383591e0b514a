-- uses: feeds
WITH verdicts AS (
    SELECT record_id, last(verdict ORDER BY reviewed_at, review_id) = 'malicious' AS malicious
    FROM mail_reviews WHERE verdict IN ('benign', 'malicious') GROUP BY ALL
),
baselines AS (
    SELECT DISTINCT days.event_day, key, true AS known
    FROM (SELECT DISTINCT event_day FROM mail) AS days
    JOIN mail ON ts BETWEEN days.event_day - INTERVAL 1 MONTH AND days.event_day
),
judged AS (
    SELECT DISTINCT
        record_id, event_day, malicious,
        is_timely AND known IS NULL AND event_day IN (SELECT event_day FROM baselines) AS flagged
    FROM mail JOIN verdicts USING (record_id) LEFT JOIN baselines USING (event_day, key)
)
SELECT
    date_trunc('week', event_day)::DATE AS week_start,
    count(*) FILTER (flagged AND malicious) AS true_alerts,
    count(*) FILTER (flagged AND NOT malicious) AS false_alerts,
    count(*) FILTER (NOT flagged AND malicious) AS missed,
    count(*) FILTER (NOT flagged AND NOT malicious) AS quiet,
    true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
    true_alerts / nullif(true_alerts + missed, 0) AS alert_recall
FROM judged
GROUP BY week_start
