-- uses: feeds
WITH crossing AS (
    SELECT
        *,
        lower(trim(regexp_extract(sender_address, '@([^@]*)$', 1), ' ')) AS from_domain,
        lower(trim(regexp_extract(recipient_address, '@([^@]*)$', 1), ' ')) AS to_domain,
        to_domain = 'quorvale.example' AS inbound
    FROM mail
    WHERE from_domain <> '' AND to_domain <> '' AND inbound <> (from_domain = 'quorvale.example')
)
SELECT
    if(inbound, from_domain, to_domain) AS outside_domain,
    min(ts) FILTER (is_today) AS ts,
    count(DISTINCT record_id) FILTER (is_today AND inbound) AS inbound_records,
    count(DISTINCT record_id) FILTER (is_today AND NOT inbound) AS outbound_records,
    count(DISTINCT lower(trim(if(inbound, recipient_address, sender_address), ' '))) FILTER (is_today)
        AS inside_addresses
FROM crossing
GROUP BY ALL
HAVING bool_or(is_today) AND NOT bool_or(in_baseline)
