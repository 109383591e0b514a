-- uses: feeds
WITH times AS (
    SELECT *, coalesce(lag(ts) OVER (PARTITION BY key ORDER BY ts) < ts - INTERVAL 1 MONTH, true) AS opens
    FROM (SELECT key, ts, count(DISTINCT record_id) AS records FROM mail GROUP BY ALL)
),
spells AS (
    SELECT key, spell_no, min(ts) AS first_occurrence, max(ts) AS last_occurrence, sum(records)::BIGINT AS records
    FROM (SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY key ORDER BY ts))::INTEGER AS spell_no FROM times)
    GROUP BY ALL
)
SELECT
    key[1] AS sender_address, key[2] AS recipient_address, * EXCLUDE (key),
    lead(first_occurrence) OVER (PARTITION BY key ORDER BY spell_no) AS next_spell_at
FROM spells
