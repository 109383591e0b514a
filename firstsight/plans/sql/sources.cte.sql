-- uses: events, config
text_columns AS (
    SELECT table_name AS source_table, list(column_name) AS names
    FROM information_schema.columns
    WHERE data_type = 'VARCHAR' AND table_name IN (
        'mail_tracking', 'windows_logons', 'unix_logons', 'vpn_access',
        'account_actions', 'ou_changes', 'group_actions', 'group_member_actions'
    )
    GROUP BY ALL
),
sources AS (
    SELECT
        anomaly_class, product, source_table, database_name, names AS usable_columns,
        coalesce(list({name: condition_column, allowed: allowed_values}) FILTER (comparison IS NOT NULL), []) AS tests
    FROM config JOIN text_columns ON source_table = table_name
    WHERE config_name = 'realtime'
    GROUP BY ALL
),
month_tables AS (
    SELECT DISTINCT anomaly_class, database_name || '.' || table_name AS month_table
    FROM config WHERE config_name = 'month' AND product = 'Universal'
),
-- Each row once per source of its table. `cells` gives access to a column by name.
offered_rows AS (
    SELECT
        anomaly_class, product, database_name, e.*,
        len([1 FOR test IN tests IF list_contains(test.allowed, cells ->> test.name) IS NOT TRUE]) = 0 AS passes
    FROM sources JOIN (SELECT *, to_json(events) AS cells FROM events) AS e USING (source_table)
),
source_rows AS (SELECT * FROM offered_rows WHERE passes)
