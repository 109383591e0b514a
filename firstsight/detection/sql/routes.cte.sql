-- uses: rules
routes AS (
    SELECT DISTINCT
        anomaly_code, product,
        coalesce(w.database_name || '.' || w.table_name, write_database || '.' || write_table, 'unrouted')
            AS destination
    FROM rules
    JOIN sources USING (anomaly_class)
    LEFT JOIN (FROM config WHERE config_name = 'write') AS w USING (anomaly_class, product)
)
