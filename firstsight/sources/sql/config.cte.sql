config AS (
    SELECT
        config_name,
        classes.key AS anomaly_class,
        products.key AS product,
        listed.key AS table_name,
        conditions.key AS condition_column,
        CASE json_type(conditions.value) WHEN 'ARRAY' THEN 'in' WHEN 'VARCHAR' THEN 'equals' END AS comparison,
        CASE comparison
            WHEN 'in' THEN (conditions.value ->> '$[*]') WHEN 'equals' THEN [conditions.value ->> '$']
        END AS allowed_values,
        products.value ->> 'database' AS database_name
    FROM (SELECT * FROM source_configs WHERE json_valid(config_text))
    JOIN LATERAL json_each(config_text) AS classes ON true
    JOIN LATERAL json_each(classes.value) AS products ON true
    JOIN LATERAL json_each(products.value, '$.tables') AS listed ON true
    LEFT JOIN LATERAL json_each(listed.value) AS conditions ON true
)
