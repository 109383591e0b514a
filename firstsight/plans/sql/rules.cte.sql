-- uses: parsed_rules, sources
checked_rules AS (
    SELECT
        *,
        CASE
            WHEN lower(rule_type) IN ('списочная', 'listlike', 'match_df_to_anomaly_listlike') THEN 'listlike'
            WHEN lower(rule_type) IN ('aggregate', 'match_df_to_anomaly_aggregate') THEN 'aggregate'
        END AS rule_kind,
        CASE
            WHEN cell_count <> 11 THEN 'cell_count'
            WHEN (anomaly_class || anomaly_code || rule_name || rule_type || target_field) IS NULL
                OR len(key_fields) = 0 OR len(req_fields) = 0 THEN 'missing_value'
            WHEN row_number() OVER (PARTITION BY anomaly_code ORDER BY line_no) > 1 THEN 'repeated_code'
            WHEN rule_kind IS NULL THEN 'unknown_type'
            WHEN NOT list_contains(key_fields, target_field) THEN 'target_not_in_fields'
            WHEN NOT list_has_all(req_fields, key_fields) THEN 'fields_not_carried'
            WHEN column_lists IS NULL THEN 'no_source'
            WHEN len([1 FOR names IN column_lists IF NOT list_has_all(names, req_fields)]) > 0 THEN 'unknown_column'
            WHEN rule_kind = 'aggregate' AND coalesce(threshold, 0) = 0 THEN 'bad_threshold'
        END AS problem
    FROM parsed_rules
    LEFT JOIN (SELECT anomaly_class, list(usable_columns) AS column_lists FROM sources GROUP BY ALL)
        USING (anomaly_class)
),
rules AS (SELECT * FROM checked_rules WHERE problem IS NULL),
class_columns AS (
    SELECT
        anomaly_class,
        list(anomaly_code ORDER BY line_no) AS rule_codes,
        list_sort(list_distinct(flatten(list(key_fields)))) AS key_fields,
        list_sort(list_distinct(flatten(list(req_fields)))) AS req_fields
    FROM rules GROUP BY ALL
),
rule_rows AS (
    SELECT
        source_rows.* EXCLUDE (cells), anomaly_code, rule_name AS anomaly, rule_kind, threshold, target_field,
        [cells ->> name FOR name IN key_fields] AS key_values,
        [cells ->> name FOR name IN req_fields IF NOT list_contains(key_fields, name)] AS context_values,
        cells ->> target_field AS target_value
    FROM source_rows JOIN rules USING (anomaly_class)
),
-- The rows of never-seen rules whose key the product's baseline lacks, if the product has a baseline.
unknown_rows AS (
    SELECT *
    FROM rule_rows
    WHERE rule_kind = 'listlike'
    QUALIFY bool_or(in_baseline) OVER (PARTITION BY anomaly_code, product)
        AND NOT bool_or(in_baseline) OVER (PARTITION BY anomaly_code, product, key_values)
),
todays_anomalies AS (
    SELECT anomaly_class, anomaly_code, product, key_values, target_field, target_value, min(ts) AS ts
    FROM unknown_rows WHERE is_today GROUP BY ALL
)
