-- uses: rules
WITH month_rows AS (
    SELECT
        anomaly_class, product,
        [cells ->> name FOR name IN req_fields] AS carried, [cells ->> name FOR name IN key_fields] AS key
    FROM source_rows JOIN class_columns USING (anomaly_class) WHERE in_baseline
)
SELECT
    anomaly_class, product, count(key) AS source_rows, count(DISTINCT carried) AS carried_groups,
    count(DISTINCT key) AS key_groups, carried_groups / nullif(count(key), 0) AS carried_ratio
FROM (SELECT DISTINCT anomaly_class, product FROM sources JOIN rules USING (anomaly_class))
LEFT JOIN month_rows USING (anomaly_class, product)
GROUP BY anomaly_class, product
