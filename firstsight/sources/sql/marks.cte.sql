marks AS (
    SELECT database_name, source_table, make_timestamp(epoch_us(max(instant))) + INTERVAL 3 HOUR AS mark
    FROM (
        SELECT *, try_cast(if(json_valid(file_text), file_text, '{}') ->> 'last_occurrence' AS TIMESTAMPTZ) AS instant
        FROM saved_marks
    )
    GROUP BY ALL
)
