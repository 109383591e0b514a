rule_cells AS (
    SELECT
        line_no,
        MAP {
            'duser': 'target_user_name', 'dhost': 'device_host', 'suser': 'attacker_user_name',
            'daddr': 'target_address', 'saddr': 'attacker_address'
        } AS aliases,
        [trim(cell, ' ') FOR cell IN regexp_extract_all(line_text || ';', '( *"(?:[^"]|"")*" *|[^;]*);', 1)] AS raw,
        [
            nullif(trim(if(regexp_full_match(cell, '"([^"]|"")*"'), replace(cell[2:-2], '""', '"'), cell), ' '), '')
            FOR cell IN raw
        ] AS cells
    FROM rule_lines
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
),
rule_lists AS (
    SELECT
        *,
        [coalesce(aliases[trim(item, ' ')], trim(item, ' ')) FOR item IN split(coalesce(cells[6], ''), ',')] AS keys,
        [coalesce(aliases[trim(item, ' ')], trim(item, ' ')) FOR item IN split(coalesce(cells[8], ''), ',')] AS carried
    FROM rule_cells
),
parsed_rules AS (
    SELECT
        line_no,
        cells[1] AS anomaly_class,
        cells[2] AS anomaly_code,
        cells[3] AS rule_name,
        cells[4] AS description,
        cells[5] AS rule_type,
        list_filter(keys, lambda item, place: item <> '' AND list_position(keys, item) = place) AS key_fields,
        coalesce(aliases[cells[7]], cells[7]) AS target_field,
        list_filter(carried, lambda item, place: item <> '' AND list_position(carried, item) = place) AS req_fields,
        cells[9] AS write_database,
        cells[10] AS write_table,
        CASE WHEN regexp_full_match(cells[11], '[0-9]{1,9}') THEN cells[11]::INTEGER END AS threshold,
        len(cells) AS cell_count
    FROM rule_lists
)
