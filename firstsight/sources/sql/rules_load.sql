-- uses: parsed_rules
SELECT * EXCLUDE (cell_count) FROM parsed_rules
