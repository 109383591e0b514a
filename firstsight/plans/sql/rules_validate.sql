-- uses: rules
SELECT line_no, anomaly_code, rule_kind, problem FROM checked_rules
