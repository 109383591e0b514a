"""Test parsing and validation of rule files and source configurations."""

import pytest
from pyspark.sql.functions import lit

from firstsight.functions.frames import create_local_df
from firstsight.plans.reports import rules_validate
from firstsight.plans.rulebook import UNROUTED, load_rulebook
from firstsight.plans.validation import AGGREGATE, LISTLIKE
from firstsight.sources.configs import source_config_load
from firstsight.sources.feeds import ACCOUNT_HOST, MAIL, Feed
from firstsight.sources.rules import parse_rules, read_rule_file, rules_load
from firstsight.sources.schemas import CONTROL_SCHEMAS, EVENT_SCHEMAS
from firstsight.sources.stores import table_path
from tests.compare import sort_rows, collect_rows
from tests.tables import RULE_HEADER, logon, make_product_config

SOURCES = {
    "Logons": {
        "Both": make_product_config(
            "events", windows_logons={}, unix_logons={"event_class_id": "USER_AUTH"}
        )
    },
    "Mail": {"Hub": make_product_config("events", mail_tracking={})},
    "Doors": {"Reader": make_product_config("events", door_swipes={})},
}
EXPECTED_ERRORS_BY_RULE = {
    "Logons;A;Name;;СПИСОЧНАЯ;duser,dhost;target_user_name;dhost,duser,saddr;;;": None,
    "Logons;B;Name;;listlike;duser": "cell_count",
    "Logons;C;Name;;listlike;duser;duser;duser;;;;": "cell_count",
    "Logons;D;Name;;listlike; , ;duser;duser;;;": "missing_value",
    "Logons;B;Name;;listlike;duser;duser;duser;;;": "repeated_code",
    "Logons;E;Name;;seasonal;duser;duser;duser;;;": "unknown_type",
    "Logons;F;Name;;listlike;duser;dhost;duser,dhost;;;": "target_not_in_fields",
    "Logons;G;Name;;listlike;duser,dhost;duser;duser;;;": "fields_not_carried",
    "Doors;H;Name;;listlike;duser;duser;duser;;;": "no_source",
    "Logons;I;Name;;listlike;duser;duser;duser,outcome;;;": "unknown_column",
    "Logons;J;Name;;listlike;DEVICE_HOST;DEVICE_HOST;DEVICE_HOST;;;": "unknown_column",
    "Mail;K;Name;;listlike;event_id;event_id;event_id,total_bytes;;;": "unknown_column",
    "Mail;L;Name;;aggregate;event_id;event_id;event_id;;;00": "bad_threshold",
    "Mail;M;Name;;aggregate;event_id;event_id;event_id;;;1234567890": "bad_threshold",
    "Mail;N;Name;;Match_DF_to_anomaly_aggregate;event_id;event_id;event_id;found;mail;7": None,
}


def test_cells_are_unquoted_and_trimmed_and_aliases_are_resolved(spark, site):
    line = ' Logons ;L1; "a; ""b""" ;;ListLike; duser,,dhost,target_user_name ;suser;DUSER;;t; 12 ;extra'
    site.configure(["   ", line])
    assert collect_rows(rules_load(spark, site.path)) == [
        (
            3,
            "Logons",
            "L1",
            'a; "b"',
            None,
            "ListLike",
            ACCOUNT_HOST,
            "attacker_user_name",
            ["DUSER"],
            None,
            "t",
            12,
        )
    ]


def test_validation_reports_first_error_per_line_and_quarantines_idempotently(
    spark, site, output
):
    site.configure(list(EXPECTED_ERRORS_BY_RULE), realtime=SOURCES).completed()
    for _ in range(2):
        validation_df = rules_validate(spark, site.path, output)
    assert [row.problem for row in validation_df.orderBy("line_no").collect()] == list(
        EXPECTED_ERRORS_BY_RULE.values()
    )
    expected_quarantined = sort_rows(
        (line, error) for line, error in EXPECTED_ERRORS_BY_RULE.items() if error
    )
    assert (
        collect_rows(spark.read.parquet(output), "line_text", "problem")
        == expected_quarantined
    )


def test_rejects_column_reserved_by_month_tables(spark, site):
    rules = [
        f"Mail;{column};Name;;listlike;{column};{column};{column};;;"
        for column in ("uuid", "subject")
    ]
    site.configure(rules, realtime={"Mail": SOURCES["Mail"]})
    mail_df = create_local_df(spark, [], EVENT_SCHEMAS[MAIL.table]).withColumns(
        {"uuid": lit(""), "subject": lit("")}
    )
    mail_df.write.parquet(table_path(site.path, MAIL.table))
    errors = collect_rows(rules_validate(spark, site.path), "anomaly_code", "problem")
    assert errors == [("subject", None), ("uuid", "unknown_column")]


def test_rulebook_loads_valid_rules_and_resolves_destinations(spark, site):
    write_config = {"Logons": {"Both": make_product_config("alerts", logons={})}}
    rulebook = load_rulebook(
        spark,
        site.configure(
            list(EXPECTED_ERRORS_BY_RULE), realtime=SOURCES, write=write_config
        )
        .completed()
        .path,
    )
    logon_rule, mail_rule = rulebook.rules
    assert (logon_rule.kind, logon_rule.context_fields) == (
        LISTLIKE,
        ["attacker_address"],
    )
    assert (mail_rule.kind, mail_rule.threshold) == (AGGREGATE, 7)
    assert rulebook.carried_columns("Logons") == [
        "attacker_address",
        "device_host",
        "target_user_name",
    ]
    assert rulebook.destination(logon_rule, "Both") == "alerts.logons"
    assert rulebook.destination(mail_rule, "Hub") == "found.mail"
    assert rulebook.destination(logon_rule, "Other") == UNROUTED


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_rule_file_allows_bom_crlf_and_missing_threshold_column(
    spark, tmp_path, encoding
):
    path = tmp_path / "rules.csv"
    lines = [
        RULE_HEADER.removesuffix(";threshold"),
        "Mail;M1;Новый;;Списочная;duser;duser;duser;found;mail",
        "",
    ]
    path.write_bytes("\r\n".join(lines).encode(encoding))
    rules_df = parse_rules(read_rule_file(spark, str(path))).where("fits_header")
    assert collect_rows(
        rules_df, "line_no", "anomaly_class", "rule_name", "threshold"
    ) == [(2, "Mail", "Новый", None)]


def test_header_determines_column_mapping(spark):
    lines = enumerate(
        [
            "\ufefftreshold; owner ;;site_anomaly_code;fields",
            "3;ann;;M1;duser",
            "3;ann",
        ],
        start=1,
    )
    rules_df = parse_rules(create_local_df(spark, lines, CONTROL_SCHEMAS["rule_lines"]))
    assert collect_rows(
        rules_df, "anomaly_code", "key_fields", "threshold", "rule_name", "fits_header"
    ) == [
        ("M1", ["target_user_name"], 3, None, True),
        (None, [], 3, None, False),
    ]


def test_configuration_is_flattened_without_connection_details(spark, site):
    product_config = make_product_config(
        "events", a={"one": "it's", "many": ["z", "a"], "single": ["x"]}, b={}
    )
    config_df = source_config_load(
        spark, site.configure([], realtime={"Class": {"Product": product_config}}).path
    )
    assert collect_rows(
        config_df,
        "table_name",
        "condition_column",
        "comparison",
        "allowed_values",
        "catalog_name",
    ) == [
        ("a", "many", "in", ["z", "a"], "events_read"),
        ("a", "one", "equals", ["it's"], "events_read"),
        ("a", "single", "in", ["x"], "events_read"),
        ("b", None, None, None, "events_read"),
    ]
    assert product_config["host"] not in repr(config_df.collect())


def test_malformed_configuration_is_treated_as_empty(spark, site):
    # Synthetic test data; all but the last document are intentionally malformed.
    documents = {
        "cut_off": '{"Class": {"Product": {"database": "d", "tables": {"t": {}',
        "array": "[]",
        "flat": {"Class": "Product"},
        "listed_tables": {"Class": {"Product": {"database": "d", "tables": ["t"]}}},
        "number": {"Class": {"Product": make_product_config("d", t={"column": 1})}},
        "nested": {
            "Class": {"Product": make_product_config("d", t={"column": {"a": "b"}})}
        },
        "sound": {"Class": {"Product": make_product_config("d", t={})}},
    }
    assert collect_rows(
        source_config_load(spark, site.configure([], **documents).path), "config_name"
    ) == [("sound",)]


@pytest.mark.parametrize(
    ("conditions", "hosts"),
    [
        ({}, ["h1", "h2", "h3", "h4"]),
        ({"target_user_name": ["o'neil"]}, ["h2"]),
        ({"target_user_name": ["ann", "o'neil"]}, ["h1", "h2"]),
        ({"target_user_name": ["ann", "o'neil"], "device_host": ["h1", "h3"]}, ["h1"]),
        ({"target_user_name": []}, []),
        ({"no_such_column": ["ann"]}, []),
    ],
)
def test_feed_returns_rows_exactly_matching_all_conditions(
    spark, site, conditions, hosts
):
    accounts_by_host = {"h1": "ann", "h2": "o'neil", "h3": "ANN", "h4": None}
    site.add(
        "windows_logons",
        [logon("08:00", account, host) for host, account in accounts_by_host.items()],
    )
    filtered_df = Feed("windows_logons", conditions).read(spark, site.path)
    assert sorted(row.device_host for row in filtered_df.collect()) == hosts
