"""Dry-run reports that validate a rule file and summarize its planned scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count_distinct,
    flatten,
    isnull,
    sort_array,
    struct,
)

from firstsight.functions.keys import map_lookup, deterministic_id
from firstsight.plans.rulebook import load_sources
from firstsight.plans.scans import list_sources
from firstsight.scratch import materialize, make_scratch_path
from firstsight.sinks.tables import AppendTable
from firstsight.sources.stores import read_table

REJECTED_SCHEMA = "rejection_id string, line_no bigint, line_text string, anomaly_code string, problem string"


def quarantine_rejected(
    validation_results: DataFrame, rule_lines: DataFrame, path: str
) -> None:
    """Append each rejected line's original text and validation error to the quarantine table. Reruns are idempotent."""
    rejected = validation_results.where(col("problem").isNotNull()).join(
        rule_lines, "line_no"
    )
    rejected_with_ids = rejected.withColumn(
        "rejection_id", deterministic_id("line_no", "line_text", "problem")
    )
    AppendTable(validation_results.sparkSession, path, REJECTED_SCHEMA).append_new(
        rejected_with_ids, ["rejection_id"]
    )


def rules_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each rule's kind and first validation error, if any, and write rejected lines to a quarantine table."""
    rule_lines = read_table(spark, data_dir, "rule_lines")
    validation_results = (
        load_sources(spark, data_dir)
        .check(rule_lines)
        .select("line_no", "anomaly_code", "rule_kind", "problem")
    )
    validation_results = materialize(validation_results, "checked-rules")
    quarantine_rejected(
        validation_results,
        rule_lines,
        output or make_scratch_path(spark, "rejected-rules"),
    )
    return validation_results


def class_field_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules, columns and tables covered by each event class's shared scan."""
    rulebook = load_sources(spark, data_dir)
    valid_rules = rulebook.check(read_table(spark, data_dir, "rule_lines")).where(
        isnull("problem")
    )
    rules_by_class = valid_rules.groupBy("anomaly_class").agg(
        sort_array(collect_list(struct("line_no", "anomaly_code")))[
            "anomaly_code"
        ].alias("rule_codes"),
        *[
            sort_array(array_distinct(flatten(collect_set(fields_col)))).alias(
                fields_col
            )
            for fields_col in ("key_fields", "req_fields")
        ],
    )
    sources_by_class = (
        list_sources(rulebook)
        .groupBy("anomaly_class")
        .agg(
            sort_array(collect_set("source_table")).alias("source_tables"),
            count_distinct("product").alias("products"),
        )
    )
    month_table = map_lookup(rulebook.month_tables, col("anomaly_class"))
    return rules_by_class.join(sources_by_class, "anomaly_class").withColumn(
        "month_table", month_table
    )
