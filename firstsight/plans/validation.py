"""Validate rules against the configuration and source schemas before any events are read."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    isnull,
    lit,
    lower,
    size,
    when,
)

from firstsight.functions.keys import any_of, map_lookup

LISTLIKE = "listlike"
AGGREGATE = "aggregate"

# Maps each accepted rule type alias (lowercase) to its rule kind.
KIND_BY_TYPE = {
    "списочная": LISTLIKE,
    "listlike": LISTLIKE,
    "match_df_to_anomaly_listlike": LISTLIKE,
    "aggregate": AGGREGATE,
    "match_df_to_anomaly_aggregate": AGGREGATE,
}

REQUIRED_CELLS = (
    "anomaly_class",
    "anomaly_code",
    "rule_name",
    "rule_type",
    "target_field",
)
REQUIRED_LISTS = ("key_fields", "req_fields")

# Month tables store rule columns alongside these, so a rule using one would cause a name collision.
RESERVED_COLUMNS = {
    "anomaly_class",
    "product",
    "source_table",
    "database_name",
    "first_occurrence",
    "last_occurrence",
    "uuid",
    "sources_id",
    "built_at",
    "month_start",
    "build",
    "version",
}


def _has_disallowed_names(names: Column | str, allowed: Column | str) -> Column:
    return size(array_except(names, allowed)) > 0


def check_rules(
    rules_df: DataFrame, string_columns_by_class: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add ``rule_kind`` and ``problem`` (the first failed check, or null if valid) to the parsed rules.

    ``string_columns_by_class`` maps each class that has a source to the string columns common to all its sources.
    """
    allowed_columns = map_lookup(
        string_columns_by_class, col("anomaly_class"), "array<string>"
    )
    missing_checks = [isnull(name) for name in REQUIRED_CELLS] + [
        size(name) == 0 for name in REQUIRED_LISTS
    ]
    error_conditions = {
        "cell_count": ~col("fits_header"),
        "missing_value": any_of(missing_checks),
        "repeated_code": col("line_no")
        > F.min("line_no").over(Window.partitionBy("anomaly_code")),
        "unknown_type": isnull("rule_kind"),
        "target_not_in_fields": _has_disallowed_names(
            array("target_field"), "key_fields"
        ),
        "fields_not_carried": _has_disallowed_names("key_fields", "req_fields"),
        "no_source": allowed_columns.isNull(),
        "unknown_column": _has_disallowed_names("req_fields", allowed_columns),
        "bad_threshold": (col("rule_kind") == AGGREGATE)
        & (coalesce("threshold", lit(0)) == 0),
    }
    return rules_df.withColumn(
        "rule_kind", map_lookup(KIND_BY_TYPE, lower("rule_type"))
    ).withColumn(
        "problem",
        coalesce(
            *[when(condition, name) for name, condition in error_conditions.items()]
        ),
    )
