"""Parse store configs: JSON documents nested as class > product > {database, tables > conditions}.

``realtime`` lists the event sources, ``month`` the monthly tables and ``write`` the anomaly tables.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    explode_outer,
    forall,
    lit,
    map_values,
    schema_of_variant,
    struct,
    transform_values,
    try_parse_json,
    when,
)

from firstsight.functions.frames import create_local_df
from firstsight.sources.files import DEFAULT_ENCODING, read_text_file
from firstsight.sources.schemas import CONTROL_SCHEMAS
from firstsight.sources.stores import read_table

REALTIME = "realtime"
MONTH = "month"
WRITE = "write"

# Product key in the month config for the monthly table shared by all products of a class.
SHARED_PRODUCT = "Universal"
# A database is registered as a Spark catalog under its name plus this suffix.
CATALOG_SUFFIX = "_read"

DOCUMENT_TYPE = "map<string, map<string, struct<database: variant, tables: map<string, map<string, variant>>>>>"


def read_config_files(
    spark: SparkSession, paths: Mapping[str, str], encoding: str = DEFAULT_ENCODING
) -> DataFrame:
    """Read each config file into one row of ``config_name`` and ``config_text``."""
    rows = [
        (name, read_text_file(spark, path, encoding).removeprefix("\ufeff"))
        for name, path in paths.items()
    ]
    return create_local_df(spark, rows, CONTROL_SCHEMAS["source_configs"])


def _is_string(value: Column) -> Column:
    return schema_of_variant(value) == "STRING"


def _parse_condition_values(condition: Column) -> Column:
    """Convert a string or list condition to an array. Return null for any other type."""
    return when(_is_string(condition), array(condition)).otherwise(
        condition.try_cast("array<variant>")
    )


def _is_well_formed(document: Column) -> Column:
    """Check the document's structure. Malformed parts parse as null, so the result is null or false for them."""

    def all_values_match(mapping: Column, predicate) -> Column:
        return forall(map_values(mapping), predicate)

    def are_valid_conditions(conditions: Column) -> Column:
        return all_values_match(
            conditions,
            lambda condition: forall(_parse_condition_values(condition), _is_string),
        )

    def is_valid_store(store: Column) -> Column:
        return _is_string(store["database"]) & all_values_match(
            store["tables"], are_valid_conditions
        )

    return all_values_match(
        document, lambda products: all_values_match(products, is_valid_store)
    )


def parse_table_configs(configs_df: DataFrame) -> DataFrame:
    """Return one row per config, class, product and table, skipping malformed documents.

    ``conditions`` maps a column to its ``comparison`` and ``allowed_values``. Connection details are not parsed.
    """
    document = try_parse_json("config_text").try_cast(DOCUMENT_TYPE)
    tables_df = (
        configs_df.select("config_name", document.alias("document"))
        .where(_is_well_formed(col("document")))
        .select("config_name", explode("document").alias("anomaly_class", "products"))
        .select("*", explode("products").alias("product", "store"))
        .select("*", explode("store.tables").alias("table_name", "conditions"))
    )
    conditions = transform_values(
        "conditions",
        lambda _, condition: struct(
            when(_is_string(condition), "equals").otherwise("in").alias("comparison"),
            _parse_condition_values(condition)
            .cast("array<string>")
            .alias("allowed_values"),
        ),
    )
    return tables_df.select(
        "config_name",
        "anomaly_class",
        "product",
        "table_name",
        conditions.alias("conditions"),
        col("store.database").cast("string").alias("database_name"),
    )


def source_config_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all configs as one row per table and condition. A table without conditions yields one row."""
    tables_df = parse_table_configs(read_table(spark, data_dir, "source_configs"))
    return tables_df.select(
        "*", explode_outer("conditions").alias("condition_column", "condition")
    ).select(
        "config_name",
        "anomaly_class",
        "product",
        "table_name",
        "condition_column",
        "condition.comparison",
        "condition.allowed_values",
        "database_name",
        concat("database_name", lit(CATALOG_SUFFIX)).alias("catalog_name"),
    )
