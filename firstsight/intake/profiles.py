"""Data profiling for the columns that rules depend on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    isnull,
    length,
    lit,
    trim,
    when,
)

from firstsight.functions.frames import (
    drop_null_rows,
    create_local_df,
    build_string_schema,
)
from firstsight.functions.names import PLACEHOLDERS, normalize_text
from firstsight.plans.rulebook import Source, load_rulebook
from firstsight.plans.scans import SOURCE_KEY, scan_sources
from firstsight.sources.stores import FolderStore

ACTOR_COLUMNS = {
    "sender_address": ["mail_tracking"],
    "target_user_name": ["windows_logons", "unix_logons", "vpn_access"],
    "attacker_user_name": [
        "account_actions",
        "ou_changes",
        "group_actions",
        "group_member_actions",
    ],
}


def rule_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's key columns for the nulls, blanks and spelling variants that cause false novelty alerts."""
    rulebook = load_rulebook(spark, data_dir)
    field_key = [*SOURCE_KEY, "column_name"]

    def unpivot_key_columns(source: Source) -> DataFrame:
        return source.feed.rows(rulebook.store).unpivot(
            [], rulebook.key_columns(source.anomaly_class), "column_name", "value"
        )

    values = scan_sources(
        rulebook,
        rulebook.watched_sources,
        unpivot_key_columns,
        "column_name string, value string",
    )
    count_exprs = {
        "total_rows": F.sum("count"),
        "null_rows": F.sum(when(isnull("value"), col("count"))),
        "blank_rows": F.sum(when(trim("value").isin(*PLACEHOLDERS), col("count"))),
        "distinct_values": count("value"),
        "distinct_folded": count_distinct(normalize_text("value")),
    }
    profile = (
        values.groupBy(*field_key, "value")
        .count()
        .groupBy(field_key)
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.max(length("value")).alias("max_length")
        )
    )
    fields = [
        (*source.id, name)
        for source in rulebook.watched_sources
        for name in rulebook.key_columns(source.anomaly_class)
    ]
    return (
        create_local_df(spark, fields, build_string_schema(field_key))
        .join(profile, field_key, "left")
        .fillna(0, list(count_exprs))
    )


def approx_heavy_actors(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: all actors with at least ``share`` of a table's rows, and none with less than half of that.

    One frequent-items sketch per table avoids shuffling all actors. Its error is a small fraction of
    ``share``, so a threshold of ``0.75 * share`` satisfies both guarantees.
    """
    actor_exprs = [
        when(col("source_table").isin(tables), col(name))
        for name, tables in ACTOR_COLUMNS.items()
    ]
    actors = drop_null_rows(
        FolderStore(spark, data_dir)
        .all_events()
        .withColumn("actor", coalesce(*actor_exprs)),
        ["actor"],
    )
    top_k = round(2 / share)
    max_items_tracked = round(100 / share)
    table_stats = actors.groupBy("source_table").agg(
        call_function(
            "approx_top_k", col("actor"), lit(top_k), lit(max_items_tracked)
        ).alias("top"),
        count("*").alias("table_rows"),
    )
    top_actors = table_stats.select(
        "source_table", inline("top").alias("actor", "approx_rows"), "table_rows"
    )
    return top_actors.where(col("approx_rows") >= 0.75 * share * col("table_rows"))
