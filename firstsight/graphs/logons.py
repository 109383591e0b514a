"""Graph analysis of new logons across accounts, hosts and network routes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from firstsight.clock import DEFAULT_CLOCK, RunClock, filter_by_periods
from firstsight.functions.frames import drop_null_rows
from firstsight.operators.components import connected_components
from firstsight.operators.joins import null_safe_join
from firstsight.operators.novelty import get_new_rows_today, get_new_keys_today
from firstsight.operators.pagerank import pagerank
from firstsight.operators.reach import temporal_reachability
from firstsight.scratch import materialize
from firstsight.settings import LOCAL_ADDRESSES
from firstsight.sources.feeds import ACCOUNT_HOST, WINDOWS_LOGONS

EDGE_COLUMNS = ["source", "target"]


def _read_remote_logons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read remote logons as edges from a ``source`` address to a ``target`` address."""
    logons = WINDOWS_LOGONS.read(spark, data_dir)
    edges = logons.withColumnsRenamed(
        {"attacker_address": "source", "target_address": "target"}
    )
    return drop_null_rows(edges, EDGE_COLUMNS).where(
        ~col("source").isin(*LOCAL_ADDRESSES)
    )


def anomaly_clusters(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Cluster today's new logon pairs by shared accounts and hosts so they can be investigated together.

    Each cluster is a connected component whose ID is its minimum account name.
    """
    logons = drop_null_rows(WINDOWS_LOGONS.read(spark, data_dir), ACCOUNT_HOST)
    pairs = materialize(
        get_new_keys_today(logons, ACCOUNT_HOST, clock).drop("ts"), "new-logons"
    )
    # Represent each host by its minimum account name, which connects its accounts without all pairwise edges.
    representatives = pairs.groupBy("device_host").agg(
        F.min("target_user_name").alias("target")
    )
    edges = null_safe_join(pairs, representatives, ["device_host"]).withColumnRenamed(
        "target_user_name", "source"
    )
    components = connected_components(edges).toDF("target_user_name", "cluster_id")

    members = null_safe_join(pairs, components, ["target_user_name"], "left")
    members = members.withColumn(
        "cluster_id", coalesce("cluster_id", "target_user_name")
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        count_distinct("target_user_name").alias("accounts"),
        count_distinct("device_host").alias("hosts"),
        count("*").alias("pairs"),
    )
    return null_safe_join(members, cluster_sizes, ["cluster_id"])


def lateral_movement_reach(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    max_pause: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return the addresses each account reached from each origin today via time-ordered hops on routes new to it."""
    logons = drop_null_rows(_read_remote_logons(spark, data_dir), ["target_user_name"])
    hops = get_new_rows_today(logons, ["target_user_name", *EDGE_COLUMNS], clock)
    reachability = temporal_reachability(hops, ["target_user_name"], max_pause)
    return reachability.withColumnsRenamed(
        {"origin": "origin_address", "node": "reached_address"}
    )


def new_host_importance(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return each address's PageRank in the baseline logon graph and the number of accounts new to it today."""
    logons = _read_remote_logons(spark, data_dir).where(
        ~col("target").isin(*LOCAL_ADDRESSES) & (col("source") != col("target"))
    )
    ranks = pagerank(
        filter_by_periods(logons, clock.baseline).select(EDGE_COLUMNS).distinct()
    ).toDF("address", "importance")
    new_account_counts = (
        get_new_keys_today(
            drop_null_rows(logons, ["target_user_name"]),
            ["target", "target_user_name"],
            clock,
        )
        .groupBy(col("target").alias("address"))
        .agg(count("*").alias("new_accounts"))
    )
    return ranks.join(new_account_counts, "address", "left").fillna({"new_accounts": 0})
