"""Cluster accounts into peer groups by host usage, and predict the hosts each account is likely to use next."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log,
    row_number,
    sequence,
    try_divide,
)

from firstsight.clock import DEFAULT_CLOCK, TICK, Period, RunClock, filter_by_periods
from firstsight.folders import child_path
from firstsight.functions.frames import drop_null_rows, union_by_name
from firstsight.operators.communities import detect_communities
from firstsight.operators.joins import null_safe_join, with_match_flag
from firstsight.operators.ranking import with_group_row_number
from firstsight.scratch import materialize, make_scratch_path
from firstsight.sinks.tables import write_and_reload
from firstsight.sources.feeds import ACCOUNT_HOST, WINDOWS_LOGONS

ACCOUNT, HOST = ACCOUNT_HOST
WEIGHT_SCALE = 100
# Weight of the company-wide prior, expressed as an equivalent number of peers.
COMPANY_PRIOR_WEIGHT = 10
PAGE_SIZE = 16


def _get_account_host_pairs(logons: DataFrame, period: Period) -> DataFrame:
    return (
        filter_by_periods(drop_null_rows(logons, ACCOUNT_HOST), period)
        .select(ACCOUNT_HOST)
        .distinct()
    )


def learn_peer_groups(usage: DataFrame) -> DataFrame:
    """Return each account's number of ``hosts`` and its ``peer_group``, given materialized distinct account-host pairs.

    A host is most informative when it is neither private nor used by everyone, and an account that uses nearly
    every host carries little signal. Edges are weighted accordingly.
    """
    by_account = usage.groupBy(ACCOUNT).agg(count("*").alias("hosts"))
    by_host = usage.groupBy(HOST).agg(count("*").alias("accounts"))
    num_accounts, num_hosts = usage.select(
        count_distinct(ACCOUNT), count_distinct(HOST)
    ).first()
    host_weight = log("accounts") * log((num_accounts + 1) / col("accounts"))
    account_weight = log((num_hosts + 1) / col("hosts"))
    weight = floor(WEIGHT_SCALE * host_weight * account_weight) + 1
    edges = null_safe_join(
        null_safe_join(usage, by_account, [ACCOUNT]), by_host, [HOST]
    ).withColumn("weight", weight)
    return by_account.join(
        detect_communities(edges, ACCOUNT, HOST), ACCOUNT
    ).withColumnRenamed("community", "peer_group")


def peer_group_model(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
    min_hosts: int = 3,
) -> DataFrame:
    """Learn and save the peer group of each account that used at least ``min_hosts`` hosts in the baseline period."""
    usage = materialize(
        _get_account_host_pairs(WINDOWS_LOGONS.read(spark, data_dir), clock.baseline),
        "usage",
    )
    eligible_accounts = learn_peer_groups(usage).where(col("hosts") >= min_hosts)
    return write_and_reload(
        eligible_accounts, output or make_scratch_path(spark, "peer-groups")
    )


def rank_hosts(usage: DataFrame, members: DataFrame) -> DataFrame:
    """Return each peer group's hosts with ``score`` and ``position``. The null group holds the company-wide ranking.

    A host's score is its user count in the group plus its share of all accounts times ``COMPANY_PRIOR_WEIGHT``.
    """
    prior_score = COMPANY_PRIOR_WEIGHT * count("*") / max(members.count(), 1)
    company_scores = usage.groupBy(HOST).agg(prior_score.alias("score"))
    peer_counts = (
        null_safe_join(usage, members, [ACCOUNT]).groupBy("peer_group", HOST).count()
    )
    group_scores = (
        null_safe_join(peer_counts, company_scores, [HOST])
        .withColumn("score", col("count") + col("score"))
        .drop("count")
    )
    return with_group_row_number(
        union_by_name([group_scores, company_scores]),
        ["peer_group"],
        [desc("score"), HOST],
        "position",
    )


def recommend_hosts(
    usage: DataFrame, members: DataFrame, rankings: DataFrame, top: int
) -> DataFrame:
    """Return each account's ``top`` highest-scoring unused hosts, without scoring every account-host pair.

    If an account used n hosts, its best unused hosts are among the first n + ``top`` of its group ranking and of
    the company-wide ranking, so joining only those pages gives an exact result.
    """
    last_page = floor((col("hosts") + top - 1) / PAGE_SIZE)
    account_pages = members.select(
        ACCOUNT, "hosts", explode(array("peer_group", lit(None))).alias("peer_group")
    )
    account_pages = account_pages.withColumn(
        "page", explode(sequence(lit(0), last_page))
    )
    paged_rankings = rankings.withColumn(
        "page", floor((col("position") - 1) / PAGE_SIZE)
    )
    scored = (
        null_safe_join(account_pages, paged_rankings, ["peer_group", "page"])
        .groupBy(ACCOUNT_HOST)
        .agg(F.max("score").alias("score"))
    )
    # Spark applies the limit within each task before it shuffles for this window.
    rank_window = Window.partitionBy(ACCOUNT).orderBy(desc("score"), HOST)
    ranked = scored.join(usage, ACCOUNT_HOST, "left_anti").withColumn(
        "host_rank", row_number().over(rank_window)
    )
    return ranked.where(col("host_rank") <= top).select(
        ACCOUNT, "host_rank", HOST, "score"
    )


def compute_recall(
    predictions: DataFrame, train_usage: DataFrame, test_usage: DataFrame
) -> DataFrame:
    """Return one row with the recall of ``predictions`` on new test pairs whose account and host are both known."""
    test_pairs = test_usage.join(train_usage, ACCOUNT_HOST, "left_anti")
    for join_key in ACCOUNT_HOST:
        test_pairs = null_safe_join(
            test_pairs, train_usage.select(join_key).distinct(), [join_key], "left_semi"
        )
    return with_match_flag(test_pairs, predictions, ACCOUNT_HOST, "found").select(
        count("*").alias("test_pairs"),
        count_if("found").alias("found"),
        try_divide(count_if("found"), count("*")).alias("share_found"),
    )


def expected_hosts_model(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    output: str | None = None,
    top: int = 10,
) -> DataFrame:
    """Predict the unused hosts each account is most likely to use next, so those first logons can be deprioritized.

    The model, its predictions and their evaluation metrics on post-baseline logons are saved under ``output``.
    """
    logons = WINDOWS_LOGONS.read(spark, data_dir)
    output = output or make_scratch_path(spark, "expected-hosts")
    usage = materialize(_get_account_host_pairs(logons, clock.baseline), "usage")
    members = write_and_reload(
        learn_peer_groups(usage), child_path(output, "model_members")
    )
    rankings = write_and_reload(
        rank_hosts(usage, members), child_path(output, "model_rankings")
    )
    predictions = write_and_reload(
        recommend_hosts(usage, members, rankings, top), child_path(output, "expected")
    )
    test_usage = _get_account_host_pairs(logons, Period(clock.baseline.end + TICK))
    write_and_reload(
        compute_recall(predictions, usage, test_usage), child_path(output, "quality")
    )
    return predictions
