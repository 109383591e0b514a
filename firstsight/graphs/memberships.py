"""Group memberships, direct and inherited through nested groups."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, lit, max_by, struct, when

from firstsight.clock import DEFAULT_CLOCK, Period, RunClock, filter_by_periods
from firstsight.functions.frames import drop_null_rows, union_by_name
from firstsight.operators.joins import null_safe_join
from firstsight.operators.reach import transitive_closure
from firstsight.scratch import materialize
from firstsight.sources.feeds import Feed

MEMBERSHIP_CHANGES = Feed(
    "group_member_actions",
    {
        "operation": ["member_added", "member_removed"],
        "member_kind": ["account", "group"],
    },
)


def _is_member_at(as_of: datetime) -> Column:
    """Return an aggregate that is true if an edge's latest change up to ``as_of`` added the member."""
    sort_key = when(Period(end=as_of).holds(), struct("ts", "record_id"))
    return coalesce(max_by(col("operation") == "member_added", sort_key), lit(False))


def find_affected_accounts(
    account_edges: DataFrame, group_edges: DataFrame
) -> DataFrame:
    """Return each ``source`` in ``account_edges`` that can reach a newly added membership edge."""
    is_new = col("now") & ~col("before")
    reversed_edges = group_edges.where("now").select(
        col("target").alias("source"), col("source").alias("target")
    )
    # Use one synthetic root so the closure is the set of groups below the new edges rather than a set of pairs.
    seed_edges = (
        group_edges.where(is_new)
        .select(lit("").alias("source"), col("source").alias("target"))
        .distinct()
    )
    descendants = transitive_closure(reversed_edges, first_links=seed_edges).select(
        "target"
    )
    return union_by_name(
        [
            account_edges.where(is_new),
            account_edges.where("now").join(descendants, "target", "left_semi"),
        ]
    ).select("source")


def nested_group_new_access(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the group memberships each account has gained since midnight, with the shortest path length as ``depth``.

    Access can only be gained through an edge added today. The search therefore traverses back from those edges to the
    affected accounts, then forward from only those accounts, for the midnight and current snapshots together.
    """
    changes = drop_null_rows(
        MEMBERSHIP_CHANGES.read(spark, data_dir), ["group_name", "target_user_name"]
    )
    edges = (
        filter_by_periods(changes, Period(end=clock.run_time))
        .groupBy(
            "member_kind",
            col("target_user_name").alias("source"),
            col("group_name").alias("target"),
        )
        .agg(
            _is_member_at(clock.midnight).alias("before"),
            _is_member_at(clock.run_time).alias("now"),
        )
    )
    edges = materialize(edges.where(col("before") | col("now")), "memberships")

    def unpivot_snapshots(df: DataFrame) -> DataFrame:
        unpivoted = df.unpivot(["source", "target"], ["before", "now"], "at", "holds")
        return unpivoted.where("holds").select("at", "source", "target")

    account_edges, group_edges = (
        edges.where(col("member_kind") == kind) for kind in ("account", "group")
    )
    affected_edges = account_edges.join(
        find_affected_accounts(account_edges, group_edges), "source", "left_semi"
    )
    direct = materialize(
        unpivot_snapshots(affected_edges).toDF("at", "account", "target"), "affected"
    )
    direct_groups = direct.select("at", col("target").alias("source"))
    ancestors = transitive_closure(
        unpivot_snapshots(group_edges),
        ["at"],
        unpivot_snapshots(group_edges).join(
            direct_groups, direct_groups.columns, "left_semi"
        ),
    )
    inherited = null_safe_join(
        direct.withColumnRenamed("target", "source"), ancestors, ["at", "source"]
    )
    memberships = (
        union_by_name([direct.withColumn("depth", lit(0)), inherited])
        .groupBy("account", col("target").alias("group_name"))
        .agg(
            (F.min("depth") + 1).alias("depth"),
            bool_and(col("at") == "now").alias("gained"),
        )
    )
    return memberships.where("gained").drop("gained")
