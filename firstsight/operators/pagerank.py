"""PageRank using power iteration, without a global aggregation between iterations.

Each iteration propagates rank along the edges and distributes the remainder, including the rank of dangling nodes,
evenly across all nodes as a teleport share. The final rank is therefore a sum over iterations: each teleport share
times the flow from propagating one unit per node through the remaining steps. The flows do not depend on the shares,
so several steps run as a single query in which Spark shuffles the edges only once.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, get, lit

from firstsight.functions.frames import collect_bounded, union_by_name
from firstsight.operators.joins import null_safe_join
from firstsight.scratch import materialize

STEPS_PER_QUERY = 4


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``rank`` of each ``node`` from distinct ``source``-``target`` edges, with uniform initial ranks."""
    source_weights = edges.groupBy("source").agg((damping / count("*")).alias("weight"))
    flows = _compute_flows(
        materialize(null_safe_join(edges, source_weights, ["source"]), "links"),
        iterations,
    )
    flow_totals = dict(
        collect_bounded(flows.groupBy("steps").agg(F.sum("flow")), "steps")
    )
    teleport_shares = (
        _compute_teleport_shares(flow_totals, iterations) if flow_totals else []
    )
    teleport_share = get(
        lit(teleport_shares).cast("array<double>"), iterations - col("steps")
    )
    return flows.groupBy("node").agg(F.sum(teleport_share * col("flow")).alias("rank"))


def _compute_flows(edges: DataFrame, iterations: int) -> DataFrame:
    """Compute the incoming ``flow`` per ``node`` and number of ``steps``, starting with one unit on every node."""
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    pending = [nodes.withColumns({"flow": lit(1.0), "steps": lit(0)})]
    current_flows, materialized = pending[0], []
    for step in range(1, iterations + 1):
        if len(pending) == STEPS_PER_QUERY:
            materialized.append(materialize(union_by_name(pending), "flows"))
            current_flows = materialized[-1].where(col("steps") == step - 1)
            pending = []
        contributions = null_safe_join(
            edges, current_flows.withColumnRenamed("node", "source"), ["source"]
        )
        inflows = contributions.groupBy(col("target").alias("node")).agg(
            expr("sum(flow * weight) AS flow")
        )
        current_flows = inflows.withColumn("steps", lit(step))
        pending.append(current_flows)
    return union_by_name([*materialized, materialize(union_by_name(pending), "flows")])


def _compute_teleport_shares(
    flow_totals: Mapping[int, float], iterations: int
) -> list[float]:
    """Compute the initial rank and each iteration's teleport share per node, so that ranks always sum to one."""
    shares = []
    for _ in range(iterations + 1):
        propagated_rank = sum(
            share * flow_totals.get(steps, 0.0)
            for steps, share in enumerate(reversed(shares), start=1)
        )
        shares.append((1 - propagated_rank) / flow_totals[0])
    return shares
