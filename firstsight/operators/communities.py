"""Community detection on a bipartite graph using modularity-maximising label propagation.

See Barber and Clark, "Detecting network communities by propagating labels under constraints", 2009. The two sides
are updated alternately: each node joins the community where its edge weight most exceeds the expected weight.
This correction prevents a single community from absorbing the rest. Each update is linear in the number of edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, xxhash64

from firstsight.operators.joins import null_safe_join
from firstsight.scratch import materialize


def detect_communities(
    edges: DataFrame, member_col: str, item_col: str, iterations: int = 3
) -> DataFrame:
    """Assign each member a ``community`` ID, given distinct member-item edges with a positive ``weight``.

    Integer weights keep the sums exact, which makes the result independent of row order.
    """
    edges = materialize(edges.select(member_col, item_col, "weight"), "links")
    strengths = {
        side: edges.groupBy(side).agg(F.sum("weight").alias("strength"))
        for side in (member_col, item_col)
    }
    total_weight = edges.select(F.sum("weight")).first()[0] or 1

    def propagate_labels(
        node_col: str, neighbour_col: str, labels: DataFrame
    ) -> DataFrame:
        shares = labels.groupBy("community").agg(
            (F.sum("strength") / total_weight).alias("share")
        )
        votes = (
            null_safe_join(edges, labels, [neighbour_col])
            .groupBy(node_col, "community")
            .agg(F.sum("weight").alias("votes"))
        )
        candidates = null_safe_join(
            null_safe_join(votes, shares, ["community"]),
            strengths[node_col],
            [node_col],
        )
        modularity_gain = col("votes") - col("strength") * col("share")
        best_community = max_by(
            "community", struct(modularity_gain, "community")
        ).alias("community")
        return materialize(
            candidates.groupBy(node_col, "strength").agg(best_community), "communities"
        )

    member_labels = propagate_labels(
        member_col,
        item_col,
        strengths[item_col].withColumn("community", xxhash64(item_col)),
    )
    for _ in range(iterations - 1):
        member_labels = propagate_labels(
            member_col, item_col, propagate_labels(item_col, member_col, member_labels)
        )
    return member_labels.drop("strength")
