"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected components in MapReduce and beyond", 2014. The edge count never grows, and
a path of length n converges in about log n iterations rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from firstsight.functions.frames import union_by_name
from firstsight.operators.joins import null_safe_join
from firstsight.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected ``source``-``target`` edges to its ``component``.

    A component is identified by its smallest node, which has no output row of its own.
    """
    oriented = input_edges.select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    edges = materialize(
        oriented.where(col("high") != col("low")).distinct(), "components"
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "components")
    return edges.toDF("node", "component")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return (
        null_safe_join(edges, min_neighbours, ["low"], "left")
        .select("high", coalesce("lowest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = null_safe_join(edges, _get_min_neighbours(edges), ["high"])
    return joined.select(
        child_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf with a single edge to a centre."""
    endpoints = union_by_name(
        edges.select(col(end).alias("node"), lit(end).alias("end"))
        for end in ("high", "low")
    )
    is_unconverged = (count("*") > 1) & bool_or(col("end") == "high")
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
