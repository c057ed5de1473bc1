"""Connected components on DataFrames, using large-star/small-star (Kiveris et al., 2014).

Each node's minimum neighbour is computed with an aggregate and a join instead of an adjacency
list. High-degree nodes are therefore partially aggregated before the first shuffle and split by
Spark's skew join handling after the second.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.runtime import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given edges between ``node`` and ``root``.

    The minimum node itself has no output row. Edge direction, duplicate edges and self-loops are
    ignored. Each iteration is checkpointed, and the iteration count is logarithmic in the diameter.
    """
    oriented_df = edges_df.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges_df = materialize(oriented_df.where("node <> root").distinct())
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def with_component(
    df: DataFrame, components_df: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the component root of ``node_col``, defaulting to the node itself."""
    roots_df = components_df.select(
        F.col("node").alias(node_col), F.col("root").alias(output_col)
    )
    return df.join(roots_df, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a per-key aggregate back to its source rows, which may be heavily skewed.

    Spark only splits a skewed join if both sides are shuffled for it. A freshly computed aggregate
    is already partitioned by its key, so it is checkpointed first to force that shuffle.
    """
    return df.join(materialize(summary_df), join_key, how)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Repoint each edge from its smaller endpoint to that endpoint's minimum neighbour, if lower."""
    min_neighbours_df = (
        edges_df.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    )
    return join_summary(edges_df, min_neighbours_df, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    rewired_df = join_summary(edges_df, min_neighbours_df, "node").select(
        F.explode(F.array("node", "root")), "lowest"
    )
    return rewired_df.toDF("node", "root").where("node <> root").distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether no node has multiple roots, or has a root while also being one."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (end, upper)")
    degrees_df = endpoints_df.groupBy("end").agg(
        F.sum("upper").alias("roots"), F.count("*").alias("links")
    )
    return degrees_df.where("roots > 0 AND links > 1").count() == 0
