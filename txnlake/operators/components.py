"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.operators.joins import lookup_join
from txnlake.scratch import SizedDataFrame, materialize_with_metrics

_BYTES_PER_EDGE = 40


def _with_min_neighbour(
    edges_df: DataFrame, edge_count: int, node_col: str, other_node_col: str
) -> DataFrame:
    """Add `lowest`: the minimum lower-numbered neighbour of the node in `node_col`, or null if it has none."""
    min_neighbours_df = edges_df.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )
    return lookup_join(
        edges_df,
        SizedDataFrame(min_neighbours_df, edge_count * _BYTES_PER_EDGE),
        [node_col],
        [other_node_col],
    )


def _contract_stars(edges_df: DataFrame, edge_count: int) -> DataFrame:
    """Run one large-star and one small-star step. `moved` flags the edges changed by either step."""
    large_star_df = _with_min_neighbour(edges_df, edge_count, "low", "high").select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )
    is_non_min_edge = F.col("low") != F.col("lowest")
    small_star_df = _with_min_neighbour(
        large_star_df, edge_count, "high", "low"
    ).select(
        F.when(is_non_min_edge, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("lowest").alias("low"),
        (F.col("moved") | is_non_min_edge).alias("moved"),
    )
    return small_star_df.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def connected_components(pairs_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each connected `node` with its `component`, the smallest node ID reachable from it.

    Node IDs are numeric. The smallest node of each component has no row in the output.
    """
    edges_df = (
        pairs_df.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
            F.lit(True).alias("moved"),
        )
        .distinct()
    )
    while True:
        edges_df, metrics = materialize_with_metrics(
            edges_df, links=F.count("*"), moved=F.count_if("moved")
        )
        if metrics["moved"] == 0:
            return edges_df.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )
        edges_df = _contract_stars(edges_df, metrics["links"])
