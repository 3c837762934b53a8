"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and even a long chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Apply one large-star and one small-star step to edges directed from ``high`` to ``low``."""
    parents = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("parent")
    )
    large_star_edges = lookup_join(edges, parents, "low", "left").select(
        "high", F.coalesce("parent", "low").alias("low")
    )
    min_neighbors = large_star_edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(large_star_edges, min_neighbors, "high", profile=edges)
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("points") == 1) & (F.col("degree") > 1)).isEmpty()


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the lowest node in its component."""
    edges = materialize(
        df.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_contract_edges(edges))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
