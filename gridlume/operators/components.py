"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter, and the number
of edges never grows. Neighbourhoods are only ever aggregated, so high-degree nodes are not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, when

from gridlume.functions.rows import explode_variants
from gridlume.operators.skew import with_group_aggregates
from gridlume.runtime import materialized


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    node, root = col("node"), col("root")
    return edges.select(
        explode_variants(
            [{"centre": node, "neighbour": root}, {"centre": root, "neighbour": node}]
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = with_group_aggregates(
        _symmetrise_edges(edges), ["centre"], {"least": F.min("neighbour")}, "neighbour"
    )
    larger_neighbours = neighbours.where(col("neighbour") > col("centre"))
    return larger_neighbours.select(
        col("neighbour").alias("node"), least("least", "centre").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = with_group_aggregates(
        edges, ["node"], {"least": F.min("root")}, "root"
    )
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return neighbours.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        _symmetrise_edges(edges)
        .groupBy("centre")
        .agg(
            count("*").alias("degree"),
            bool_or(col("neighbour") < col("centre")).alias("has_root"),
        )
    )
    return degrees.where(col("has_root") & (col("degree") > 1)).isEmpty()


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's minimum node, ``root``. Roots have no row."""
    src_col, dst_col = edge_list.columns
    directed_edges = edge_list.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialized(directed_edges.where(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialized(_small_star(_large_star(edges)))
    return edges
