"""Connected components of an undirected graph.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). They turn every component into a star around its smallest node. The
edge count never grows, and long chains need only a logarithmic number of passes in practice.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least

from tillbook.operators import skew
from tillbook.sources.scratch import materialize


def connected_components(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, identified by its smallest node."""
    edges = raw_edges.where(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(edges.distinct(), "edges")
    while (stats := _compute_graph_stats(edges)).tangled:
        edges = materialize(
            _run_star_contraction(edges, has_hubs=stats.top_degree > skew.LANE_ROWS),
            "edges",
        )
    roots = edges.select("low").distinct().select("low", "low")
    return edges.union(roots).toDF("node", "component")


def _compute_graph_stats(edges: DataFrame) -> Row:
    """Return ``tangled`` (some component is not yet a star) and ``top_degree`` (maximum degree)."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
        .groupBy("node")
        .agg(count("*").alias("degree"), bool_or("is_high").alias("is_high"))
        .selectExpr(
            "bool_or(is_high AND degree > 1) AS tangled", "max(degree) AS top_degree"
        )
        .first()
    )


def _run_star_contraction(edges: DataFrame, has_hubs: bool) -> DataFrame:
    """Run one large-star and one small-star step."""

    def join_on(key: str, df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        if has_hubs:
            return skew.salted_join(
                df, lookup, [key], skew.group_sizes(edges, key), how
            )
        return df.join(lookup, key, how)

    # Large-star: replace each edge's low endpoint with that node's smallest neighbour.
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    large_star_edges = join_on("low", edges, parents, "left").selectExpr(
        "high", "nvl(lowest, low) AS low"
    )
    # Small-star: connect each node and its smaller neighbours to the smallest of them.
    return (
        join_on("high", large_star_edges, _min_neighbours(large_star_edges), "inner")
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))
