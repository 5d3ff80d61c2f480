"""Connected components of a graph whose edges are mostly local."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators import kernels
from gaugehouse.operators.joins import join_aggregates
from gaugehouse.sources.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge with its ``component``: the minimum reachable node id.

    An edge connects ``node`` and ``other`` and belongs to a ``tile`` of bounded size. Each tile is
    solved in one task. This leaves a much smaller graph of local components that share a node
    across tiles, which is contracted with distributed joins.
    """
    local_roots_df = edges_df.groupBy("tile").applyInArrow(
        kernels.lowest_linked, "node bigint, root bigint"
    )
    local_roots_df = materialize(local_roots_df, "tile-components")
    min_roots_df = local_roots_df.groupBy("node").agg(F.min("root").alias("piece"))
    cross_tile_edges_df = local_roots_df.join(min_roots_df, "node").select(
        F.col("root").alias("high"), F.col("piece").alias("low")
    )
    stars_df = contract_to_stars(cross_tile_edges_df).withColumnRenamed("high", "piece")
    return min_roots_df.join(stars_df, "piece", "left").select(
        "node", F.coalesce("low", "piece").alias("component")
    )


def contract_to_stars(edges_df: DataFrame) -> DataFrame:
    """Rewire ``high`` -> ``low`` edges until each points to its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge in few iterations even on long chains.
    """
    edges_df = materialize(edges_df.filter("high != low").distinct(), "links")
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "links")
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = edges_df.groupBy(F.col("high").alias("via")).agg(
        F.min("low").alias("lowest")
    )
    joined_df = join_aggregates(
        edges_df.withColumnRenamed("low", "via"), min_neighbours_df, ["via"], "left"
    )
    return joined_df.select("high", F.coalesce("lowest", "via").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = join_aggregates(edges_df, min_neighbours_df, ["high"])
    return joined_df.select(
        source_node.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1, so the graph is a star forest."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees_df.filter("points = 1 AND links > 1").isEmpty()
