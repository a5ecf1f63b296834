"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically, rather than linearly, with path length. Edges of high-degree
nodes are partially aggregated before the shuffle, and joins are broadcast or salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.operators.lookup import lookup_join
from airside.sources.storage import checkpoint_to_shared_folder, materialize_temp_table


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the smallest node in its component.

    That smallest node, the ``root``, has no row of its own.
    """
    endpoint_cols = df.columns
    edges_df = df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges_df = checkpoint_to_shared_folder(
        edges_df.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = checkpoint_to_shared_folder(
            _small_star(checkpoint_to_shared_folder(_large_star(edges_df)))
        )
    return edges_df


def _with_min_neighbour(edges_df: DataFrame, endpoint_col: str) -> DataFrame:
    """Add the endpoint's minimum neighbour as ``smallest``, or null if no neighbour is smaller."""
    min_neighbours_df = edges_df.groupBy(F.col("node").alias(endpoint_col)).agg(
        F.min("root").alias("smallest")
    )
    # A checkpoint would retain the optimizer's size estimate, which every step would then square.
    return lookup_join(
        edges_df,
        materialize_temp_table(min_neighbours_df, "neighbours"),
        [endpoint_col],
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined_df = _with_min_neighbour(edges_df, "root")
    return joined_df.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined_df = _with_min_neighbour(edges_df, "node")
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node is either a leaf with exactly one root or only a root."""
    endpoints = F.array(
        F.struct(F.col("node").alias("id"), F.lit(1).alias("roots")),
        F.struct(F.col("root").alias("id"), F.lit(0).alias("roots")),
    )
    by_node = edges_df.select(F.inline(endpoints)).groupBy("id")
    convergence_df = by_node.agg(
        ((F.max("roots") > 0) & (F.count("*") > 1)).alias("is_unsettled")
    )
    return convergence_df.filter("is_unsettled").isEmpty()
