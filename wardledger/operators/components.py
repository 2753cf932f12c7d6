"""Connected components of a graph given as an edge list.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). It converges in few iterations even on long chains, never increases the edge count,
and only needs each node's minimum neighbour, so it scales to high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.operators.joins import shuffled_lookup_join
from wardledger.sources.scratch import IterationCheckpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the `root` of its component.

    The root is the component's smallest node. Root nodes have no row of their own.
    """
    src, dst = edge_list.columns
    checkpoint = IterationCheckpoint()
    edges = checkpoint.save(
        edge_list.where(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint.save(_small_star(checkpoint.save(_large_star(edges))))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = shuffled_lookup_join(edges, min_neighbours, "low", "left")
    return joined_df.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = shuffled_lookup_join(edges, _min_neighbours(edges), "high")
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()
