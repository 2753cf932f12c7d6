"""Union-find over in-memory arrays within a task, and over a distributed edge table."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.operators.joins import lookup_join
from wardledger.sources.scratch import IterationCheckpoint

LINK_SCHEMA = "node long, parent long"
LINKS_PER_TASK = 1_000_000


class UnionFind:
    """Disjoint sets over a node array. Nodes are addressed by index and may be duplicated."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._numbers = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._roots[self._numbers[left]] != self._roots[self._numbers[right]]

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge each pair's sets, attaching larger roots to smaller ones with path compression."""
        while (is_disjoint := self.apart(left, right)).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            roots = self._roots[self._numbers[left]], self._roots[self._numbers[right]]
            np.minimum.at(self._roots, np.maximum(*roots), np.minimum(*roots))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return each non-root `node` with the smallest node in its set as `parent`."""
        is_child = self._roots != np.arange(len(self._roots))
        return pa.record_batch(
            {
                "node": self._nodes[is_child],
                "parent": self._nodes[self._roots[is_child]],
            }
        )


def flatten(edges: DataFrame) -> DataFrame:
    """Return one edge from each `node` to the smallest node in its connected component.

    The input must be materialized edges from a `node` to a smaller `parent`. Each task first runs
    union-find on its own edges. While chains remain, edges are redirected to the grandparent
    (pointer jumping), repartitioned by child and merged again. Edges are never partitioned by
    parent, so a parent may have any number of children.
    """
    edge_checkpoint = IterationCheckpoint()
    convergence_checkpoint = IterationCheckpoint()
    partitioned_df = edges.coalesce(edges.count() // LINKS_PER_TASK + 1)
    while True:
        edges = edge_checkpoint.save(
            partitioned_df.mapInArrow(
                partial(_contract_edges, limit=LINKS_PER_TASK), LINK_SCHEMA
            )
        )
        unconverged_df = convergence_checkpoint.save(_find_unconverged_nodes(edges))
        if unconverged_df.isEmpty():
            return edges
        shortcut_df = lookup_join(
            edges, unconverged_df.toDF("parent", "above"), "parent", "left"
        )
        shortcut_df = shortcut_df.select(
            "node", F.coalesce("above", "parent").alias("parent")
        )
        partitioned_df = shortcut_df.repartition("node").sortWithinPartitions("node")


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a parent and more than one edge, each with its smallest parent."""
    endpoints = edges.union(edges.select("parent", F.lit(None)))
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("parent"), F.count("*").alias("links")
    )
    return nodes.where("parent IS NOT NULL AND links > 1").drop("links")


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs with the same connectivity, about `limit` edges at a time."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        if buffered_rows >= limit and batch["node"][0] != buffer[-1]["node"][-1]:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer, buffered_rows = [], 0
        buffer.append(batch)
        buffered_rows += batch.num_rows
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    forest = UnionFind(np.concatenate(edges.columns))
    forest.unite(*np.arange(2 * edges.num_rows).reshape(2, -1))
    return forest.links()
