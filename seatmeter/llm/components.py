"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from seatmeter.llm.tasks import Results, Batches, map_partitions, stored, rebatch_by_key

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``edges`` point from a ``node`` to a smaller ``root``. Two steps alternate until every component is a star: local
    edge contraction within each partition, then pointer jumping, which redirects each edge to its root's parent. Edges
    are partitioned by their larger endpoint to avoid skew: the leaves of a huge star are never collected in one task.
    """
    while True:
        partitioned_df = (
            edges.distinct().repartition("node").sortWithinPartitions("node")
        )
        edges = stored(
            map_partitions(partitioned_df, _contract_edges, EDGE_SCHEMA), "edges"
        )
        parents_df = stored(
            edges.groupBy("node").agg(
                F.min("root").alias("parent"), F.max("root").alias("other_parent")
            ),
            "parents",
        )
        joined_df = edges.join(
            parents_df.select(col("node").alias("root"), "parent"), "root", "left"
        )
        multi_parent_df = parents_df.filter("parent != other_parent").select("node")
        if not multi_parent_df.union(
            joined_df.filter("parent IS NOT NULL").select("node")
        ).count():
            return parents_df.select("node", col("parent").alias("root"))
        edges = joined_df.select("node", coalesce("parent", "root").alias("root"))


def star_edges(
    src_nodes: np.ndarray, dst_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, with one edge from every other node to the component's smallest node."""
    nodes, node_indices = np.unique(
        np.concatenate([src_nodes, dst_nodes]), return_inverse=True
    )
    pairs = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while pairs.size:
        np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        pairs = root[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _contract_edges(edges: Batches) -> Results:
    for batch in rebatch_by_key(edges, "node"):
        nodes, roots = star_edges(batch["node"].to_numpy(), batch["root"].to_numpy())
        yield {"node": nodes, "root": roots}
