"""Local and distributed connected components for graphs with 64-bit node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskcast.operators.joins import broadcast_if_small, can_broadcast
from deskcast.session import materialize

_EDGES_PER_TASK = 50_000


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots`` maps each node to the smallest in its set.

    Tasks use this to reduce their edges locally, so each emits fewer edges than it has nodes.
    """

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for each ``i``."""
        roots = self.roots
        while (is_disjoint := roots[left] != roots[right]).any():
            left = roots[left[is_disjoint]]
            right = roots[right[is_disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((next_roots := roots[roots]) != roots).any():
                roots = next_roots
        self.roots = roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of ``edges`` (columns ``a`` and ``b``).

    Each component is labeled with one of its nodes. In each iteration, every node takes the
    lowest-ranked label among itself and its neighbors, and nodes with the same label are
    contracted. The first iteration ranks by value, which immediately collapses the star graphs
    produced by ``UnionFind``. Later iterations rank by hash, so a chain shrinks by a fraction of
    its length each time. Partial aggregation handles skew from high-degree nodes. Label tables are
    counted and broadcast if small enough; otherwise they use joins that adaptive query execution
    can split. The partition count scales with the remaining edges, so late iterations do not run a
    task for every shuffle partition.
    """
    edges = materialize(edges.where(F.col("a") != F.col("b")).select("a", "b"))
    label_history = []
    while (num_edges := edges.count()) or not label_history:
        num_partitions = num_edges // _EDGES_PER_TASK + 2
        edges = edges.coalesce(num_partitions)
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        rank = F.xxhash64 if label_history else F.col
        lower_endpoint = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
        min_label = F.min_by(lower_endpoint, F.least(rank("a"), rank("b")))
        labels = materialize(
            endpoints.groupBy("node")
            .agg(min_label.alias("component"))
            .coalesce(num_partitions)
        )
        use_broadcast = can_broadcast(labels)
        label_history.append((labels, use_broadcast))
        relabeled = _relabel_nodes(
            _relabel_nodes(edges, "a", labels, use_broadcast),
            "b",
            labels,
            use_broadcast,
        )
        normalized = relabeled.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        edges = materialize(
            normalized.where(F.col("a") != F.col("b"))
            .distinct()
            .coalesce(num_partitions)
        )

    components, use_broadcast = label_history.pop()
    for labels, can_broadcast_labels in reversed(label_history):
        components = _relabel_nodes(labels, "component", components, use_broadcast)
        use_broadcast = can_broadcast_labels
    return components.select("node", "component")


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with ``component_id``, its component's minimum ``first_id``.

    ``nodes`` has one row per ``node``; ``first_id`` is the smallest id of the rows it represents.
    """
    components = connected_components(edges)
    members = materialize(components.join(nodes.select("node", "first_id"), "node"))
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labeled = members.join(broadcast_if_small(materialize(component_ids)), "component")
    return labeled.select("node", "component_id")


def _relabel_nodes(
    df: DataFrame, node_col: str, labels: DataFrame, use_broadcast: bool
) -> DataFrame:
    lookup = labels.select(
        F.col("node").alias(node_col), F.col("component").alias("name")
    )
    joined = df.join(F.broadcast(lookup) if use_broadcast else lookup, node_col, "left")
    return joined.withColumn(node_col, F.coalesce("name", node_col)).drop("name")
