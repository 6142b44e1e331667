"""Distributed connected components for graphs of any size.

Alternates small-star and large-star steps (Kiveris et al., 2014) over hash partitions of the nodes,
running union-find within each partition. Each node points to the smallest node of its component
*in its own partition*, and only that node points to the root (Park et al., 2016). This avoids skew:
a giant component stays spread across all partitions instead of collecting in its root's task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milemarker.llm.tables import ScratchStorage
from milemarker.operators.joins import salted_join

EDGE_SCHEMA = "high long, low long"
EDGES_PER_PARTITION = 500_000
MIN_PARTITIONS = 8


def label_components(
    nodes: DataFrame, links: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    """Label each ``node`` with its component's ``root`` and ``component_id`` (minimum ``first_id``)."""
    with_roots = nodes.join(find_component_roots(links, scratch), "node", "left")
    with_roots = scratch.store(
        with_roots.withColumn("root", F.coalesce("root", "node"))
    )
    component_ids = scratch.store(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return salted_join(with_roots, component_ids, ["root"], spread_by="node")


def find_component_roots(links: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` is a materialized edge table with ``high`` and ``low`` endpoints.
    """
    n_partitions = max(MIN_PARTITIONS, links.count() // EDGES_PER_PARTITION)
    partition_cols = {
        f"{end}_part": F.pmod(F.xxhash64(end), F.lit(n_partitions))
        for end in ("high", "low")
    }
    endpoint_partitions = F.explode(F.array_distinct(F.array(*partition_cols)))
    previous_links = None
    while True:
        by_high_partition = (
            links.select("high", "low").withColumns(partition_cols).groupBy("high_part")
        )
        merged = by_high_partition.applyInArrow(_small_star, EDGE_SCHEMA)
        by_partition = (
            merged.withColumns(partition_cols)
            .withColumn("part", endpoint_partitions)
            .groupBy("part")
        )
        links = scratch.store(
            by_partition.applyInArrow(
                _large_star, f"{EDGE_SCHEMA}, root long, settled boolean"
            )
        )
        if previous_links is not None:
            scratch.discard(previous_links)
        if links.filter(~F.col("settled")).isEmpty():
            return links.filter(F.col("root").isNotNull()).selectExpr(
                "high AS node", "root"
            )
        previous_links = links


def build_spanning_forest(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Return a minimal set of ``high``/``low`` edges with the same connectivity as the given pairs."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    root = _union_find(len(nodes), *np.split(endpoints, 2))
    is_non_root = root != np.arange(len(nodes))
    return {"high": nodes[is_non_root], "low": nodes[root[is_non_root]]}


def _union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each of the ``n_nodes`` nodes."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root


class _Subgraph:
    """The edges of one partition, with nodes reindexed in ascending order."""

    def __init__(self, links: pa.Table) -> None:
        endpoints = np.concatenate([links["high"], links["low"]])
        self.nodes, first_index, endpoints = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        self.part = np.concatenate([links["high_part"], links["low_part"]])[first_index]
        self.high, self.low = np.split(endpoints, 2)
        self.root = _union_find(len(self.nodes), self.high, self.low)

    def targets(self, members: np.ndarray) -> np.ndarray:
        """Return the new parent of each node in ``members``, which must be sorted ascending."""
        group_id = self.root[members] * (self.part.max() + 1) + self.part[members]
        _, first_index, group_id = np.unique(
            group_id, return_index=True, return_inverse=True
        )
        local_root = members[first_index][group_id]
        return np.where(local_root == members, self.root[members], local_root)


def _small_star(links: pa.Table) -> pa.Table:
    """Replace the edges from a partition's nodes to smaller nodes with a spanning forest."""
    graph = _Subgraph(links)
    low = graph.nodes[graph.targets(np.arange(len(graph.nodes)))]
    return pa.table({"high": graph.nodes, "low": low}).filter(graph.nodes != low)


def _large_star(links: pa.Table) -> pa.Table:
    """Link a partition's nodes and their larger neighbours to the smallest locally reachable nodes."""
    graph = _Subgraph(links)
    is_local = graph.part == links["part"][0].as_py()
    members = np.union1d(np.flatnonzero(is_local), graph.high)
    targets = graph.targets(members)
    converged = np.array_equal(targets[np.searchsorted(members, graph.high)], graph.low)
    edges = {
        "high": graph.nodes[members],
        "low": graph.nodes[targets],
        "root": pa.array(graph.nodes[graph.root[members]], mask=~is_local[members]),
        "settled": np.full(len(members), converged),
    }
    return pa.table(edges).filter(members != targets)
