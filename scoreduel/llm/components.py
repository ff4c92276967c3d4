"""Distributed connected components using iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreduel.llm.documents import USES, salted_join
from scoreduel.workspace import scratch_table

LINK_SCHEMA = "node bigint, neighbour bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected ``component`` id of each ``node`` that has at least one edge.

    Each iteration relabels every node with the minimum id among itself and its neighbours, and drops the resulting
    self-loops. Converged components drop out of the graph, and the rest shrinks geometrically if node ids are
    independent of the topology, as hashes are. Each iteration is materialized, so losing an executor only requires
    recomputing part of one iteration.
    """
    mappings = []
    edges = scratch_table(edges, "links")
    while not mappings or not edges.isEmpty():
        symmetric_edges = edges.unionByName(_reverse_links(edges))
        min_label = F.least("node", F.min("neighbour")).alias("component")
        mapping = scratch_table(
            symmetric_edges.groupBy("node").agg(min_label, F.count("*").alias(USES)),
            "renaming",
        )
        mappings.append(mapping.drop(USES))
        contracted = _relabel_nodes(
            _reverse_links(_relabel_nodes(edges, mapping)), mapping
        ).filter("node != neighbour")
        edges = scratch_table(
            contracted.mapInArrow(_reduce_links, LINK_SCHEMA), "links"
        )

    components = mappings.pop()
    for prev_mapping in reversed(mappings):
        final_labels = components.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        joined = prev_mapping.join(final_labels, "component", "left")
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def build_star_links(nodes: np.ndarray, neighbours: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest id in its component."""
    node_ids, endpoints = np.unique(
        np.concatenate([nodes, neighbours]), return_inverse=True
    )
    left = endpoints[: len(nodes)]
    right = endpoints[len(nodes) :]
    root = np.arange(len(node_ids))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    non_root_mask = node_ids != node_ids[root]
    return pa.record_batch(
        {"node": node_ids[non_root_mask], "neighbour": node_ids[root[non_root_mask]]}
    )


def _reduce_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield build_star_links(batch["node"].to_numpy(), batch["neighbour"].to_numpy())


def _relabel_nodes(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return salted_join(edges, mapping, "node", "neighbour").select(
        F.col("component").alias("node"), "neighbour"
    )


def _reverse_links(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
