"""Connected components of duplicate graphs, computed in tasks of bounded size.

Nodes are hash-partitioned. In each iteration, a partition replaces all edges of its nodes with
two-level trees: each node points to the smallest connected node in its own partition, and only
those local roots point to the overall minimum (Kim, Han and Park, 2022). This avoids a hot key even
for a component with a third of all nodes, and each iteration needs a single shuffle.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.words import mix64
from tagtide.operators.lookup import lookup
from tagtide.sources.workspace import materialize_and_measure

LINKS_PER_TASK = 500_000
FOREST_SCHEMA = (
    "source long, target long, root long, source_part long, target_part long"
)


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its component, given edges ``(left, right)``."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        left, right = labels[left], labels[right]
        left, right = left[left != right], right[left != right]
    return labels


def _build_local_forest(
    edges: pa.Table | pa.RecordBatch, num_partitions: int
) -> dict[str, np.ndarray]:
    """Return a ``FOREST_SCHEMA`` row per node, with ``moved`` set if it had a different target."""
    endpoints = np.stack([edges["source"].to_numpy(), edges["target"].to_numpy()])
    nodes, (sources, targets) = np.unique(endpoints, return_inverse=True)
    root = label_components(len(nodes), sources, targets)
    partition = (mix64(nodes.view(np.uint64)) % num_partitions).astype(np.int64)
    _, local_roots, group = np.unique(
        root * num_partitions + partition, return_index=True, return_inverse=True
    )
    parent = local_roots[group]
    parent[local_roots] = root[local_roots]
    moved = np.zeros(len(nodes), bool)
    moved[sources[parent[sources] != targets]] = True
    return {
        "source": nodes,
        "target": nodes[parent],
        "root": nodes[root],
        "source_part": partition,
        "target_part": partition[parent],
        "moved": moved,
    }


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``root``, the smallest node in its component.

    ``edges`` must be materialized and have ``source`` and ``target`` columns.
    """
    edges = edges.select("source", "target").filter("source <> target")
    num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)

    def relink_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(_build_local_forest(batch, num_partitions))
            for batch in batches
        )

    def relink_partition(partition: pa.Table) -> pa.Table:
        forest = _build_local_forest(partition, num_partitions)
        return pa.table(
            {**forest, "at_home": forest["source_part"] == partition["part"][0].as_py()}
        )

    forest = edges.mapInArrow(relink_batches, f"{FOREST_SCHEMA}, moved boolean")
    endpoint_partitions = F.explode(
        F.array_distinct(F.array("source_part", "target_part"))
    )
    while True:
        forest, num_moved = materialize_and_measure(
            forest.filter("source <> target")
            .select("source", "target", endpoint_partitions.alias("part"))
            .groupBy("part")
            .applyInArrow(
                relink_partition, f"{FOREST_SCHEMA}, moved boolean, at_home boolean"
            ),
            F.count_if("moved"),
        )
        # At convergence, each node's own partition contains its full path to the root.
        if not num_moved or num_partitions == 1:
            return forest.filter("at_home").select(
                F.col("source").alias("node"), "root"
            )


def with_component_min(nodes: DataFrame, edges: DataFrame, column: str) -> DataFrame:
    """Add ``lowest``, the minimum of ``column`` in each ``node``'s component.

    Both inputs must be materialized.
    """
    roots = connected_components(edges)
    component_mins = (
        nodes.join(roots, "node").groupBy("root").agg(F.min(column).alias("lowest"))
    )
    node_mins = lookup(roots, component_mins, "root", "node").drop("root")
    return nodes.join(node_mins, "node", "left").withColumn(
        "lowest", F.coalesce("lowest", column)
    )
