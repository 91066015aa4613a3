"""Iterative graph algorithms on DataFrames.

Every node lookup table used in an iteration is materialized or verified to be small. This keeps
lineage short. To avoid skew on high-degree nodes, edges are either broadcast-joined or salted by
their other endpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.lookup import lookup, lookup_materialized
from tagtide.operators.parallelism import get_shuffle_partitions
from tagtide.sources.workspace import cached, materialize, materialize_and_measure

# A node ID and its rank take 16 bytes, so this caps a broadcast at 32 MB of values.
MAX_BROADCAST_NODES = 2_000_000
BROADCAST_PASSES_PER_CHECKPOINT = 5
MIN_LINKS_PER_TASK = 100_000


def symmetrize_links(edges: DataFrame) -> DataFrame:
    """Return each edge between ``source`` and ``target`` once in each direction."""
    forward = F.struct("source", "target")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    other_cols = [name for name in edges.columns if name not in ("source", "target")]
    return edges.select(F.inline(F.array(forward, backward)), *other_cols)


def with_node_attributes(
    edges: DataFrame, nodes: DataFrame, node_count: int
) -> DataFrame:
    """Add both endpoints' attributes to each edge, as ``source_<column>`` and ``target_<column>``.

    ``nodes`` is a materialized table of ``node_count`` rows whose first column is its unique key.
    """
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        attributes = nodes.toDF(
            endpoint, *(f"{endpoint}_{name}" for name in nodes.columns[1:])
        )
        edges = lookup_materialized(
            edges, attributes, node_count, endpoint, other_endpoint
        )
    return edges


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Compute weighted PageRank over undirected edges ``(source, target, weight)``.

    Returns ``node``, its degree as ``neighbours``, and its ``rank``. Ranks are initialized
    uniformly, and iterations use numeric node IDs. If the ranks are small enough to broadcast,
    the edges are repartitioned evenly once and each iteration shuffles only partial sums, which
    avoids skew on high-degree nodes. Otherwise each iteration uses a salted join.
    """
    edges = symmetrize_links(edges)
    nodes, node_count = materialize_and_measure(
        edges.groupBy(F.col("source").alias("node"))
        .agg(F.count("*").alias("neighbours"), F.sum("weight").alias("strength"))
        .withColumn("number", F.monotonically_increasing_id())
    )
    transitions, edge_count = materialize_and_measure(
        with_node_attributes(edges, nodes, node_count)
        .select(
            "source_number", "target_number", F.col("weight") / F.col("source_strength")
        )
        .toDF("sender", "number", "share")
    )
    uniform_rank = 1 / max(node_count, 1)
    next_rank = (1 - damping) * uniform_rank + damping * F.sum(
        F.col("sent") * F.col("share")
    )

    def update_ranks(contributions: DataFrame) -> DataFrame:
        return contributions.groupBy("number").agg(next_rank.alias("rank"))

    ranks = nodes.select("number", F.lit(uniform_rank).alias("rank"))
    if node_count <= max_broadcast_nodes:
        num_partitions = min(
            edge_count // MIN_LINKS_PER_TASK + 1, get_shuffle_partitions(edges)
        )
        with cached(transitions.repartition(num_partitions)) as repartitioned:
            for iteration in range(1, iterations + 1):
                ranks = update_ranks(
                    repartitioned.join(
                        F.broadcast(ranks.toDF("sender", "sent")), "sender"
                    )
                )
                if (
                    iteration == iterations
                    or iteration % BROADCAST_PASSES_PER_CHECKPOINT == 0
                ):
                    ranks = materialize(ranks)
    else:
        for _ in range(iterations):
            sender_ranks = ranks.toDF("sender", "sent")
            ranks = materialize(
                update_ranks(
                    lookup_materialized(
                        transitions, sender_ranks, node_count, "sender", "number"
                    )
                )
            )
    return nodes.join(ranks, "number").select("node", "neighbours", "rank")


def find_roots(forest: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``hops`` for each node of a ``(node, parent)`` forest.

    A root is a node with a null parent. Uses pointer jumping, so the number of iterations is
    logarithmic in the depth. The forest must be acyclic and list every parent as a node.
    """
    count_unresolved = F.count_if(~F.col("is_final"))
    initial_paths = forest.select(
        "node",
        F.coalesce("parent", "node").alias("root"),
        F.col("parent").isNotNull().cast("int").alias("hops"),
        F.col("parent").isNull().alias("is_final"),
    )
    paths, num_unresolved = materialize_and_measure(initial_paths, count_unresolved)
    node_count = paths.count() if num_unresolved else 0
    while num_unresolved:
        ancestors = paths.select(
            F.col("node").alias("root"), F.struct("*").alias("onward")
        )
        unresolved = paths.filter(~F.col("is_final"))
        extended = lookup_materialized(
            unresolved, ancestors, node_count, "root", "node"
        ).select(
            "node",
            "onward.root",
            (F.col("hops") + F.col("onward.hops")).alias("hops"),
            "onward.is_final",
        )
        paths, num_unresolved = materialize_and_measure(
            paths.filter("is_final").unionByName(extended), count_unresolved
        )
    return paths.drop("is_final")


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of edges ``(source, target)``.

    Returns ``node`` and ``component``, the smallest node in its component. Every node attaches
    to its smallest neighbour, each resulting tree is contracted to its root, and the contracted
    graph is solved recursively. Every two levels at least halve the node count, so the recursion
    depth is logarithmic even for a long chain.
    """
    edges, edge_count = materialize_and_measure(
        symmetrize_links(edges.select("source", "target"))
        .filter("source <> target")
        .distinct()
    )
    if not edge_count:
        return edges.toDF("node", "component")
    min_neighbour = F.min("target")
    node_roots = find_roots(
        edges.groupBy("source")
        .agg(F.when(min_neighbour < F.col("source"), min_neighbour).alias("parent"))
        .withColumnRenamed("source", "node")
    ).drop("hops")
    contracted_edges = with_node_attributes(
        edges, node_roots, node_roots.count()
    ).select(F.col("source_root").alias("source"), F.col("target_root").alias("target"))
    root_components = connected_components(contracted_edges).withColumnRenamed(
        "node", "root"
    )
    return lookup(node_roots, root_components, "root", "node").select(
        "node", F.coalesce("component", "root").alias("component")
    )
