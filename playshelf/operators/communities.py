"""Modularity-based community detection on weighted graphs, based on the Louvain method (Blondel et al., 2008)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when, xxhash64, zeroifnull

from playshelf.operators.graph import (
    symmetrize_edges,
    compose_labels,
    relabel_by_min_node,
    relabel_edges,
)
from playshelf.sources.scratch import materialize


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def _move_nodes(
    edges: DataFrame, nodes: DataFrame, penalty: float, iteration: int
) -> DataFrame:
    """Move nodes (src, label, degree) to the neighbouring community with the highest modularity gain.

    Unrestricted simultaneous moves would make neighbours oscillate between communities. To prevent this, each
    iteration orders the communities pseudo-randomly and allows moves in one direction only.
    """
    non_loop_edges = edges.filter(col("src") != col("dst"))
    candidates = (
        non_loop_edges.join(
            nodes.select(col("src").alias("dst"), col("label").alias("option")), "dst"
        )
        .select("src", "option", "weight")
        .union(nodes.select("src", "label", lit(0)))
        .groupBy("src", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = nodes.groupBy(col("label").alias("option")).agg(
        F.sum("degree").alias("volume")
    )
    is_current = col("option") == col("label")
    volume_without_node = col("volume") - when(is_current, col("degree")).otherwise(0)
    gain = col("weight") - penalty * col("degree") * volume_without_node
    best_label = max_by("option", struct(gain, is_current, "option")).alias("best")
    proposals = (
        candidates.join(volumes, "option")
        .join(nodes, "src")
        .groupBy("src", "label", "degree")
        .agg(best_label)
    )
    seed = lit(iteration // 2)
    can_move = (xxhash64(seed, "best") < xxhash64(seed, "label")) == (
        iteration % 2 == 0
    )
    label = when(can_move, col("best")).otherwise(col("label"))
    return materialize(proposals.select("src", label.alias("label"), "degree"))


def _init_singleton_communities(
    edges: DataFrame, resolution: float
) -> tuple[DataFrame, float, float]:
    """Assign each node to its own community. Return the assignments, their modularity and the total edge weight."""
    self_loop_weight = zeroifnull(F.sum(when(col("src") == col("dst"), col("weight"))))
    nodes = materialize(
        edges.groupBy("src").agg(
            F.sum("weight").alias("degree"), self_loop_weight.alias("inside")
        )
    )
    degree_sum = F.sum("degree")
    modularity_expr = (
        F.sum("inside") / degree_sum
        - resolution * F.sum(col("degree") ** 2) / degree_sum**2
    )
    modularity, total_weight = nodes.select(modularity_expr, degree_sum).first()
    return (
        nodes.select("src", col("src").alias("label"), "degree"),
        modularity or 0.0,
        total_weight or 0,
    )


def find_communities(
    nodes: DataFrame,
    edges: DataFrame,
    resolution: float = 1.0,
    iterations: int = 4,
    min_gain: float = 0.01,
) -> DataFrame:
    """Detect communities given a column of nodes and undirected edges (src, dst, weight) with integer weights.

    Each level runs `iterations` rounds of local moves, then contracts each community into one node. This repeats
    until the modularity gain is below `min_gain`. Returns (node, label, size), where the label is the community's
    minimum node id. Isolated nodes remain singletons.
    """
    levels = [nodes.toDF("node").withColumn("label", col("node"))]
    edges = _sum_edge_weights(symmetrize_edges(edges))
    prev_modularity = float("-inf")
    while True:
        assignments, modularity, total_weight = _init_singleton_communities(
            edges, resolution
        )
        if total_weight == 0 or modularity - prev_modularity < min_gain:
            return relabel_by_min_node(compose_labels(levels))
        for iteration in range(iterations):
            assignments = _move_nodes(
                edges, assignments, resolution / total_weight, iteration
            )
        levels.append(assignments.select(col("src").alias("node"), "label"))
        edges = _sum_edge_weights(relabel_edges(edges, levels[-1]))
        prev_modularity = modularity
