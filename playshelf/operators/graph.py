"""Graph algorithms implemented as joins and aggregations over edges (src, dst).

No step collects a node's adjacency list, so the cost of a high-degree node is proportional to its edge count.
State is checkpointed to the shared folder between iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
    zeroifnull,
)

from playshelf.operators.joins import skew_safe_join
from playshelf.sources.scratch import materialize

_ITERATIONS_PER_WRITE = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Add the reverse of each edge in one pass, also swapping src_x and dst_x. Self-loops are not duplicated."""
    swap_map = {
        name: "dst" + name.removeprefix("src")
        for name in edges.columns
        if name.startswith("src")
    }
    swap_map |= {other: name for name, other in swap_map.items()}
    is_reverse = col("_reverse")
    doubled = edges.withColumn("_reverse", explode(lit([False, True])))
    swapped = {
        name: when(is_reverse, col(other)).otherwise(col(name))
        for name, other in swap_map.items()
    }
    return (
        doubled.filter(~is_reverse | (col("src") != col("dst")))
        .withColumns(swapped)
        .drop("_reverse")
    )


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels from `labels` (node, label)."""
    for endpoint in ("src", "dst"):
        edges = edges.join(
            labels.select(col("node").alias(endpoint), "label"), endpoint
        )
        edges = edges.withColumn(endpoint, col("label")).drop("label")
    return edges


def compose_labels(levels: list[DataFrame]) -> DataFrame:
    """Compose (node, label) mappings, where each level's nodes are the previous level's labels."""
    labels = levels[-1]
    for level in reversed(levels[:-1]):
        parents = labels.select(
            col("node").alias("label"), col("label").alias("onward")
        )
        labels = level.join(parents, "label", "left").select(
            "node", coalesce("onward", "label").alias("label")
        )
    return labels


def relabel_by_min_node(labels: DataFrame) -> DataFrame:
    """Return (node, label, size), replacing each label with the minimum node id in its group."""
    labels = materialize(labels)
    groups = labels.groupBy("label").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    return skew_safe_join(labels, groups, "label").select(
        "node", col("lowest").alias("label"), "size"
    )


def union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge components along `edges` (2 x n). `roots` and the result map each node to its component's minimum node."""
    while np.not_equal(*(edge_roots := roots[edges])).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each node to the node with the smallest priority value in its batch-local component."""
    for batch in batches:
        ids, priorities = (
            np.concatenate([batch[f"src{suffix}"], batch[f"dst{suffix}"]])
            for suffix in ("", "_priority")
        )
        _, unique_idx, endpoints = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        roots = union_components(np.arange(len(unique_idx)), endpoints.reshape(2, -1))
        yield pa.record_batch({"src": ids[unique_idx], "dst": ids[unique_idx][roots]})


def component_labels(edges: DataFrame) -> DataFrame:
    """Return (node, label) for bigint nodes connected to another node. The label is an arbitrary component member.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with the
    lowest hash, itself included, and the resulting graph is contracted again. The graph shrinks by a constant
    factor each time, so even a long chain takes a logarithmic number of iterations. Each iteration first merges
    components locally within each batch of edges, which greatly reduces the number of iterations.
    """
    levels = []
    edges = materialize(edges.select("src", "dst").filter(col("src") != col("dst")))

    def priority(node_col: str) -> Column:
        """Hash the node id with a per-iteration seed. The hash is collision-free for a single 64-bit value."""
        return xxhash64(lit(len(levels)), node_col).alias(f"{node_col}_priority")

    while not edges.isEmpty():
        stars = edges.select("*", priority("src"), priority("dst")).mapInArrow(
            _to_star_edges, "src bigint, dst bigint"
        )
        labels = stars.groupBy(col("src").alias("node")).agg(
            min_by("dst", priority("dst")).alias("label")
        )
        levels.append(materialize(labels))
        contracted_edges = relabel_edges(edges, levels[-1]).filter(
            col("src") != col("dst")
        )
        endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias(
            "dst"
        )
        edges = materialize(contracted_edges.select(*endpoints).distinct())
    return compose_labels(levels) if levels else edges.toDF("node", "label")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, label, size) for a column of bigint nodes. The label is the component's minimum node id."""
    singletons = nodes.toDF("node").withColumn("label", col("node"))
    return relabel_by_min_node(compose_labels([singletons, component_labels(edges)]))


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each src to its terminal node, returning (src, end, hops, looped).

    Each src must have at most one outgoing edge. A path that enters a cycle ends at the cycle's minimum node and
    has null hops. Uses pointer jumping: each iteration doubles the path length and tracks the path's minimum node,
    both excluding the last node (`low`) and excluding the first (`low_next`). Once the two match everywhere, the
    paths cover their cycles.
    """
    paths = materialize(
        pointers.select(
            "src",
            col("dst").alias("reached"),
            lit(1).cast("bigint").alias("hops"),
            lit(False).alias("ended"),
            col("src").alias("low"),
            col("dst").alias("low_next"),
        )
    )
    while True:
        joined = paths.alias("here").join(
            paths.alias("there"), col("here.reached") == col("there.src"), "left"
        )
        ended = coalesce("there.ended", lit(True))
        converged = when(ended, col("here.ended")).otherwise(
            col("there.low") == col("there.low_next")
        )
        paths = materialize(
            joined.select(
                "here.src",
                coalesce("there.reached", "here.reached").alias("reached"),
                (col("here.hops") + zeroifnull("there.hops")).alias("hops"),
                ended.alias("ended"),
                least("here.low", "there.low").alias("low"),
                least("here.low_next", "there.low_next").alias("low_next"),
                col("there.low").alias("loop_low"),
                converged.alias("settled"),
            )
        )
        if paths.filter(~col("settled")).isEmpty():
            return paths.select(
                "src",
                when(col("ended"), col("reached"))
                .otherwise(col("loop_low"))
                .alias("end"),
                when(col("ended"), col("hops")).alias("hops"),
                (~col("ended")).alias("looped"),
            )


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute (node, pagerank, in_links) from edges (src, dst, weight). Every node must have an outgoing edge."""
    edges = materialize(edges.select("src", "dst", "weight"))
    out_weights = materialize(edges.groupBy("src").agg(F.sum("weight").alias("total")))
    uniform_rank = 1 / max(out_weights.count(), 1)
    # Zero-weight self-loops keep nodes with no incoming edges in the aggregation without an outer join.
    self_loops = out_weights.select(
        "src", col("src").alias("dst"), lit(0.0).alias("share")
    )
    transitions = edges.join(out_weights, "src").select(
        "src", "dst", (col("weight") / col("total")).alias("share")
    )
    links = materialize(transitions.union(self_loops))
    ranks = out_weights.select("src", lit(uniform_rank).alias("pagerank"))
    for iteration in range(1, iterations + 1):
        contributions = links.join(ranks.hint("shuffle_hash"), "src").groupBy(
            col("dst").alias("src")
        )
        ranks = contributions.agg(
            (
                (1 - damping) * uniform_rank
                + damping * F.sum(col("pagerank") * col("share"))
            ).alias("pagerank"),
            (count("*") - 1).alias("in_links"),
        )
        if iteration % _ITERATIONS_PER_WRITE == 0:
            ranks = materialize(ranks)
    return ranks.withColumnRenamed("src", "node")
