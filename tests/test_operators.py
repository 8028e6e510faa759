"""Validate the generic operators against brute force, with size limits low enough to exercise every code path."""

import random
from collections import defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from playshelf.operators import graph
from playshelf.operators.communities import find_communities
from playshelf.operators.joins import replicate_rows, tiled_join
from playshelf.operators.ordered import as_of_join, with_running_sum, with_previous_row
from tests.support import assert_rows_equal, timestamp_at, make_df, spark_setting

EDGES_SCHEMA = "src bigint, dst bigint"


def test_tiled_join_emits_each_pair_once(spark):
    rows = [("hot", member) for member in range(40)] + [
        ("small", 1),
        ("small", 2),
        ("alone", 1),
    ]
    members_df = make_df(spark, rows, "club string, member int")
    joined_df = tiled_join(
        members_df,
        members_df,
        "club",
        "member",
        col("a.member") < col("b.member"),
        side=7,
    )
    expected = [
        (club_a, member_a, member_b)
        for (club_a, member_a), (club_b, member_b) in combinations(rows, 2)
        if club_a == club_b
    ]
    assert_rows_equal(
        joined_df.select("a.club", "a.member", col("b.member").alias("other")), expected
    )


def test_replicate_rows_numbers_each_copy(spark):
    counts = [1, 4, 5, 8, 23]
    replicated_df = replicate_rows(
        make_df(spark, zip(counts), "times bigint"), col("times"), "copy", at_once=4
    )
    assert_rows_equal(
        replicated_df, [(times, copy + 1) for times in counts for copy in range(times)]
    )


def test_windows_carry_state_across_slices(spark):
    rng = random.Random(6)
    series = {
        key: sorted(rng.sample(range(-100, 100), size))
        for key, size in {"a": 120, "b": 9, "c": 1}.items()
    }
    df = make_df(
        spark,
        [(key, step) for key, steps in series.items() for step in steps],
        "key string, step bigint",
    )
    slice_id = floor(col("step") / 10)
    lagged_df = with_previous_row(df, ["key"], "step", slice_id, ["step"]).selectExpr(
        "key", "step", "previous.step AS before"
    )
    assert_rows_equal(
        lagged_df,
        [
            (key, *pair)
            for key, steps in series.items()
            for pair in zip(steps, [None, *steps])
        ],
    )
    expected_sums = [
        (key, *pair)
        for key, steps in series.items()
        for pair in zip(steps, accumulate(steps))
    ]
    assert_rows_equal(
        with_running_sum(df, ["key"], ["step"], slice_id, "step"), expected_sums
    )


def test_as_of_join(spark):
    rng = random.Random(7)
    events = [
        (rng.randrange(3), timestamp_at(hours=rng.randrange(200))) for _ in range(300)
    ]
    versions = [
        (key, timestamp_at(hours=hour), hour % 5 or None)
        for key in range(2)
        for hour in rng.sample(range(200), 9)
    ]
    joined_df = as_of_join(
        make_df(spark, events, "key int, seen timestamp"),
        make_df(spark, versions, "key int, since timestamp, price int"),
        ["key"],
        "seen",
        "since",
    )

    def get_version_as_of(key, event_time) -> tuple:
        candidates = (
            (valid_from, price)
            for version_key, valid_from, price in versions
            if version_key == key and valid_from <= event_time
        )
        return max(candidates, default=(None, None))

    assert_rows_equal(
        joined_df, [(*event, *get_version_as_of(*event)) for event in events]
    )


@pytest.mark.parametrize("batch_size", ["3", "10000"])
def test_connected_components_on_chain_star_and_isolated_node(spark, batch_size):
    chain = random.Random(8).sample(range(100), 100)
    star = range(100, 160)
    edges = [*zip(chain, chain[1:]), *((159, leaf) for leaf in star), (200, 200)]
    nodes_df = make_df(spark, zip([*chain, *star, 200]), "id bigint")
    expected = [
        *((node, 0, 100) for node in chain),
        *((node, 100, 60) for node in star),
        (200, 200, 1),
    ]
    with spark_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_size
    ):
        assert_rows_equal(
            graph.connected_components(nodes_df, make_df(spark, edges, EDGES_SCHEMA)),
            expected,
        )


def test_follow_pointers_handles_long_chains_and_cycles(spark):
    rng = random.Random(9)
    pointers = {node: rng.randrange(330) for node in range(300)}
    pointers |= {node: node + 1 for node in range(1000, 1070)} | {
        1070: 1033,
        2000: 2001,
        2001: 2000,
    }
    pointers = {node: target for node, target in pointers.items() if node != target}

    def resolve_root(node: int) -> tuple:
        path = []
        while node in pointers and node not in path:
            path.append(node)
            node = pointers[node]
        return (
            (min(path[path.index(node) :]), None, True)
            if node in path
            else (node, len(path), False)
        )

    resolved_df = graph.follow_pointers(make_df(spark, pointers.items(), EDGES_SCHEMA))
    assert_rows_equal(resolved_df, [(node, *resolve_root(node)) for node in pointers])


def test_pagerank(spark):
    edges = [(1, 2, 3.0), (1, 3, 1.0), (2, 1, 0.5), (3, 1, 2.0), (4, 3, 1.0)]
    out_weights, ranks = {1: 4.0, 2: 0.5, 3: 2.0, 4: 1.0}, dict.fromkeys(
        range(1, 5), 0.25
    )
    for _ in range(6):
        contributions = defaultdict(float)
        for src, dst, weight in edges:
            contributions[dst] += ranks[src] * weight / out_weights[src]
        ranks = {node: 0.15 / 4 + 0.85 * contributions[node] for node in ranks}
    actual_df = graph.pagerank(
        make_df(spark, edges, f"{EDGES_SCHEMA}, weight double"), iterations=6
    )
    assert_rows_equal(actual_df, zip(ranks, ranks.values(), [2, 1, 2, 0]))


def test_communities_split_cliques_joined_by_weak_links(spark):
    cliques = [range(start, start + 6) for start in (0, 10, 20)]
    edges = [(*pair, 5) for clique in cliques for pair in combinations(clique, 2)] + [
        (0, 10, 1),
        (11, 21, 1),
    ]
    nodes_df = make_df(
        spark, zip([99, *(node for clique in cliques for node in clique)]), "id bigint"
    )
    actual_df = find_communities(
        nodes_df, make_df(spark, edges, f"{EDGES_SCHEMA}, weight bigint")
    )
    assert_rows_equal(
        actual_df,
        [(99, 99, 1), *((node, clique[0], 6) for clique in cliques for node in clique)],
    )
