"""Test that peak memory usage per task stays bounded, using synthetic rows."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from playshelf.functions import vectors
from playshelf.recommend import blocks


def measure_peak_mb(func) -> float:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def make_item_list_batch(num_keys: int, num_items: int) -> pa.RecordBatch:
    """Build a batch with two nested rows per key, both containing the same item list."""
    ones = np.ones(2 * num_keys, np.int64)
    item_lists = vectors.as_lists(np.tile(np.arange(num_items), (2 * num_keys, 1)))
    rows = pa.record_batch(
        {"items": item_lists, "weight": ones, "count": ones}
    ).to_struct_array()
    offsets = np.arange(0, 2 * num_keys + 1, 2, dtype=np.int32)
    return pa.record_batch(
        {"key": np.arange(num_keys), "listed": pa.ListArray.from_arrays(offsets, rows)}
    )


def test_block_normal_equations_use_bounded_memory():
    ids = np.arange(200_000)
    zeros = np.zeros(len(ids), np.int32)
    block_columns = {
        "block": zeros,
        "other_block": zeros,
        "hot": zeros - 1,
        "other_hot": zeros - 1,
    }
    packed_block = blocks.pack_block(
        pa.table(
            {
                "key": ids // 4,
                "other": ids % 50,
                "rating": np.ones(len(ids)),
                **block_columns,
            }
        )
    )
    received = blocks.ReceivedMessages(
        blocks.build_message_table(0, [(0, blocks.VECTORS, 0, np.ones((50, 10)))]), 10
    )
    sums = []
    equation_batches = blocks.iter_normal_equations(
        packed_block, received, np.empty((0, 10)), None
    )
    assert (
        measure_peak_mb(
            lambda: sums.extend(equations.sum() for _, equations in equation_batches)
        )
        < 15
    )
    assert sum(sums) == pytest.approx(len(ids) * 10 * 11)


def make_rating_block(
    keys: np.ndarray, other_keys: np.ndarray, other_blocks: int = 1
) -> pa.Table:
    zeros = np.zeros(len(keys), np.int32)
    block_columns = {
        "block": zeros,
        "other_block": np.int32(other_keys % other_blocks),
        "hot": zeros - 1,
        "other_hot": zeros - 1,
    }
    return pa.table(
        {
            "key": keys,
            "other": other_keys,
            "rating": 1.0 + np.arange(len(keys)) % 3,
            **block_columns,
        }
    )


def test_pack_block_peak_memory_is_below_input_size():
    ratings = make_rating_block(
        *np.random.default_rng(7).integers(100_000, size=(2, 1_000_000)),
        other_blocks=12,
    )
    assert measure_peak_mb(lambda: blocks.pack_block(ratings)) < ratings.nbytes / 1e6


def test_pack_block_output_is_independent_of_sort_chunk_size(monkeypatch):
    ratings = make_rating_block(
        *2 * np.random.default_rng(8).integers(60, size=(2, 3000)), other_blocks=12
    )
    expected = blocks.pack_block(ratings)
    monkeypatch.setattr(blocks, "_RATINGS_PER_SORT", 120)
    assert blocks.pack_block(ratings) == expected


def test_popular_game_normal_equations_use_bounded_memory():
    ids = np.arange(240_000)
    fixed_factors = np.random.default_rng(9).normal(size=(50, 10))
    packed_block = blocks.pack_block(make_rating_block(ids * 0, ids % 50))
    received = blocks.ReceivedMessages(
        blocks.build_message_table(0, [(0, blocks.VECTORS, 0, fixed_factors)]), 10
    )
    actual = []
    assert (
        measure_peak_mb(
            lambda: actual.extend(
                blocks.iter_normal_equations(
                    packed_block, received, np.empty((0, 10)), None
                )
            )
        )
        < 10
    )
    [(_, equations)] = actual
    assert equations[0] == pytest.approx(
        fixed_factors[ids % 50].T
        @ np.column_stack([fixed_factors[ids % 50], 1 + ids % 3])
    )
