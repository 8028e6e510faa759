"""Sum values by key across all parts of a corpus and return the totals to every part that contains the key.

This is equivalent to groupBy(key).sum() followed by a join, for key cardinality on the order of the corpus's token
count. As rows, the keys would take several times the space of the text, so they are range-partitioned and shuffled
as sorted, compressed arrays. A slice holds one part's data for one key range (the `area` column).

Each part is split into at most 2 ** FAN_BITS slices, and the merge fan-in is the same. A corpus with more parts
than that uses additional levels, as in a tree aggregation. Slices therefore stay long enough to compress well, and
each group stays about the size of one part, even if a hot key occurs in every part.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, shiftright, xxhash64

from playshelf.llm.arrays import distinct_hashes, lengths_to_offsets, run_starts
from playshelf.sources.scratch import materialize

FAN_BITS = 8

SLICE_SCHEMA = "area bigint, part bigint, keys binary, values array<binary>"
_SUMS_SCHEMA = "area bigint, part bigint, values array<binary>"


def compress_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers, grouping bytes by significance to improve the compression ratio."""
    byte_width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return bytes([byte_width]) + zstandard.compress(np.ascontiguousarray(planes), 1)


def unpack(packed: bytes) -> np.ndarray:
    low_plane, *high_planes = np.frombuffer(
        zstandard.decompress(packed[1:]), np.uint8
    ).reshape(packed[0], -1)
    values = low_plane.astype("<i8")
    for byte_index, plane in enumerate(high_planes, 1):
        values.view(np.uint8)[byte_index::8] = plane
    return values


def _keys(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed).view(np.uint64))


def _values(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [
        np.concatenate(list(map(unpack, column)))
        for column in zip(*rows["values"].to_pylist())
    ]


def read_sums(
    answers: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Decode all of one part's rows from `compute_shared_sums` into a key ownership mask and per-key sums.

    Each key is owned by exactly one part, so distinct keys can be counted downstream without double counting.
    """
    owned, *sums = _values(answers.sort_by("area"))
    return owned.astype(bool), sums


class _SliceMerger:
    """Merges slices from multiple parts for a single key range."""

    def __init__(self, slices: pa.Table):
        self._slices = slices.sort_by("part")
        slice_keys = list(map(_keys, self._slices["keys"].to_pylist()))
        self._offsets = lengths_to_offsets(list(map(len, slice_keys)))
        self.keys, self._firsts, self._which = distinct_hashes(
            np.concatenate(slice_keys)
        )

    def sums(self) -> list[np.ndarray]:
        sums = []
        for values in _values(self._slices):
            sums.append(np.zeros(len(self.keys), np.int64))
            np.add.at(sums[-1], self._which, values)
        return sums

    def answers(self, owned: np.ndarray | bool, sums: list[np.ndarray]) -> pa.Table:
        """Return the sums for each source part's keys. Each `owned` key is assigned to the first part that has it."""
        is_owner = np.zeros(len(self._which), bool)
        is_owner[self._firsts] = owned
        columns = [is_owner, *(totals[self._which] for totals in sums)]
        packed = [
            [compress_integers(column[start:end]) for column in columns]
            for start, end in pairwise(self._offsets)
        ]
        return self._slices.select(["area", "part"]).append_column(
            "values", pa.array(packed)
        )


def _reduce_slices(slices: pa.Table) -> pa.Table:
    merger = _SliceMerger(slices)
    return merger.answers(True, merger.sums())


def _scatter_sums(slices: pa.Table, answers: pa.Table) -> pa.Table:
    return _SliceMerger(slices).answers(*read_sums(answers))


@dataclass(frozen=True)
class KeyPartitioner:
    """Range-partitions the keys of `parts` parts on the next `bits` bits after those used by earlier levels."""

    parts: int
    fan_bits: int = FAN_BITS
    spent_bits: int = 0

    @property
    def bits(self) -> int:
        return min(max((self.parts - 1).bit_length(), 1), self.fan_bits)

    def slices(
        self, part_id: int, keys: np.ndarray, values: Sequence[np.ndarray]
    ) -> pa.Table:
        """Encode a part's keys and counts as SLICE_SCHEMA rows. Keys must be distinct, ascending 64-bit hashes."""
        range_ids = keys >> (64 - self.spent_bits - self.bits)
        deltas = np.diff(keys, prepend=np.uint64(0))
        starts = run_starts(range_ids)
        deltas[starts] = keys[starts]
        spans = [slice(start, end) for start, end in pairwise([*starts, len(keys)])]
        return pa.table(
            {
                "area": range_ids[starts].view(np.int64),
                "part": [part_id] * len(spans),
                "keys": [compress_integers(deltas[span]) for span in spans],
                "values": [
                    [compress_integers(column[span]) for column in values]
                    for span in spans
                ],
            }
        )


def compute_shared_sums(slices: DataFrame, slicer: KeyPartitioner) -> DataFrame:
    """Return the global sums (area, part, values) for each of the `slices` built by `slicer`. See `read_sums`."""
    num_groups = math.ceil(slicer.parts / 2**slicer.fan_bits)
    if num_groups <= 1:
        return slices.groupBy("area").applyInArrow(_reduce_slices, _SUMS_SCHEMA)
    next_slicer = KeyPartitioner(
        num_groups, slicer.fan_bits, slicer.spent_bits + slicer.bits
    )

    def merge_group(group_slices: pa.Table) -> pa.Table:
        merger = _SliceMerger(group_slices)
        return next_slicer.slices(
            group_slices["team"][0].as_py(), merger.keys, merger.sums()
        )

    grouped_slices = materialize(
        slices.withColumn("team", pmod(xxhash64("part"), num_groups))
    ).groupBy("area", "team")
    global_sums = materialize(
        compute_shared_sums(
            grouped_slices.applyInArrow(merge_group, SLICE_SCHEMA), next_slicer
        )
    )
    grouped_sums = global_sums.withColumn(
        "origin", shiftright("area", next_slicer.bits)
    ).groupBy("origin", "part")
    return grouped_slices.cogroup(grouped_sums).applyInArrow(
        _scatter_sums, _SUMS_SCHEMA
    )
