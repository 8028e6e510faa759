"""Packing of tokenized documents into fixed-length training sequences.

Uses the Sum-of-Squares algorithm for online bin packing (Csirik et al., 2006). Each task packs its own partition
in a streaming pass, so neither texts nor token ids are shuffled.
"""

from collections.abc import Iterator
from itertools import count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from playshelf.llm.texts import arrow_schema, split_text_batches
from playshelf.llm.token_ids import Encoder, default_tokenizer_path

SEQUENCE_LENGTH = 1024
MAX_OPEN_TOKENS = 1 << 23

_ID_BYTES = 4
_BATCH_BYTES = 2 << 20
_SEGMENT_SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, ids binary, sequence_id bigint, offset bigint"


class Piece(NamedTuple):
    """A contiguous segment of a document's token ids, beginning at offset `start`."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class SumOfSquaresPacker:
    """Packs segments into windows of `length` tokens. `levels[h]` counts the open windows containing h tokens.

    Keeping these counts small and balanced leaves a gap of nearly every size available, so most segments fit exactly.
    """

    def __init__(self, length: int):
        self.length, self.open_windows = length, 0
        self.levels = np.zeros(length + 1, np.int64)
        self._windows: list[list[list[Piece]]] = [[] for _ in range(length)]

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding `size` tokens minimises the sum of squared counts.

        Ties go to the highest level. Level 0 means a new window.
        """
        source_counts = self.levels[: self.length - size + 1]
        target_counts = self.levels[size:]
        cost_delta = 2 * (target_counts - source_counts) + 2
        # Empty and full windows are excluded from the sum.
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        self.open_windows -= 1
        return self._windows[level].pop()

    def add(self, segment: Piece) -> Iterator[list[Piece]]:
        """Add a document and yield any completed windows. An oversized document first fills whole windows."""
        while len(segment.ids) > self.length:
            head, segment = segment.cut(self.length)
            yield [head]
        level = self.best_level(len(segment.ids))
        window = self._take(level) if level else []
        level = level + len(segment.ids)
        # Copy the ids, as a view would keep the document's entire array in memory while the window is open.
        window.append(segment._replace(ids=segment.ids.copy()))
        if level == self.length:
            yield window
        else:
            self.levels[level] += 1
            self.open_windows += 1
            self._windows[level].append(window)

    def close(self, top_up: bool) -> Iterator[list[Piece]]:
        """Flush all open windows. With `top_up`, the emptiest windows are first split to fill the fullest."""
        pending: list[Piece] = []
        while self.open_windows:
            level = int(np.flatnonzero(self.levels)[-1])
            window = self._take(level)
            free_space = self.length - level
            while top_up and free_space and (pending or self.open_windows):
                pending = pending or self._take(int(np.flatnonzero(self.levels)[0]))
                head, tail = pending.pop().cut(free_space)
                window.append(head)
                free_space -= len(head.ids)
                if len(tail.ids):
                    pending.append(tail)
            yield window
        if pending:
            yield pending


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    length: int = SEQUENCE_LENGTH,
    separator: int = 0,
    top_up: bool = True,
    open_tokens: int = MAX_OPEN_TOKENS,
) -> DataFrame:
    """Pack `documents` (doc_id, text), returning segments (doc_id, start, length, doc_tokens, sequence_id, offset, ids).

    Each document is encoded as its token ids followed by `separator`, so a null or empty text is just the separator.
    Rows are not deduplicated. `ids` holds little-endian unsigned 32-bit integers. `start` is the segment's token
    offset in the document, and `offset` is its offset in the sequence. Sequence ids are unique but not consecutive.

    Open windows are flushed when the task ends or their total capacity reaches `open_tokens`. With `top_up`, a flush
    leaves at most one partial window at the cost of a few more splits; without it, only oversized documents are split.
    """
    tokenizer_json = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    schema = arrow_schema(_SEGMENT_SCHEMA)

    def to_record_batches(
        windows: list[list[Piece]], sequence_ids: Iterator[int]
    ) -> Iterator[pa.RecordBatch]:
        rows = []
        for window, sequence_id in zip(windows, sequence_ids):
            offset = 0
            for *metadata, ids in window:
                rows.append(
                    (
                        *metadata,
                        ids.astype("<u4", copy=False).tobytes(),
                        sequence_id,
                        offset,
                    )
                )
                offset += len(ids)
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sequence_ids = None
        packer = SumOfSquaresPacker(length)
        for batch in split_text_batches(batches, _BATCH_BYTES):
            if encoder is None:
                encoder = Encoder(tokenizer_json)
                sequence_ids = count(batch["task"][0].as_py() << 32)
            (ids, offsets), completed = encoder.encode(batch["text"]), []
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist()), strict=True
            ):
                completed += packer.add(
                    Piece(
                        doc_id,
                        0,
                        end - start + 1,
                        np.append(ids[start:end], np.uint32(separator)),
                    )
                )
                if packer.open_windows * length >= open_tokens:
                    completed += packer.close(top_up)
            yield from to_record_batches(completed, sequence_ids)
        if encoder is not None:
            yield from to_record_batches(list(packer.close(top_up)), sequence_ids)

    # Sort within partitions so that packing is deterministic across task retries.
    sorted_docs = documents.select("doc_id", "text").sortWithinPartitions(
        "doc_id", "text"
    )
    segments = sorted_docs.withColumn("task", spark_partition_id()).mapInArrow(
        pack_partition, _SEGMENT_SCHEMA
    )
    segment_length = (octet_length("ids") / _ID_BYTES).cast("bigint").alias("length")
    return segments.select(
        "doc_id", "start", segment_length, "doc_tokens", "sequence_id", "offset", "ids"
    )


def assemble_sequences(
    segments: DataFrame, length: int = SEQUENCE_LENGTH, padding: int = 0
) -> DataFrame:
    """Concatenate segments into one (sequence_id, tokens, doc_ids, offsets, ids) row per sequence.

    `offsets` holds the start of each segment. `ids` is padded to `length` with `padding`, unless `tokens` is a
    power of two.
    """
    sorted_segments = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_segments.alias("parts")
    )
    pad_length = (
        when(bit_count("tokens") == 1, 0).otherwise(length - col("tokens")).cast("int")
    )
    pad_bytes = unhex(
        repeat(lit(padding.to_bytes(_ID_BYTES, "little").hex()), pad_length)
    )
    ids = concat(
        aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)), pad_bytes
    )
    metadata_cols = col("parts.doc_id").alias("doc_ids"), col("parts.offset").alias(
        "offsets"
    )
    return sequences.select("sequence_id", "tokens", *metadata_cols, ids.alias("ids"))
