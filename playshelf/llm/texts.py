"""Utilities for chunking and tokenizing batches of texts as flat byte arrays.

Null texts are treated as empty throughout. A text is never split across chunks, so task memory scales with the
larger of CHUNK_BYTES and the task's longest text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playshelf.llm.arrays import extend_hash, lengths_to_offsets, chunk_slices

CHUNK_BYTES = 1 << 20

_SPACE, _WORD, _SYMBOL = 0, 1, 2
# Lead bytes of the UTF-8 punctuation and symbol ranges, mapped to their character length in bytes.
_SYMBOL_LEAD_BYTES = {0xC2: 2, 0xE2: 3}
# Lead bytes of kana and Han characters. They are written without spaces, so each character starts a new word.
_FIRST_IDEOGRAPH_LEAD = 0xE3
_LAST_IDEOGRAPH_LEAD = 0xE9
_HASH_BASE = 0xD1342543DE82EF95


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the per-text offsets."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow array of the byte ranges between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def text_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts totalling at most `max_bytes`. An oversized text gets its own slice."""
    return chunk_slices(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), max_bytes
    )


def split_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each `text` column holds at most `max_bytes`, or a single oversized text."""
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"], max_bytes):
            yield batch[chunk]


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, one chunk at a time. It must return one value per text."""

    @arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_chunk_slices(texts)]
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for every filter on its result.
    return apply_in_chunks.asNondeterministic()(text)


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return the flattened words and the per-text offsets."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = split.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), lengths_to_offsets(is_word)[split.offsets.to_numpy()]


@dataclass(frozen=True)
class Spans:
    """Byte spans within a batch of texts. `offsets` delimits the spans of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each span from prefix sums over all bytes."""
        powers = np.cumprod(np.full(len(self.data), _HASH_BASE, np.uint64))
        prefix_sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(np.multiply(powers, self.data, out=powers), out=prefix_sums[1:])
        powers.fill(pow(_HASH_BASE, -1, 2**64))
        polynomials = (prefix_sums[self.ends] - prefix_sums[self.starts]) * np.cumprod(
            powers, out=powers
        )[self.starts]
        return extend_hash(polynomials, (self.ends - self.starts).view(np.uint64))


def tokenize(texts: pa.Array, symbols: bool = False) -> Spans:
    """Split texts into lowercase alphanumeric runs. With `symbols`, also emit runs of other visible characters."""
    data, text_offsets = to_utf8_buffers(pc.utf8_lower(texts))
    class_lookup = [
        (
            _SPACE
            if byte <= 32
            else _WORD if byte > 127 or chr(byte).isalnum() else _SYMBOL
        )
        for byte in range(256)
    ]
    byte_class = np.append(
        np.array(class_lookup, np.uint8).take(data), np.uint8(_SPACE)
    )
    for lead_byte, length in _SYMBOL_LEAD_BYTES.items():
        byte_class[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            _SYMBOL
        )
    is_boundary = np.append(
        (data >= _FIRST_IDEOGRAPH_LEAD) & (data <= _LAST_IDEOGRAPH_LEAD), True
    )
    is_boundary[1:] |= byte_class[1:] != byte_class[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(
        byte_class[boundaries] != _SPACE if symbols else byte_class[boundaries] == _WORD
    )
    starts = boundaries[token_indices]
    return Spans(
        data,
        starts,
        boundaries[token_indices + 1],
        np.searchsorted(starts, text_offsets),
    )
