"""Lossless serialization of many rows or numbers into one binary value, to reduce shuffle size.

Every shuffled field takes at least eight bytes, and the default codec only compresses repeated sequences. Columnar
encoding stores the same values in a fraction of the space and leaves Spark with few rows to sort.
"""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

_ROWS_AT_ONCE = 200_000


def _parquet_encoding(kind: pa.DataType) -> str:
    if pa.types.is_string(kind) or pa.types.is_large_string(kind):
        return "DELTA_BYTE_ARRAY"
    return (
        "BYTE_STREAM_SPLIT"
        if pa.types.is_integer(kind) or pa.types.is_floating(kind)
        else "PLAIN"
    )


def serialize_table(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    encodings = {column.name: _parquet_encoding(column.type) for column in rows.schema}
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=False,
        column_encoding=encodings,
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def deserialize_tables(blobs: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Deserialize one or more `serialize_table` blobs and concatenate them in order."""
    return pa.concat_tables(
        pq.ParquetFile(blob.as_buffer()).read(use_threads=False) for blob in blobs
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= _ROWS_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def packed_by(
    batches: Iterable[pa.RecordBatch], group: str
) -> Iterator[pa.RecordBatch]:
    """Serialize rows by the numeric column `group`, yielding a (group, parcel) batch per bounded chunk of input."""
    for rows in _coalesce_batches(batches):
        rows = rows.sort_by(group)
        groups, starts, counts = np.unique(
            rows[group].to_numpy(), return_index=True, return_counts=True
        )
        blobs = [
            serialize_table(rows.slice(start, count))
            for start, count in zip(starts, counts)
        ]
        yield pa.record_batch({group: groups, "parcel": blobs})


def compress_doubles(values: np.ndarray) -> bytes:
    """Huffman-code each byte plane of the doubles separately, so signs and exponents take only a few bits."""
    planes = values.reshape(-1, 1).view(np.uint8).T
    encoder = zlib.compressobj(strategy=zlib.Z_HUFFMAN_ONLY)
    return (
        b"".join(
            encoder.compress(plane.tobytes()) + encoder.flush(zlib.Z_BLOCK)
            for plane in planes
        )
        + encoder.flush()
    )


def decompress_doubles(compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zlib.decompress(compressed), np.uint8)
        .reshape(8, -1)
        .T.ravel()
        .view(float)
    )
