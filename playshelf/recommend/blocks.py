"""NumPy kernels for `least_squares`: pack a block of ratings, accumulate its normal equations and route its vectors.

A user block and an app block can each derive their shared keys from their own ratings. Both sort those keys in
ascending order, so vectors are sent without ids and no id lookup is needed.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playshelf.functions.parcels import (
    compress_doubles,
    decompress_doubles,
    serialize_table,
    deserialize_tables,
)
from playshelf.functions.slices import bounded_slices
from playshelf.functions.vectors import (
    quantized_dtype,
    quantize_vectors,
    dequantize_vectors,
)

MESSAGE_SCHEMA = "block int, kind int, sender int, number int, values binary"
# A message holds a batch of vectors, a hot key's vector or partial normal equations, or a sum of outer products.
VECTORS, COMPACT_VECTORS, DEFLATED_VECTORS, HOT_VECTOR, HOT_EQUATIONS, PRODUCTS = range(
    6
)

_MESSAGE_FIELDS = [
    *((name, pa.int32()) for name in ("block", "kind", "sender", "number")),
    ("values", pa.binary()),
]
_RATINGS_PER_ROW = 32_768
_RATINGS_AT_ONCE = 8192
_VECTORS_PER_MESSAGE = 2048
_MESSAGES_PER_BATCH = 32
_RATINGS_PER_SORT = 100_000
# For smaller payloads, Huffman table overhead cancels out much of the compression gain.
_MIN_BYTES_TO_DEFLATE = 4096


def _factorize_ids(ids: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct ids in ascending order and the index of each input id among them."""
    unique_ids = pc.unique(ids).sort()
    return unique_ids, np.asarray(pc.index_in(ids, unique_ids))


def _iter_range_masks(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield masks for ascending ranges of `codes`, each covering a bounded number of rows or a single code."""
    for code_range in bounded_slices(np.bincount(codes), _RATINGS_PER_SORT):
        if (mask := (codes >= code_range.start) & (codes < code_range.stop)).any():
            yield mask


def _build_slots_and_routes(
    rows: pa.Table, key: np.ndarray, hot: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's slot, the keys to send and their count per destination block, processing blocks in batches."""
    other_blocks = np.asarray(rows["other_block"])
    slots = np.empty(len(rows), np.int32)
    offset = 0
    sent = []
    sent_counts = np.zeros(other_blocks.max() + 1, np.int32)
    for mask in _iter_range_masks(other_blocks):
        batch = rows.select(["other", "other_hot"]).filter(mask)
        key_codes = key[mask]
        (other_ids, other_codes), other_block = _factorize_ids(
            batch["other"]
        ), other_blocks[mask].astype(np.int64)
        batch_slots = -1 - np.asarray(batch["other_hot"])
        is_unsplit = batch_slots == 0
        required, inverse = np.unique(
            (other_block * len(other_ids) + other_codes)[is_unsplit],
            return_inverse=True,
        )
        batch_slots[is_unsplit] = offset + inverse
        slots[mask], offset = batch_slots, offset + len(required)
        routes = np.sort((other_block * len(hot) + key_codes)[hot[key_codes] < 0])
        dest_blocks, routed_keys = np.divmod(
            routes[np.diff(routes, prepend=-1) > 0], len(hot)
        )
        sent.append(routed_keys.astype(np.int32))
        sent_counts += np.bincount(dest_blocks, minlength=len(sent_counts))
    return slots, np.concatenate(sent), sent_counts


def _sort_slots_and_ratings(
    rows: pa.Table, key: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort slots and ratings by key, other id and rating, processing keys in batches."""
    sorted_slots = np.empty_like(slots)
    sorted_ratings = np.empty(len(rows))
    offset = 0
    for mask in _iter_range_masks(key):
        batch = rows.select(["other", "rating"]).filter(mask)
        ratings = np.asarray(batch["rating"])
        out_slice = slice(offset, offset + len(batch))
        order = np.lexsort((ratings, _factorize_ids(batch["other"])[1], key[mask]))
        sorted_slots[out_slice], sorted_ratings[out_slice], offset = (
            slots[mask][order],
            ratings[order],
            out_slice.stop,
        )
    return sorted_slots, sorted_ratings


def pack_block(rows: pa.Table) -> pa.Table:
    """Pack a block's (key, hot, other, other_hot, other_block, rating) rows into lists split into numbered pieces.

    For each key, the lists store its id, rating count and hot key index (-1 if not hot). For each rating, they store
    its value and the slot of the opposite side's vector. `sent` lists the keys each destination block needs, and
    `sent_counts` the number per block. Ratings are sorted so floating-point rounding is independent of input order.
    """
    keys, key_codes = _factorize_ids(rows["key"])
    counts = np.bincount(key_codes)
    hot = np.empty(len(keys), np.int32)
    hot[key_codes], block = rows["hot"], rows["block"][0]
    # Drop columns after their last use. This frees their memory unless the caller still holds a reference.
    rows = rows.drop_columns(["key", "hot", "block"])
    slots, sent, sent_counts = _build_slots_and_routes(rows, key_codes, hot)
    rows = rows.select(["other", "rating"])
    pa.default_memory_pool().release_unused()
    slots, ratings = _sort_slots_and_ratings(rows, key_codes, slots)
    int_arrays = {
        "counts": counts,
        "hot": hot,
        "slots": slots,
        "sent": sent,
        "sent_counts": sent_counts,
    }
    arrays = {name: pa.array(values, pa.int32()) for name, values in int_arrays.items()}
    arrays |= {"ratings": ratings, "keys": keys}
    pieces = np.arange(len(rows) // _RATINGS_PER_ROW + 1, dtype=np.int32)
    columns = {"block": pa.repeat(block, len(pieces)), "piece": pieces}
    for name, values in arrays.items():
        columns[name] = pa.ListArray.from_arrays(
            np.linspace(0, len(values), len(pieces) + 1, dtype=np.int32), values
        )
    return pa.table(columns)


def arrange_parcels(parcels: pa.Table) -> pa.Table:
    """Deserialize the input rows, apply `pack_block` and serialize each piece of the resulting lists."""
    pieces = pack_block(deserialize_tables(parcels["parcel"]))
    result = pieces.select(["block", "piece"])
    for name in pieces.drop_columns(result.column_names).column_names:
        result = result.append_column(
            name,
            pa.array(
                [
                    serialize_table(pa.table({name: cell.values}))
                    for cell in pieces[name]
                ]
            ),
        )
    return result


def whole(pieces: pa.Table, name: str) -> pa.Array:
    """Reassemble one list column from the output of `pack_block` or `arrange_parcels` into a single array."""
    cells = [pieces[name][row] for row in np.argsort(pieces["piece"].to_numpy())]
    if pa.types.is_list(pieces[name].type):
        return pa.concat_arrays([cell.values for cell in cells])
    return deserialize_tables(cells)[name].combine_chunks()


def decode_messages(
    messages: pa.Table, grow: Callable[[np.ndarray], np.ndarray] | None = None
) -> pa.Table:
    """Decompress deflated payloads. If `grow` is given, treat the payloads as seeds and expand them into vectors."""
    kinds = np.asarray(messages["kind"])
    if grow is None and DEFLATED_VECTORS not in kinds:
        return messages
    data, offsets = bytearray(), [0]
    for kind, cell in zip(kinds, messages["values"]):
        payload = (
            decompress_doubles(cell.as_py()).tobytes()
            if kind == DEFLATED_VECTORS
            else cell.as_py()
        )
        data += grow(np.frombuffer(payload)).tobytes() if grow else payload
        offsets.append(len(data))
    buffers = [None, pa.py_buffer(np.array(offsets, np.int64)), pa.py_buffer(data)]
    decoded = messages.drop_columns(["kind", "values"])
    decoded = decoded.append_column(
        "kind", pa.array(np.where(kinds == DEFLATED_VECTORS, VECTORS, kinds))
    )
    return decoded.append_column(
        "values", pa.Array.from_buffers(pa.large_binary(), len(kinds), buffers)
    )


class ReceivedMessages:
    """Messages received by one block. Vector batches must be either all quantized or all full precision.

    Vectors are read directly from the Arrow buffers, since they account for most of a task's memory.
    """

    def __init__(self, messages: pa.Table, size: int):
        self.size, self._values = size, messages["values"]
        self._kinds, senders, self._numbers = (
            np.asarray(messages[name]) for name in ("kind", "sender", "number")
        )
        self._order = np.lexsort((self._numbers, senders))
        self._is_compact = COMPACT_VECTORS in self._kinds
        self._width = width = (
            quantized_dtype(size).itemsize if self._is_compact else 8 * size
        )
        lengths = np.asarray(pc.binary_length(self._values))
        vector_rows = self._order[
            np.isin(self._kinds[self._order], (VECTORS, COMPACT_VECTORS))
        ]
        self._places = np.repeat(
            lengths.cumsum()[vector_rows] - lengths[vector_rows].cumsum(),
            lengths[vector_rows] // width,
        )
        self._places += np.arange(0, width * len(self._places), width)
        self._chunks = []
        for chunk in filter(len, self._values.chunks):
            _, offsets, data = chunk.cast(pa.large_binary()).buffers()
            start, end = np.frombuffer(offsets, np.int64)[
                [chunk.offset, chunk.offset + len(chunk)]
            ]
            self._chunks.append(np.frombuffer(data[start:end], np.uint8))

    def of_kind(self, kind: int) -> Iterator[tuple[int, np.ndarray]]:
        for row in self._order[self._kinds[self._order] == kind]:
            yield self._numbers[row], np.frombuffer(self._values[row].as_py())

    def vectors(self, slots: np.ndarray, hot_vectors: np.ndarray) -> np.ndarray:
        """Return the vector for each slot. Negative slots (-1, -2, ...) refer to hot keys."""
        result = np.empty((len(slots), self.size))
        is_hot = slots < 0
        offsets = np.full(len(slots), -1)
        result[is_hot], offsets[~is_hot] = (
            hot_vectors[-1 - slots[is_hot]],
            self._places[slots[~is_hot]],
        )
        for chunk in self._chunks:
            in_chunk = (offsets >= 0) & (offsets < len(chunk))
            if in_chunk.any():
                result[in_chunk] = self._read(chunk, offsets[in_chunk])
            offsets -= len(chunk)
        return result

    def _read(self, chunk: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        raw = np.lib.stride_tricks.sliding_window_view(chunk, self._width)[
            offsets
        ].ravel()
        if self._is_compact:
            return dequantize_vectors(raw.view(quantized_dtype(self.size)))
        return raw.view(float).reshape(-1, self.size)


def iter_normal_equations(
    pieces: pa.Table,
    received: ReceivedMessages,
    hot_vectors: np.ndarray,
    confidence: float | None,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the normal equations (square matrix and right-hand side) for the block's keys in batches."""
    counts, slots, ratings = (
        np.asarray(whole(pieces, name)) for name in ("counts", "slots", "ratings")
    )
    offsets = np.append(0, counts.cumsum())

    def sum_equations(batch: slice, key_offsets: np.ndarray) -> np.ndarray:
        fixed_factors = received.vectors(slots[batch], hot_vectors).T.copy()
        rating = ratings[batch]
        terms = (
            [fixed_factors, rating]
            if confidence is None
            else [confidence * rating * fixed_factors, 1 + confidence * rating]
        )
        terms = np.vstack(terms)
        return np.stack(
            [
                np.add.reduceat(factor * terms, key_offsets, axis=1).T
                for factor in fixed_factors
            ],
            axis=1,
        )

    for keys in bounded_slices(counts, _RATINGS_AT_ONCE):
        start, end = offsets[keys.start], offsets[keys.stop]
        # Only a single-key slice can span more than one batch of ratings.
        batch_bounds = pairwise([*range(start, end, _RATINGS_AT_ONCE), end])
        yield keys, reduce(
            np.add,
            (
                sum_equations(slice(*bounds), offsets[keys] - start)
                for bounds in batch_bounds
            ),
        )


def squared_error(
    pieces: pa.Table,
    received: ReceivedMessages,
    hot_vectors: np.ndarray,
    factors: np.ndarray,
) -> float:
    """Return the sum of squared prediction errors for the block's ratings, given its keys' `factors`."""
    counts, slots, ratings = (
        np.asarray(whole(pieces, name)) for name in ("counts", "slots", "ratings")
    )
    end_offsets, total = counts.cumsum(), 0.0
    for start in range(0, len(slots), _RATINGS_AT_ONCE):
        batch = np.arange(start, min(start + _RATINGS_AT_ONCE, len(slots)))
        key_factors = factors[np.searchsorted(end_offsets, batch, side="right")]
        total += np.square(
            ratings[batch]
            - (key_factors * received.vectors(slots[batch], hot_vectors)).sum(axis=1)
        ).sum()
    return total


def route_factors(
    pieces: pa.Table, factors: np.ndarray, quantize: bool
) -> Iterator[tuple]:
    """Yield (block, kind, number, values) messages routing non-hot keys' `factors` to the blocks that need them."""
    sent = np.asarray(whole(pieces, "sent"))
    end_offsets = np.cumsum(whole(pieces, "sent_counts"))
    kind, factors = (
        (COMPACT_VECTORS, quantize_vectors(factors)) if quantize else (VECTORS, factors)
    )
    for block, (start, end) in enumerate(pairwise([0, *end_offsets])):
        for number, offset in enumerate(range(start, end, _VECTORS_PER_MESSAGE)):
            yield block, kind, number, factors[
                sent[offset : min(offset + _VECTORS_PER_MESSAGE, end)]
            ]


def _encode_message(
    sender: int, block: int, kind: int, number: int, values: np.ndarray
) -> tuple:
    if kind == VECTORS and values.nbytes >= _MIN_BYTES_TO_DEFLATE:
        return block, DEFLATED_VECTORS, sender, number, compress_doubles(values)
    return block, kind, sender, number, values.tobytes()


def build_message_table(sender: int, messages: Iterable[tuple]) -> pa.Table:
    """Build a table matching MESSAGE_SCHEMA from (block, kind, number, values) tuples."""
    rows = (_encode_message(sender, *message) for message in messages)
    schema, batches = pa.schema(_MESSAGE_FIELDS), []
    while batch := list(islice(rows, _MESSAGES_PER_BATCH)):
        batches.append(pa.record_batch(list(map(list, zip(*batch))), schema=schema))
    return pa.Table.from_batches(batches, schema)
