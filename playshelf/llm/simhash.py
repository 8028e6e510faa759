"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before comparison and assigned to buckets of bounded size. Each bucket is searched
with a Gray-order index, and the resulting edges are merged into connected components. No matches are missed, and
no step holds all the members or pairs of a group in memory.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, explode, lit, xxhash64
from xxhash import xxh64_intdigest

from playshelf.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_starts,
)
from playshelf.llm.gray_index import GrayIndex
from playshelf.llm.selection import with_identity_as_id, keep_one_per_identity
from playshelf.llm.texts import map_texts, split_on_whitespace, to_utf8_buffers
from playshelf.operators.graph import component_labels, union_components
from playshelf.operators.joins import find_large_groups, skew_safe_join
from playshelf.session import task_count
from playshelf.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_CAPACITY = 1 << 16

_SEED = 42


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, text_offsets = split_on_whitespace(texts)
    data, word_offsets = to_utf8_buffers(words)
    joined = np.insert(data, word_offsets[1:], ord(" ")).tobytes()
    word_starts = word_offsets + np.arange(len(word_offsets))

    word_counts = np.diff(text_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_words = concat_ranges(text_offsets[:-1], shingle_counts)
    text_indices = offsets_to_row_indices(lengths_to_offsets(shingle_counts))
    ends = (
        word_starts[
            np.minimum(first_words + shingle_words, text_offsets[text_indices + 1])
        ]
        - 1
    )
    shingles = map(
        joined.__getitem__,
        map(slice, memoryview(word_starts[first_words]), memoryview(ends)),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(first_words)
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    text_starts = run_starts(text_indices)
    for bit in range(64):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, text_starts)
        fingerprints[shingle_counts > 0] |= (
            2 * bit_counts > shingle_counts[shingle_counts > 0]
        ).astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a bigint fingerprint whose bits are those set in over half of the word shingles' XXH64 hashes.

    A-Z is lowercased and words are split on ASCII whitespace. A text with fewer than `shingle_words` words forms
    a single shingle. A null text or one without words has the fingerprint 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def _refine_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unset bits of `mask` into disjoint blocks and return `mask` extended by each, as signed integers."""
    unset_bits = [
        -(1 << bit) if bit == 63 else 1 << bit
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]


def assign_bounded_buckets(
    fingerprints: DataFrame, max_distance: int, capacity: int
) -> DataFrame:
    """Return (bucket, fingerprint) such that any two distinct fingerprints within `max_distance` share a bucket.

    Such fingerprints agree on at least one of max_distance + 1 disjoint bit blocks, so each block is a bucket key.
    Buckets larger than `capacity` are split recursively on the remaining bits. This terminates because n remaining
    bits allow only 2 ** n distinct fingerprints.
    """
    pending, masks, finalized = (
        fingerprints.select("fingerprint", lit(0).cast("bigint").alias("mask")),
        [0],
        [],
    )
    while masks:
        mask_entries = (
            (lit(mask), lit(_refine_mask(mask, max_distance + 1))) for mask in masks
        )
        refined_masks = create_map(*chain.from_iterable(mask_entries)).cast(
            "map<bigint, array<bigint>>"
        )[col("mask")]
        bucketed = pending.withColumn("mask", explode(refined_masks))
        bucketed = bucketed.withColumn(
            "bucket", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        )
        oversized = find_large_groups(
            bucketed, ["mask", "bucket"], max(capacity, 2 << max_distance)
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            pending = materialize(bucketed.join(oversized, "bucket", "left_semi"))
            bucketed = bucketed.join(oversized, "bucket", "left_anti")
        finalized.append(bucketed.select("bucket", "fingerprint"))
    return reduce(DataFrame.union, finalized)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup rows sorted by bucket into [buckets, fingerprints] arrays so that no bucket spans two batches."""
    buffered = np.empty((2, 0), np.int64)
    for batch in batches:
        buffered = np.hstack(
            [buffered, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, buffered = np.hsplit(
            buffered, [np.searchsorted(buffered[0], buffered[0, -1])]
        )
        yield complete
    yield buffered


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each bucket's near-duplicate components, with at most one edge per fingerprint."""
    for buckets, fingerprints in _rebatch_by_bucket(batches):
        index = GrayIndex(buckets, fingerprints.view(np.uint64))
        roots = np.arange(len(buckets))
        for pairs in index.close_pairs(max_distance):
            roots = union_components(roots, np.stack(pairs))
        codes = index.codes.view(np.int64)
        non_root = codes != codes[roots]
        yield pa.record_batch({"src": codes[non_root], "dst": codes[roots][non_root]})


def fingerprint_components(
    fingerprinted: DataFrame,
    max_distance: int = MAX_DISTANCE,
    capacity: int = BUCKET_CAPACITY,
) -> DataFrame:
    """Add a component_id to (doc_id, fingerprint) rows: the minimum doc_id in the row's connected component."""
    fingerprinted = materialize(fingerprinted.select("doc_id", "fingerprint"))
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    buckets = assign_bounded_buckets(distinct, max_distance, capacity)
    partitioned = buckets.repartition(
        task_count(buckets.sparkSession), "bucket"
    ).sortWithinPartitions("bucket")
    edges = partitioned.mapInArrow(
        partial(_find_spanning_edges, max_distance=max_distance),
        "src bigint, dst bigint",
    )

    labels = component_labels(edges).withColumnRenamed("node", "fingerprint")
    labelled = materialize(distinct.join(labels, "fingerprint"))
    with_min_id = skew_safe_join(
        labelled,
        labelled.groupBy("label").agg(F.min("first_id").alias("least_id")),
        "label",
    )
    components = distinct.join(
        with_min_id.select("fingerprint", "least_id"), "fingerprint", "left"
    )
    components = components.select(
        "fingerprint", coalesce("least_id", "first_id").alias("component_id")
    )
    return skew_safe_join(fingerprinted, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of `documents` (doc_id, text).

    Fingerprints match if their Hamming distance is at most `max_distance`. Null and empty texts share the
    fingerprint 0 and are matched like any other. Duplicate rows are preserved, and component_id is null only if
    every id in the component is null.
    """
    fingerprinted = documents.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return fingerprint_components(fingerprinted, max_distance)


def remove_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group, the one with the minimum id, with all its columns. Ids may be null or duplicated."""
    groups = find_near_duplicate_groups(
        with_identity_as_id(documents), shingle_words, max_distance
    )
    return keep_one_per_identity(documents, groups.select("component_id"))
