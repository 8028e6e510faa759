"""Document scoring with an n-gram language model trained on the corpus itself.

The model is unpruned and larger than the text, so it is never broadcast or assembled in one place. The corpus is
split into blocks. For each order, from highest to lowest, counts are aggregated across blocks and each block receives
the global totals for its n-grams. Each block then builds and traverses the part of the backoff automaton reachable
from its texts. Words and n-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id
from xxhash import xxh3_64_intdigest

from playshelf.llm.arrays import (
    distinct_hashes,
    extend_hash,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from playshelf.llm.automaton import (
    END,
    START,
    BackoffAutomaton,
    NgramCounts,
    NgramTable,
)
from playshelf.llm.shared_sums import (
    FAN_BITS,
    SLICE_SCHEMA,
    KeyPartitioner,
    compress_integers,
    read_sums,
    compute_shared_sums,
    unpack,
)
from playshelf.llm.texts import split_text_batches, split_on_whitespace
from playshelf.sources.scratch import (
    materialize,
    scratch_folder,
    shuffles_released,
    temporary_scratch,
)

BLOCK_BYTES = 6 << 20

_START_NUMBER, _END_NUMBER = 0, 1
_STATS_BATCH_ROWS = 32

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, training array<boolean>, vocabulary binary, words binary"
)
_NGRAM_STATS_SCHEMA = "order bigint, seen bigint, once bigint, twice bigint, total bigint, occurrences bigint"
_SCORE_SCHEMA = "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def _to_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode texts into blocks of word ids. Frequent words get the lowest ids, which compress best."""
    for batch in split_text_batches(batches, block_bytes):
        words, offsets = split_on_whitespace(batch["text"])
        encoded = words.cast(pa.large_binary()).dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        indices = encoded.indices.to_numpy()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )
        by_frequency = np.lexsort((hashes, -np.bincount(indices)))
        vocabulary = np.append([START, END], hashes[by_frequency])

        lengths = np.diff(offsets)
        padded_offsets = lengths_to_offsets(lengths + 2)
        word_ids = np.full(padded_offsets[-1], _END_NUMBER)
        word_ids[padded_offsets[:-1]] = _START_NUMBER
        word_ids[concat_ranges(padded_offsets[:-1] + 1, lengths)] = (
            np.argsort(by_frequency) + 2
        )[indices]
        block = {"doc_ids": batch["doc_id"], "training": batch["training"]}
        block = {
            name: pa.ListArray.from_arrays([0, len(batch)], column)
            for name, column in block.items()
        }
        compressed = {
            "vocabulary": [
                compress_integers(np.diff(vocabulary, prepend=np.uint64(0)))
            ],
            "words": [compress_integers(word_ids)],
        }
        yield pa.record_batch(block | compressed)


class _BlockNgrams(NamedTuple):
    """A block's distinct n-grams of one order.

    `keys` holds their hashes, `ends` the end position of one occurrence of each, and `which` the index of the
    n-gram ending at each word.
    """

    keys: np.ndarray
    ends: np.ndarray
    which: np.ndarray


@dataclass(frozen=True)
class _Block:
    """Concatenated texts, encoded as indices into a `vocabulary` of word hashes."""

    part: int
    doc_ids: pa.Array
    training: np.ndarray
    vocabulary: np.ndarray
    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, row: pa.Table) -> "_Block":
        vocabulary = np.cumsum(unpack(row["vocabulary"][0].as_py()).view(np.uint64))
        words = unpack(row["words"][0].as_py())
        offsets = np.append(np.flatnonzero(words == _START_NUMBER), len(words))
        training = row["training"][0].values.to_numpy(zero_copy_only=False)
        return cls(
            row["part"][0].as_py(),
            row["doc_ids"][0].values,
            training,
            vocabulary,
            words,
            offsets,
        )

    def _before(self, values: np.ndarray) -> np.ndarray:
        """Lag `values` by one word within each text, treating the text as left-padded with START tokens."""
        lagged = np.roll(values, 1)
        lagged[self.offsets[:-1]] = values[self.offsets[:-1]]
        return lagged

    def table(self, order: int) -> _BlockNgrams:
        if order == 1:
            keys, _, rank = distinct_hashes(
                extend_hash(np.zeros(1, np.uint64), self.vocabulary)
            )
            ngram_idx = rank[self.words]
            ends = np.empty(len(keys), np.int64)
            ends[ngram_idx] = np.arange(len(ngram_idx))
            return _BlockNgrams(keys, ends, ngram_idx)
        hashes = extend_hash(np.zeros(1, np.uint64), self.vocabulary)[self.words]
        word_hashes = self.vocabulary[self.words]
        for _ in range(order - 1):
            hashes = extend_hash(self._before(hashes), word_hashes)
        return _BlockNgrams(*distinct_hashes(hashes))

    def grams(self, table: _BlockNgrams, lower_order_idx: np.ndarray) -> NgramTable:
        """Link each n-gram to its history and suffix, given the index of the (n-1)-gram ending at each word."""
        return NgramTable(
            table.keys,
            self._before(lower_order_idx)[table.ends],
            lower_order_idx[table.ends],
        )

    def occurrences(self, table: _BlockNgrams) -> np.ndarray:
        training_mask = np.repeat(self.training, np.diff(self.offsets)) & (
            self.words != _START_NUMBER
        )
        return np.bincount(table.which[training_mask], minlength=len(table.keys))


def _count_highest_order(
    batches: Iterator[pa.RecordBatch], slicer: KeyPartitioner, order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            block = _Block.of(batch[row : row + 1])
            table = block.table(order)
            yield from slicer.slices(
                block.part, table.keys, [block.occurrences(table)]
            ).to_batches()


def _count_lower_order(
    slicer: KeyPartitioner, order: int, row: pa.Table, answers: pa.Table
) -> pa.Table:
    """Compute a block's partial (count, followers, total) for `order` from the higher-order n-grams it owns.

    Unigrams include their occurrence count as a fourth value.
    """
    block = _Block.of(row)
    table = block.table(order)
    higher_order, (is_owned, (count, *_)) = block.grams(
        block.table(order + 1), table.which
    ), read_sums(answers)
    owned_idx = np.flatnonzero(is_owned & (count > 0))
    bincount = partial(np.bincount, minlength=len(table.keys))
    values = [
        bincount(higher_order.suffix[owned_idx]),
        bincount(higher_order.history[owned_idx]),
        bincount(higher_order.history[owned_idx], count[owned_idx]),
    ]
    return slicer.slices(
        block.part,
        table.keys,
        [*values, block.occurrences(table)] if order == 1 else values,
    )


def _compute_ngram_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for order in batch["order"].unique().to_pylist():
            for order_batch in (
                pa.table(batch)
                .filter(pc.equal(batch["order"], order))
                .to_batches(_STATS_BATCH_ROWS)
            ):
                is_owned, sums = read_sums(order_batch)
                count = sums[0] * is_owned
                occurrences = sums[-1] * is_owned
                stats = {"seen": count > 0, "once": count == 1, "twice": count == 2}
                stats |= {"total": count, "occurrences": occurrences}
                yield pa.record_batch(
                    {"order": [order]}
                    | {name: [values.sum()] for name, values in stats.items()}
                )


def _estimate_discount(census: Row) -> float:
    """Compute Ney's discount from the n-grams seen once and twice, smoothed to stay strictly between 0 and 1."""
    return (census.once + 1) / (census.once + 2 * census.twice + 2)


def _score_block(census: dict[int, Row], row: pa.Table, answers: pa.Table) -> pa.Table:
    block, unigram_stats = _Block.of(row), census[1]
    occurrences = np.zeros(len(block.words), np.int64)

    def iter_orders() -> Iterator[tuple[NgramTable, NgramCounts]]:
        lower_order_idx = np.zeros(len(block.words), np.int32)
        for order in sorted(census):
            table, (_, sums) = block.table(order), read_sums(
                answers.filter(pc.equal(answers["order"], order))
            )
            if order == 1:
                sums[-1].take(table.which, out=occurrences)
            yield block.grams(table, lower_order_idx), NgramCounts(
                _estimate_discount(census[order]), *sums[:3]
            )
            lower_order_idx = table.which

    scores = BackoffAutomaton(
        iter_orders(), unigram_stats.seen, unigram_stats.total
    ).traverse(block.vocabulary[block.words])
    base_scores = np.log10(
        (occurrences + 1) / (unigram_stats.occurrences + unigram_stats.seen + 1)
    )
    base_scores[block.offsets[:-1]] = 0
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "training": block.training,
            "n_tokens": np.diff(block.offsets) - 1,
            "n_known": row_sums(np.sign(occurrences), block.offsets),
            "base_score": row_sums(base_scores, block.offsets),
            "score": row_sums(scores, block.offsets),
        }
    )


def score_documents(
    documents: DataFrame,
    training: Column,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
    fan_bits: int = FAN_BITS,
) -> DataFrame:
    """Score all `documents` (doc_id, text) with a Kneser-Ney model trained on the rows where `training` is true.

    Texts are tokenized by lower-casing A-Z, splitting on ASCII whitespace and appending an end token. A null or
    empty text has only the end token. Rows are not deduplicated before counting or scoring. Output columns:

    - doc_id and training, with null training flags replaced by false;
    - n_tokens, the token count, and n_known, how many of those tokens occur in the training set;
    - train_tokens, the number of tokens in the training set;
    - score, the text's log10 probability, and base_score, the same under an add-one unigram model. Both are 0 if
      the training set is empty. Training texts are scored in-sample, so do not compare them with held-out texts.

    `block_bytes` and `fan_bits` limit per-task memory and do not affect the result.
    """
    spark = documents.sparkSession
    is_training = coalesce(training, lit(False)).alias("training")
    texts = documents.select(col("doc_id").cast("bigint"), "text", is_training)
    blocks = texts.mapInArrow(
        partial(_to_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
    )
    blocks = materialize(blocks.withColumn("part", monotonically_increasing_id()))
    partitioner = KeyPartitioner(blocks.count(), fan_bits)
    sums_per_order = []

    def cogroup_with_blocks(sums: DataFrame, func: partial, schema: str) -> DataFrame:
        cogrouped = blocks.groupBy("part").cogroup(sums.groupBy("part"))
        return cogrouped.applyInArrow(
            lambda block, block_sums: func(block, block_sums), schema
        )

    for n in range(order, 0, -1):
        if sums_per_order:
            slices = cogroup_with_blocks(
                sums_per_order[-1],
                partial(_count_lower_order, partitioner, n),
                SLICE_SCHEMA,
            )
        else:
            slices = blocks.mapInArrow(
                partial(_count_highest_order, slicer=partitioner, order=order),
                SLICE_SCHEMA,
            )
        # The slices are much larger than the aggregated sums, so only the sums are kept between orders.
        path = scratch_folder(spark, "sums")
        with temporary_scratch(spark), shuffles_released(spark):
            compute_shared_sums(slices, partitioner).write.parquet(path)
        sums_per_order.append(spark.read.parquet(path).withColumn("order", lit(n)))

    sums = reduce(DataFrame.union, sums_per_order)
    partial_stats = sums.mapInArrow(_compute_ngram_stats, _NGRAM_STATS_SCHEMA)
    totals = partial_stats.groupBy("order").agg(
        *(F.sum(name).alias(name) for name in partial_stats.columns[1:])
    )
    ngram_stats = {row.order: row for row in totals.collect()}
    train_tokens = (
        lit(ngram_stats[1].occurrences if ngram_stats else 0)
        .cast("bigint")
        .alias("train_tokens")
    )
    scores = cogroup_with_blocks(
        sums, partial(_score_block, ngram_stats), _SCORE_SCHEMA
    )
    return scores.select(
        "doc_id", "training", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
