"""Benchmark contamination detection for training documents.

Benchmark items are indexed, and every passage of every document is run as a BM25 query against the index.
Candidates that score above a threshold are then verified by word overlap, separately for the question and the
answer. The index is sent to the executors, so documents are scanned without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    concat,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    size,
    struct,
    when,
    xxhash64,
)

from playshelf.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from playshelf.llm.bm25 import InvertedIndex, compute_term_weights
from playshelf.llm.selection import with_identity_as_id, exclude_identities
from playshelf.llm.texts import arrow_schema, map_texts, split_text_batches, tokenize
from playshelf.sources.scratch import materialize

INDEX_WORDS = 1_000_000

_PASSAGE_BATCH_SIZE = 2048
_MATCH_SCHEMA = (
    "item_id bigint, bm25_share double, question_overlap double, answer_overlap double"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for matching a passage to a benchmark item. Case, punctuation and whitespace are ignored.

    The passage must score at least `min_bm25_share` of the item's score against itself. Overlap is the fraction of
    question or answer words covered by n-grams of `run_words` words that also occur in the passage; a shorter
    question or answer must match in full. Passages start every `stride` words and are twice that long, so an item
    fits in one passage regardless of its position. Longer items are matched against longer passages.
    """

    min_bm25_share: float = 0.7
    min_question_overlap: float = 0.5
    min_answer_overlap: float = 0.5
    run_words: int = 3
    stride: int = 64


def question_and_answer(text: Column | str) -> Column:
    """Split an item's text into a (question, answer) struct.

    The answer is the text after the last question mark or "Answer:". An item with neither is treated as a
    completion task, with the first two thirds of its words as the question.
    """
    qa_pattern = r"(?s)^(.*\?|.*(?=\bAnswer:))(?:\s*Answer:)?(.*)$"
    words = regexp_extract_all(text, lit(r"\S+"), 0)
    split_at = ceil(size(words) * 2 / 3).cast("int")
    fallbacks = {
        "question": F.slice(words, 1, split_at),
        "answer": F.slice(words, split_at + 1, size(words)),
    }
    has_marker = regexp_like(text, lit(qa_pattern))
    return struct(
        *(
            when(has_marker, regexp_extract(text, qa_pattern, group))
            .otherwise(array_join(fallback, " "))
            .alias(name)
            for group, (name, fallback) in enumerate(fallbacks.items(), 1)
        )
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    words = tokenize(texts)
    return pa.ListArray.from_arrays(
        words.offsets.astype(np.int32), words.hashes().view(np.int64)
    )


def _overlap_ratio(words: list[int], passage: list[int], ngram_size: int) -> float:
    if not words:
        return 1.0
    n = min(ngram_size, len(words))
    ngrams = set(zip(*(passage[shift:] for shift in range(n))))
    match_starts = [
        start
        for start in range(len(words) - n + 1)
        if tuple(words[start : start + n]) in ngrams
    ]
    return len({start + offset for start in match_starts for offset in range(n)}) / len(
        words
    )


class _ItemIndex:
    """A BM25 index of the benchmark items that use the same passage length."""

    def __init__(self, items: pa.Table, stride: int, rule: LeakRule):
        terms, weights = (
            pc.list_flatten(items[name]).to_numpy() for name in ("terms", "weights")
        )
        offsets = lengths_to_offsets(pc.list_value_length(items["terms"]).to_numpy())
        self._index = InvertedIndex(terms, weights, offsets, rule.min_bm25_share)
        self._items = items.select(["item_id", "question", "answer"])
        self._stride = stride
        self._rule = rule

    def leaks(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (text index, item_id, BM25 share, question overlap, answer overlap) for each passage-item match."""
        rule = self._rule
        terms = self._index.term_numbers(words)
        passage_offsets = lengths_to_offsets(
            np.maximum((np.diff(offsets) - 1) // self._stride, 1)
        )
        text_idx = offsets_to_row_indices(passage_offsets)
        starts = (
            offsets[text_idx]
            + (np.arange(len(text_idx)) - passage_offsets[text_idx]) * self._stride
        )
        lengths = np.minimum(offsets[text_idx + 1] - starts, 2 * self._stride)
        for batch_start in range(0, len(text_idx), _PASSAGE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _PASSAGE_BATCH_SIZE)
            query_terms = terms[concat_ranges(starts[batch], lengths[batch])]
            query_ids = batch_start + offsets_to_row_indices(
                lengths_to_offsets(lengths[batch])
            )
            for passage_idx, item_idx, bm25_share in self._index.search(
                query_ids[query_terms >= 0], query_terms[query_terms >= 0]
            ):
                item_id, *parts = (
                    column[item_idx].as_py() for column in self._items.columns
                )
                passage = words[
                    starts[passage_idx] : starts[passage_idx] + lengths[passage_idx]
                ].tolist()
                question_overlap, answer_overlap = (
                    _overlap_ratio(part, passage, rule.run_words) for part in parts
                )
                if (
                    question_overlap >= rule.min_question_overlap
                    and answer_overlap >= rule.min_answer_overlap
                ):
                    yield text_idx[
                        passage_idx
                    ], item_id, bm25_share, question_overlap, answer_overlap


def _scan(
    batches: Iterator[pa.RecordBatch], indexes: list[_ItemIndex], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = tokenize(batch["text"])
        hashes, best_scores = words.hashes().view(np.int64), {}
        for index in indexes:
            for text_idx, item_id, *scores in index.leaks(hashes, words.offsets):
                best_scores[text_idx, item_id] = max(
                    scores, best_scores.get((text_idx, item_id), scores)
                )
        if best_scores:
            text_indices, *columns = zip(
                *((*key, *scores) for key, scores in best_scores.items())
            )
            yield pa.record_batch(columns, schema=schema).add_column(
                0, "doc_id", batch["doc_id"].take(list(text_indices))
            )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_words: int = INDEX_WORDS,
) -> DataFrame:
    """Return (doc_id, item_id, bm25_share, question_overlap, answer_overlap) for each item found in a document.

    `documents` has columns (doc_id, text) and `items` has (item_id, question, answer). Scores come from the
    best-matching passage. Null or empty texts and items without words never match, and a missing question or answer
    counts as full overlap. Items are deduplicated, but duplicate documents are each reported.

    The items' words are counted before anything is collected to the driver. Above `index_words`, the index is split
    into shards of about that size. Each shard uses the global term weights and requires one scan of the documents.
    """
    hashed_cols = {
        name: map_texts(name, _hash_words, "array<bigint>")
        for name in ("question", "answer")
    }
    items = items.select("item_id", *hashed_cols).distinct().withColumns(hashed_cols)
    items = items.withColumns(
        {"words": concat(*hashed_cols), "item": monotonically_increasing_id()}
    )
    items = materialize(items.filter(size("words") > 0))
    num_shards = math.ceil(
        (items.agg(F.sum(size("words"))).first()[0] or 1) / index_words
    )
    stride = rule.stride * F.pow(
        4, greatest(ceil(log(4.0, size("words") / rule.stride)), lit(0))
    )
    partition_cols = {
        "stride": stride.cast("int"),
        "shard": pmod(xxhash64("item_id"), num_shards),
    }
    items = materialize(
        items.join(compute_term_weights(items), "item")
        .withColumns(partition_cols)
        .drop("words")
    )

    def find_shard_leaks(shard: int) -> DataFrame:
        shard_items = items.filter(col("shard") == shard).toArrow()
        strides = shard_items["stride"].unique().to_pylist()
        indexes = [
            _ItemIndex(shard_items.filter(pc.field("stride") == stride), stride, rule)
            for stride in strides
        ]
        scan = partial(_scan, indexes=indexes, schema=arrow_schema(_MATCH_SCHEMA))
        schema = f"{documents.select('doc_id').schema.toDDL()}, {_MATCH_SCHEMA}"
        return materialize(documents.select("doc_id", "text").mapInArrow(scan, schema))

    return reduce(DataFrame.union, map(find_shard_leaks, range(num_shards)))


def remove_leaks(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns. Each row is checked on its own text."""
    return exclude_identities(
        documents,
        find_leaks(with_identity_as_id(documents), items, rule).select("doc_id"),
    )
