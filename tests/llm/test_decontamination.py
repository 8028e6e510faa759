import math
import random
import re

import numpy as np
import pytest

from playshelf.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from playshelf.llm.bm25 import InvertedIndex, compute_term_weights
from playshelf.llm.decontamination import (
    LeakRule,
    find_leaks,
    question_and_answer,
    remove_leaks,
)
from playshelf.llm.queries import benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_column_by_id,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    evaluate_column_function,
    make_df,
    collect_tuples,
)

ITEMS_SCHEMA = "item_id bigint, question string, answer string"
QUESTION, ANSWER = prose(1000, 40), "forty two"


@pytest.fixture(scope="module")
def items(spark):
    distractors = [(n, prose(2000 + n, 25), prose(3000 + n, 8)) for n in range(10, 60)]
    edge_cases = [
        (2, prose(1001, 300), None),
        (3, None, None),
        (4, "?!", ""),
        (None, None, prose(1002, 20)),
    ]
    return with_conflicting_columns(
        make_df(
            spark, [(1, QUESTION, ANSWER)] * 2 + edge_cases + distractors, ITEMS_SCHEMA
        )
    )


@pytest.mark.parametrize(
    ("share", "block"), [(0.3, 1), (0.5, 2), (0.7, 8), (1.0, 1000)]
)
def test_wand_matches_exhaustive_scoring(share, block):
    rng = random.Random(block)

    def sample_terms(max_terms: int) -> list[int]:
        return sorted(
            {int(300 ** rng.random()) for _ in range(rng.randint(1, max_terms))}
        )

    item_weights = [
        {term: rng.randint(1, term) for term in sample_terms(12)} for _ in range(250)
    ]
    queries = [sample_terms(90) for _ in range(300)]
    terms, weights = np.array(
        [pair for item in item_weights for pair in item.items()]
    ).T
    index = InvertedIndex(
        terms, weights, lengths_to_offsets(list(map(len, item_weights))), share, block
    )
    term_ids = index.term_numbers(np.concatenate(queries))
    query_ids = offsets_to_row_indices(lengths_to_offsets(list(map(len, queries))))
    expected = [
        (query_id, item_index, score / total)
        for query_id, query in enumerate(map(set, queries))
        for item_index, item in enumerate(item_weights)
        if (score := sum(item[term] for term in query & item.keys()))
        >= share * (total := sum(item.values()))
    ]
    assert (
        expected
        and sorted(index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0]))
        == expected
    )


def test_term_weights_match_bm25_formula(spark):
    weights_df = compute_term_weights(
        make_df(spark, [(1, [7, 7, 8]), (2, [8])], "item bigint, words array<bigint>")
    )
    actual = {
        (item, term): weight / 2**20
        for item, *postings in collect_tuples(weights_df)
        for term, weight in zip(*postings)
    }
    expected = {
        (1, 7): math.log(2.0) * 2 * 2.2 / (2 + 1.65),
        (1, 8): math.log(1.2) * 2.2 / (1 + 1.65),
        (2, 8): math.log(1.2) * 2.2 / (1 + 0.75),
    }
    assert actual == pytest.approx(expected, abs=1e-5)


def test_splits_item_text_into_question_and_answer(spark):
    actual = evaluate_column_function(
        spark,
        question_and_answer,
        ["Who? Why? Answer: me", "Add 1.\nAnswer: 2", "a b c", "", None],
    )
    expected = [
        ("Who? Why?", " me"),
        ("Add 1.\n", " 2"),
        ("a b", "c"),
        ("", ""),
        (None, None),
    ]
    assert [tuple(parts.values()) for parts in actual] == expected


def test_detects_leak_at_any_position(spark, items):
    texts = [
        f"{prose(n, n)} {QUESTION} {ANSWER} {prose(n, n * 7 % 150)}" for n in range(200)
    ]
    assert_rows_equal(
        find_leaks(documents(spark, texts), items),
        [(n, 1, 1.0, 1.0, 1.0) for n in range(200)],
    )


@pytest.mark.parametrize("index_words", [900, 1_000_000])
def test_detects_near_duplicates_without_false_positives(spark, items, index_words):
    words = QUESTION.split()
    texts = [
        f"Q: “{', '.join(words).upper()}” The answer is Forty-Two!",
        " ".join(
            [*words[:10], "changed", *words[12:30], "inserted", *words[30:], ANSWER]
        ),
        f"{prose(5, 200_000)} {prose(1001, 300)}",
        prose(1002, 20),
        " ".join([*sorted(words), ANSWER]),
        f"{QUESTION} is left as an exercise",
        *EDGE_CASE_TEXTS,
        *map(prose, range(30)),
    ]
    leaks_df = find_leaks(documents(spark, texts), items, index_words=index_words)
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id"), [(0, 1), (1, 1), (2, 2), (3, None)]
    )


def test_removes_question_only_matches_when_min_answer_overlap_is_zero(spark, items):
    docs_df = documents(spark, [QUESTION, prose(1), None])
    clean_df = remove_leaks(
        docs_df.union(docs_df), items, LeakRule(min_answer_overlap=0)
    )
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id"), [(1,), (2,)] * 2)


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark, items):
    rows = [
        (doc_id, text)
        for doc_id in (1, None)
        for text in ("clean", f"{QUESTION} {ANSWER}")
    ]
    assert_rows_equal(
        remove_leaks(make_df(spark, rows, "doc_id bigint, text string"), items),
        [(1, "clean"), (None, "clean")],
    )


def test_handles_empty_tables(spark, items):
    assert find_leaks(documents(spark, []), items).collect() == []
    assert (
        remove_leaks(
            documents(spark, [QUESTION]), make_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )


def test_benchmark_leaks_matches_substring_search(spark, archive):
    def read_normalized_texts(table_name: str) -> dict:
        texts = read_column_by_id(archive, table_name, "text")
        return {
            key: re.sub(r"[\W_]+", " ", f" {text.lower()} ")
            for key, text in texts.items()
        }

    benchmark = read_normalized_texts("benchmark")
    corpus = read_normalized_texts("documents")
    expected = [
        (doc_id, item_id)
        for doc_id in corpus
        for item_id in benchmark
        if benchmark[item_id] in corpus[doc_id]
    ]
    assert expected
    assert_rows_equal(
        benchmark_leaks(spark, archive).select("doc_id", "item_id"), expected
    )
