import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from playshelf.llm.gray_index import GrayIndex, gray_rank
from playshelf.llm.queries import near_duplicates
from playshelf.llm.simhash import (
    assign_bounded_buckets,
    fingerprint_components,
    remove_near_duplicates,
    simhash,
)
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
    without_broadcasts,
)


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(fingerprints: list[int]) -> list[int]:
    codes = np.array(fingerprints, np.uint64)
    labels = np.arange(len(fingerprints))
    adjacency = np.bitwise_count(codes[:, None] ^ codes) <= 3
    while (
        (new_labels := np.where(adjacency, labels, len(codes)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def make_clustered_fingerprints(count: int) -> list[int]:
    """Generate clusters and chains of fingerprints, most within a small Hamming distance of an earlier one."""
    rng, codes = random.Random(count), [0, 2**64 - 1]
    while len(codes) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        codes.append(
            rng.getrandbits(64)
            if rng.random() < 0.02
            else rng.choice(codes) ^ flip_mask
        )
    return codes


def signed(code: int) -> int:
    return code - (code >> 63 << 64)


def test_simhash_matches_reference_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "x y z x y z x y z", prose(1, 20_000)]
    assert evaluate_column_function(spark, simhash, texts) == [
        signed(plain_simhash(text)) for text in texts
    ]


def test_gray_neighbours_differ_in_one_bit():
    codes = np.argsort(gray_rank(np.arange(256, dtype=np.uint64)))
    assert set(np.bitwise_count(codes[1:] ^ codes[:-1])) == {1}


@pytest.mark.parametrize(
    ("count", "buckets", "distance"),
    [(0, 1, 3), (1, 1, 3), (900, 1, 3), (900, 7, 6), (50, 3, 0)],
)
def test_gray_index_pairs_match_brute_force(count, buckets, distance):
    codes = np.array(make_clustered_fingerprints(count)[:count], np.uint64)
    index = GrayIndex(codes % buckets, codes)
    actual_pairs = [
        pair for batch in index.close_pairs(distance) for pair in zip(*batch)
    ]
    left, right = index.codes[:, None], index.codes
    is_close = (np.bitwise_count(left ^ right) <= distance) & (
        left % buckets == right % buckets
    )
    assert sorted(actual_pairs) == sorted(zip(*np.nonzero(np.triu(is_close, 1))))


@pytest.mark.parametrize("capacity", [100, 10_000])
def test_components_match_brute_force_at_any_capacity(spark, capacity):
    codes = make_clustered_fingerprints(1500)
    fingerprints_df = make_df(
        spark, enumerate(map(signed, codes)), "doc_id bigint, fingerprint bigint"
    )
    components_df = fingerprint_components(fingerprints_df, capacity=capacity)
    assert_rows_equal(
        components_df, zip(range(1500), map(signed, codes), reference_components(codes))
    )


def test_oversized_buckets_are_split(spark):
    fingerprints_df = make_df(
        spark,
        [(signed(1 << a | 1 << b),) for a in range(64) for b in range(a)],
        "fingerprint bigint",
    )
    assert (
        max(
            size
            for _, size in collect_tuples(
                assign_bounded_buckets(fingerprints_df, 3, 400)
                .groupBy("bucket")
                .count()
            )
        )
        <= 400
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = prose(1, 3000)
    rows = [
        (7, text),
        (3, text.upper()),
        (3, text.upper()),
        (9, text + " more"),
        (5, None),
        (6, ""),
        (None, text),
    ]
    unique_rows = [(3, prose(2)), (None, prose(3)), (None, prose(4))]
    docs_df = with_conflicting_columns(
        make_df(spark, rows + unique_rows, "doc_id bigint, text string")
    )
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(3, text.upper()), (5, None), *unique_rows],
    )


def test_deduplication_shuffles_text_once(spark, small_archive, capsys):
    with without_broadcasts(spark):
        remove_near_duplicates(
            spark.read.parquet(f"{small_archive}/documents.parquet")
        ).explain()
    assert capsys.readouterr().out.count("Exchange") == len(
        ["documents", "kept identities"]
    )


def test_deduplication_handles_empty_input(spark):
    assert remove_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicates_job_matches_brute_force(spark, small_archive):
    ids, texts = zip(
        *sorted(read_column_by_id(small_archive, "documents", "text").items())
    )
    codes = list(map(plain_simhash, texts))
    expected = zip(
        ids,
        (f"{code:016x}" for code in codes),
        (ids[label] for label in reference_components(codes)),
    )
    assert_rows_equal(near_duplicates(spark, small_archive), expected)
