import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playshelf.llm.arrays import HashIndex, distinct_hashes, find, chunk_slices
from playshelf.llm.texts import split_on_whitespace, tokenize
from tests.llm.support import EDGE_CASE_TEXTS


def tokenize_texts(texts, symbols=False) -> list[list[str]]:
    spans = tokenize(pa.array(texts, pa.string()), symbols)
    tokens = [
        spans.data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends)
    ]
    return [tokens[start:end] for start, end in zip(spans.offsets, spans.offsets[1:])]


def test_tokenize_ignores_case_and_punctuation():
    assert tokenize_texts(["“Été”, l'an—2", None, "x", "y", "日本"]) == [
        ["été", "l", "an", "2"],
        [],
        ["x"],
        ["y"],
        ["日", "本"],
    ]


def test_tokenize_keeps_symbols_when_enabled():
    assert tokenize_texts(["Buy!! | now$$$"], symbols=True) == [
        ["buy", "!!", "|", "now", "$$$"]
    ]


def test_token_hash_is_independent_of_position():
    hashes = tokenize(pa.array(["one two", "and TWO, one"])).hashes().tolist()
    assert hashes[:2] == hashes[:2:-1] and len(set(hashes)) == 3


def test_split_on_whitespace_handles_sliced_array():
    words, offsets = split_on_whitespace(pa.array(["skipped", *EDGE_CASE_TEXTS])[1:])
    lowercased = [
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for text in EDGE_CASE_TEXTS
    ]
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [re.findall("[^\x20\x09-\x0d]+", text) for text in lowercased]


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(0, 9), st.integers(0, 2**64 - 1))))
def test_distinct_hashes_matches_numpy_unique(values):
    values = np.array(values, np.uint64)
    for actual, expected in zip(
        distinct_hashes(values),
        np.unique(values, return_index=True, return_inverse=True),
    ):
        assert actual.tolist() == expected.tolist()


@settings(deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1)))
def test_hash_index_matches_binary_search(values):
    keys = np.array(sorted(values)[::2], np.uint64)
    lookup_keys = np.array([0, *values, 2**64 - 1], np.uint64)
    assert (
        HashIndex(keys).find(lookup_keys).tolist() == find(keys, lookup_keys).tolist()
    )


def test_oversized_row_gets_its_own_chunk():
    assert list(chunk_slices(np.array([0, 2, 4, 20, 20, 25]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
