import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playshelf.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from playshelf.llm.queries import packed_pieces
from playshelf.llm.token_ids import Encoder, default_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, read_column_by_id
from tests.support import assert_rows_equal, make_df, collect_records

FRAGMENTS = [
    *" \n\t\r.,!'(\"1-é日😀 \u0085 　 ᠎\x1f́",
    "  ",
    "a",
    "s",
    "ll",
    "The",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer) -> Encoder:
    return Encoder(tokenizer.to_str())


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encodes(encoder: Encoder, tokenizer: Tokenizer, texts: list) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_text(tokenizer, text) for text in texts
    ]


def group_contiguous_pieces(
    pieces: list[dict], key_col: str, position_col: str
) -> dict:
    """Group pieces by key in position order, asserting that each group is contiguous from position 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        assert [piece[position_col] for piece in group] == [
            0,
            *accumulate(piece["length"] for piece in group[:-1]),
        ]
    return groups


def sequence_lengths(pieces: list[dict]) -> list[int]:
    return [
        sum(piece["length"] for piece in group)
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    ]


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
    )
)
def test_cached_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert_encodes(encoder, tokenizer, texts)


def test_cache_eviction_does_not_change_encoding(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr("playshelf.llm.token_ids._REMEMBERED_WORDS", 100)
    for seed in range(6):
        assert_encodes(encoder, tokenizer, [prose(seed), None])


def test_other_tokenizers_fall_back_to_full_text_encoding():
    other_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    assert_encodes(Encoder(other_tokenizer.to_str()), other_tokenizer, EDGE_CASE_TEXTS)


def test_every_placement_minimises_the_sum_of_squares():
    packer = SumOfSquaresPacker(20)
    rng = random.Random(0)

    def placement_cost(level: int, size: int) -> int:
        counts = (
            Counter(dict(enumerate(packer.levels)))
            + Counter([level + size])
            - Counter([level])
        )
        return sum(counts[fill_level] ** 2 for fill_level in range(1, 20))

    for _ in range(500):
        size = rng.randint(1, 20)
        min_cost = min(
            placement_cost(level, size)
            for level in range(21 - size)
            if level == 0 or packer.levels[level]
        )
        list(packer.add(Piece(0, 0, size, np.zeros(size))))
        assert (packer.levels**2).sum() == min_cost


@pytest.mark.parametrize(
    ("top_up", "open_tokens"), [(True, 1 << 20), (True, 512), (False, 1 << 20)]
)
def test_every_token_is_packed_exactly_once(spark, tokenizer, top_up, open_tokens):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 30_000),
        *(prose(n, n % 60) for n in range(300)),
    ]
    pieces = collect_records(
        pack_documents(
            documents(spark, texts), length=128, top_up=top_up, open_tokens=open_tokens
        )
    )
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text in enumerate(texts):
        expected_ids, doc_pieces = [*encode_text(tokenizer, text), 0], pieces_by_doc[
            doc_id
        ]
        assert (
            np.frombuffer(
                b"".join(piece["ids"] for piece in doc_pieces), "<u4"
            ).tolist()
            == expected_ids
        )
        assert {piece["doc_tokens"] for piece in doc_pieces} == {len(expected_ids)}
        assert top_up or len(doc_pieces) == -(len(expected_ids) // -128)
    assert (
        max(sequence_lengths(pieces)) == 128
        and min(piece["length"] for piece in pieces) > 0
    )


def test_packs_duplicate_rows_and_null_ids(spark):
    docs_df = make_df(
        spark, [(1, "a"), (1, "a"), (None, None)], "doc_id bigint, text string"
    )
    assert_rows_equal(
        pack_documents(docs_df).select("doc_id", "length"), [(1, 2), (1, 2), (None, 1)]
    )
    assert pack_documents(docs_df.limit(0)).collect() == []


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    def serialize_ids(*ids: int) -> bytes:
        return np.array(ids, "<u4").tobytes()

    rows = [
        (1, 2, 20, 1, serialize_ids(0)),
        (1, 0, 10, 2, serialize_ids(5, 0)),
        (2, 0, 30, 2, serialize_ids(6, 0)),
    ]
    pieces_df = make_df(
        spark,
        rows,
        "sequence_id bigint, offset bigint, doc_id bigint, length bigint, ids binary",
    )
    expected = [
        (1, 3, [10, 20], [0, 2], serialize_ids(5, 0, 0, 9, 9)),
        (2, 2, [30], [0], serialize_ids(6, 0)),
    ]
    assert_rows_equal(assemble_sequences(pieces_df, length=5, padding=9), expected)


def test_packing_job_preserves_tokens_with_high_fill_rate(spark, archive, tokenizer):
    pieces = collect_records(packed_pieces(spark, archive))
    texts = read_column_by_id(archive, "documents", "text")
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text in texts.items():
        ids, doc_pieces = (
            np.array([*encode_text(tokenizer, text), 0], "<u4"),
            pieces_by_doc[doc_id],
        )
        parts = np.split(ids, [piece["start"] for piece in doc_pieces[1:]])
        assert [piece["ids_crc32"] for piece in doc_pieces] == [
            zlib.crc32(part) for part in parts
        ]
    assert (
        max(sequence_lengths(pieces)) == 1024
        and np.mean(sequence_lengths(pieces)) > 0.99 * 1024
    )
