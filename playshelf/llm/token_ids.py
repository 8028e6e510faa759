"""Encode texts as token ids using a tokenizer file, caching the ids of each distinct word."""

import os
import re
from codecs import charmap_decode
from collections.abc import Iterable
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playshelf.llm.arrays import lengths_to_offsets, concat_ranges
from playshelf.llm.texts import binary_array, to_utf8_buffers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_WORDS = 600_000
_MAX_CACHED_IDS = 8_000_000

_OTHER, _LETTER, _PUNCTUATION, _SPACE, _LINE_END = range(5)
_PUNCTUATION_MARKS = b'.,;:!?"()'
# Every multi-byte whitespace character has one of these as its second-to-last byte.
_WHITE_SPACE_MARKER_BYTES = b"\x80\x81\x9a\xa0\xc2"


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level BPE vocabulary under $TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions where byte-level BPE always starts a new token, regardless of context."""
    class_lookup = np.full(256, _OTHER, np.uint8)
    is_whitespace_marker = np.zeros(256, bool)
    class_lookup[[byte for byte in range(128) if chr(byte).isalpha()]] = _LETTER
    (
        class_lookup[list(_PUNCTUATION_MARKS)],
        class_lookup[ord(" ")],
        class_lookup[ord("\n")],
    ) = (_PUNCTUATION, _SPACE, _LINE_END)
    is_whitespace_marker[list(_WHITE_SPACE_MARKER_BYTES)] = True
    byte_class = class_lookup.take(data)
    is_visible = data > ord(" ")
    is_visible[1:] &= (data[1:] < 128) | ~is_whitespace_marker.take(data[:-1])

    is_boundary = np.zeros(len(data) + 1, bool)
    is_word_end = is_visible[:-1] & (byte_class[1:] >= _SPACE)
    is_boundary[1:-1] = is_word_end | (byte_class[:-1] == _LETTER) & (
        byte_class[1:] == _PUNCTUATION
    )
    is_boundary[2:-1] |= (
        is_visible[:-2] & (byte_class[1:-1] == _LINE_END) & (byte_class[2:] == _LETTER)
    )
    return is_boundary


def _encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    """Check for plain byte-level BPE with no added token that could be part of a word or span a safe boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        not isinstance(pre_tokenizer, ByteLevel)
        or not pre_tokenizer.use_regex
        or pre_tokenizer.add_prefix_space
    ):
        return False
    return tokenizer.normalizer is None and all(
        re.fullmatch(r"<[\w|/]+>", token.content)
        and not (token.lstrip or token.rstrip or token.single_word)
        for token in tokenizer.get_added_tokens_decoder().values()
    )


def _byte_alphabet() -> str:
    """Return the byte-level vocabulary character for each byte: itself if printable, otherwise a placeholder."""
    alphabet = sorted(ByteLevel.alphabet())
    placeholders = (character for character in alphabet if ord(character) > 255)
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(placeholders)
        for byte in range(256)
    )


def _flatten(rows: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = [], [0]
    for row in rows:
        ids += row
        offsets.append(len(ids))
    return np.array(ids, np.uint32), np.array(offsets)


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Byte-level BPE never merges across words, so for those tokenizers the ids of recently seen words are cached.
    Other tokenizers fall back to encoding each text in full.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_word_by_word(self._tokenizer)
        self._model = self._tokenizer.model
        self._alphabet = _byte_alphabet()
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._ids, self._offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _word_ids(self, word: bytes) -> list[int]:
        """Encode a word. Letters with an optional leading space skip the pre-tokenizer, which would not split them."""
        text = word.decode()
        if not text.removeprefix(" ").isalpha():
            return self._text_ids(text)
        return [
            token.id
            for token in self._model.tokenize(
                charmap_decode(word, "strict", self._alphabet)[0]
            )
        ]

    def _learn(self, words: list[bytes]) -> None:
        ids, offsets = _flatten(map(self._word_ids, words))
        self._numbers.update(zip(words, count(len(self._numbers))))
        self._offsets = np.append(self._offsets, len(self._ids) + offsets[1:])
        self._ids = np.append(self._ids, ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self._by_word:
            return _flatten(map(self._text_ids, texts.fill_null("").to_pylist()))
        if len(self._numbers) > _REMEMBERED_WORDS or len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        data, text_offsets = to_utf8_buffers(texts)
        is_boundary = _find_safe_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._numbers.get, distinct_words, repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._numbers) + np.arange(len(cache_misses))
        self._learn(distinct_words[cache_misses].tolist())
        starts = self._offsets[cache_indices]
        word_indices = words.indices.to_numpy()
        lengths = (self._offsets[cache_indices + 1] - starts)[word_indices]
        return (
            self._ids[concat_ranges(starts[word_indices], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )
