"""Tokenize text inside Spark tasks using a ``tokenizers`` vocabulary.

Token ids are passed through Spark as binary values holding little-endian unsigned integers of the
vocabulary's ``dtype``, which is far cheaper than array columns. Decode with ``numpy.frombuffer``.
"""

import json
import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from operator import attrgetter
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from hailfare.llm.arrays import split_batches_by_size, to_binary, to_bytes

_CHUNK_BYTES = 2 * 2**20
_MAX_CACHE_BYTES = 24 * 2**20
_WORDS_PER_CALL = 512

# Bytes that cannot start a whitespace character in UTF-8.
_IS_WORD_START = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3)
)
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(punctuation.replace("'", "").encode()))
# Latin, Greek and Cyrillic.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
# Cannot occur inside a word, because the word would have been split at the space.
_SEPARATOR = "\x01 !"
_PROBE_TEXT = "It's one of the  few tests,\n \n with 12 345 (naïve) e-mail.\nOn iPhone's ΟΔΟΣ: end .  "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, end-of-document token id and token id dtype."""

    definition: str = field(repr=False)
    end_id: int
    dtype: str

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        parsed = json.loads(definition)
        vocab = parsed["model"]["vocab"]
        ids = vocab.values() if isinstance(vocab, dict) else range(len(vocab))
        max_id = max(
            end_id, max(ids), *(token["id"] for token in parsed["added_tokens"])
        )
        return cls(definition, end_id, "<u2" if max_id < 2**16 else "<u4")


def encode_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Tokenize ``text`` in chunks, yielding the rows, token ids (with end ids) and row offsets."""
    encoder = None
    for batch in split_batches_by_size(batches, "text", _CHUNK_BYTES):
        encoder = encoder or _CachingEncoder(vocabulary)
        ids, offsets = encoder.encode(batch["text"])
        yield batch, np.insert(
            ids, offsets[1:], vocabulary.end_id
        ), offsets + np.arange(len(offsets))
    # The worker outlives the task, so release the word cache's memory explicitly.
    del encoder
    pa.default_memory_pool().release_unused()


def ids_checksum(ids: Column | str, dtype: str) -> Column:
    """Compute the CRC-32 of token ids as little-endian uint32, regardless of their stored dtype."""

    def compute_checksums(values: pa.Array) -> pa.Array:
        widened = (
            np.frombuffer(value.as_buffer(), dtype).astype("<u4") for value in values
        )
        return pa.array(map(zlib.crc32, widened), pa.int64())

    return F.arrow_udf(compute_checksums, "long")(ids)


class _CachingEncoder:
    """Encode texts using a word cache, so that each distinct word is tokenized only once.

    Most tokenizers never merge across the boundaries found by ``_word_bounds``, and preprocess
    alphabetic words one character at a time. If the probe text shows that a tokenizer behaves
    differently, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._dtype = np.dtype(vocabulary.dtype)
        self._tokenizer = _load_tokenizer_without_limits(vocabulary)
        expected = self._ids_of_text(_PROBE_TEXT)
        self._spelling = _spelling(self._tokenizer)
        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._words = self._word_ids = pa.array([], pa.large_binary())
        self._by_word = np.array_equal(
            self._encode_by_word(pa.array([_PROBE_TEXT]))[0], expected
        )
        if not self._by_word:
            self._tokenizer = _load_tokenizer_without_limits(vocabulary)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._by_word:
            return self._encode_by_word(texts)
        ids_per_text = [self._ids_of_text(text) for text in texts.to_pylist()]
        return np.concatenate(ids_per_text).astype(self._dtype), np.cumsum(
            [0, *map(len, ids_per_text)]
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_bytes(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = to_binary(data, word_offsets).dictionary_encode()
        ids, id_offsets = to_bytes(self._look_up(words.dictionary).take(words.indices))
        return (
            ids.view(self._dtype),
            id_offsets[word_offsets.searchsorted(text_offsets)] // self._dtype.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, caching new words until the cache is full."""
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        texts = words.view(pa.large_string())
        letters = "".join(map(chr, self._spelling)).strip()
        is_alpha = np.array(pc.match_substring_regex(texts, f"^ ?[a{letters}]+$"))

        word_chunks = [self._words]
        id_chunks = [self._word_ids]
        for mask, encode in (
            (is_alpha, self._ids_of_plain_words),
            (~is_alpha, self._ids_of_words),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = sum(map(len, word_chunks)) + np.arange(len(misses))
            word_chunks.append(words.take(misses))
            id_chunks += _encode_in_chunks(
                encode, texts.take(misses).to_numpy(zero_copy_only=False)
            )
        word_ids = pa.concat_arrays(id_chunks)
        if self._words.nbytes + self._word_ids.nbytes < _MAX_CACHE_BYTES:
            self._words, self._word_ids = pa.concat_arrays(word_chunks), word_ids
        return word_ids.take(cache_indices)

    def _ids_of_plain_words(self, words: list[str]) -> pa.Array:
        """Encode alphabetic words by calling the tokenizer model directly, which is much faster."""
        normalized = "\n".join(words).translate(self._spelling).split("\n")
        tokens = list(map(self._tokenizer.model.tokenize, normalized))
        ids = np.fromiter(
            map(attrgetter("id"), chain.from_iterable(tokens)), self._dtype
        )
        return to_binary(ids, np.cumsum([0, *map(len, tokens)]))

    def _ids_of_words(self, words: list[str]) -> pa.Array:
        ids = self._ids_of_text(_SEPARATOR.join([*words, ""]))
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        end_offsets = np.flatnonzero(is_separator) - np.arange(len(words))
        return to_binary(
            ids[~is_separator].astype(self._dtype), np.append(0, end_offsets)
        )

    def _ids_of_text(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, dtype=np.uint32)


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find boundaries before a word's leading space, after its letters and after a lone newline."""
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    candidates = 1 + np.flatnonzero(data[1:-1] < ord("A"))
    prev_byte = data[candidates - 1]
    byte = data[candidates]
    precedes_word = _IS_WORD_START[data[candidates + 1]]
    is_boundary[candidates] = ((byte == ord(" ")) & precedes_word) | (
        _IS_LETTER[prev_byte] & _IS_PUNCTUATION[byte]
    )
    is_boundary[
        candidates[(byte == ord("\n")) & _IS_PUNCTUATION[prev_byte] & precedes_word] + 1
    ] = True
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space, and each letter that does not split a word, to its preprocessed form."""

    def preprocess(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        if not tokenizer.pre_tokenizer:
            return [normalized]
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    pieces_by_code = {ord(letter): preprocess(f"a{letter}a") for letter in _LETTERS}
    char_map = {
        code: pieces[0][1:-1]
        for code, pieces in pieces_by_code.items()
        if len(pieces) == 1
    }
    return char_map | {ord(" "): preprocess(" a")[-1][:-1], ord("\n"): "\n"}


def _encode_in_chunks(
    encode: Callable[[list[str]], pa.Array], words: np.ndarray
) -> Iterator[pa.Array]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        yield encode(words[start : start + _WORDS_PER_CALL].tolist())


def _load_tokenizer_without_limits(vocabulary: Vocabulary) -> Tokenizer:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
