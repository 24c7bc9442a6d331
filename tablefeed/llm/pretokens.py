"""Pre-tokenization and cached chunk encoding shared by the byte-level tokenizers.

Texts are first split into chunks, before whitespace that follows a non-whitespace character and before
punctuation that follows a letter. No match or lookahead of the split pattern crosses these boundaries, so
chunks can be encoded independently. Most chunks are words that are already in the worker's cache.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, pre_tokenizers

from tablefeed.llm.ragged import RaggedArray, numbers

# The pre-tokenization regex used to train byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Size limit of each worker's LRU cache of token ids by chunk. Enough for over a million words.
CACHE_BYTES = 64 * 2**20
# Preferred amount of text per encoder call. Each call scans the whole cache, and large batches amortise that cost.
ENCODED_BYTES = 2**22

_IS_SPACE, _IS_PUNCTUATION, _IS_LETTER = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (whitespace, "!\"#$%&'()*+,-./:;?", ascii_letters)
)


def pretokenize(texts: RaggedArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, returning a flat array of chunks and each text's offsets into it."""
    data = texts.values
    positions = np.flatnonzero(data < ord("@"))
    current, prev1, prev2, prev3 = (
        data.take(positions - lag, mode="clip") for lag in range(4)
    )
    # Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3. Skipping a boundary is always safe.
    follows_non_space = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = (_IS_SPACE.take(current) & follows_non_space) | (
        _IS_PUNCTUATION.take(current) & _IS_LETTER.take(prev1)
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(data, boundaries).to_binary(), np.searchsorted(
        boundaries, texts.offsets
    )


def uses_split_pattern(config: dict) -> bool:
    """Return whether a ``tokenizers`` config splits raw text only on :data:`SPLIT_PATTERN` and simple added tokens."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_simple_token = [
        token["content"].split() == [token["content"]]
        and len(pretokenize(RaggedArray.of_bytes(pa.array([token["content"]])))[0]) == 1
        and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
        for token in config.get("added_tokens", [])
    ]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(is_simple_token)
    )


class PreTokenizer:
    """Splits text by :data:`SPLIT_PATTERN`, using the same Unicode tables as the tokenizer libraries."""

    def __init__(self) -> None:
        self.split = pre_tokenizers.Split(
            Regex(SPLIT_PATTERN), "isolated"
        ).pre_tokenize_str

    def __call__(self, text: str) -> list[str]:
        word = text.removeprefix(" ")
        if word.isascii() and word.isalpha():
            return [text]
        return [match for match, _ in self.split(text)]


def ids_to_ragged(rows: Iterable[list[int]]) -> RaggedArray:
    rows = list(rows)
    return RaggedArray.of_lengths(
        np.fromiter(chain.from_iterable(rows), np.int32), list(map(len, rows))
    )


class ChunkEncoder:
    """Encodes texts by chunk, calling ``encode_chunks`` only on cache misses. Invalid UTF-8 is replaced with U+FFFD."""

    def __init__(self, encode_chunks: Callable[[list[str]], RaggedArray]):
        self.encode_chunks = encode_chunks
        self.known = pa.array([], pa.large_binary())
        self.ids = ids_to_ragged([])
        self.last_used = np.zeros(0, np.int64)
        self.calls = 0

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Null texts produce no tokens."""
        token_ids, chunk_indices = self._look_up(texts)
        return token_ids.take(chunk_indices.values).merged(chunk_indices.offsets)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        token_ids, chunk_indices = self._look_up(texts)
        return chunk_indices.sums(token_ids.lengths[chunk_indices.values])

    def _look_up(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return the token ids of each distinct chunk, and each text as a list of indices into those chunks."""
        chunks, text_offsets = pretokenize(RaggedArray.of_bytes(texts))
        dict_encoded = chunks.dictionary_encode()
        self._make_room()
        # Build the hash table from this batch's distinct chunks (the small side) and probe it with the cache.
        matches = numbers(
            pc.index_in(self.known, dict_encoded.dictionary).fill_null(-1)
        )
        hits = np.flatnonzero(matches >= 0)
        slots = np.full(len(dict_encoded.dictionary), -1)
        slots[matches[hits]] = hits
        if len(misses := dict_encoded.dictionary.filter(slots < 0)):
            slots[slots < 0] = len(self.known) + np.arange(len(misses))
            self._learn(misses)
        self.calls += 1
        self.last_used[slots] = self.calls
        return self.ids.take(slots), RaggedArray(
            numbers(dict_encoded.indices).astype(np.intp), text_offsets
        )

    def _learn(self, new_chunks: pa.Array) -> None:
        ids = self.encode_chunks(
            [chunk.decode("utf-8", "replace") for chunk in numbers(new_chunks)]
        )
        offsets = np.append(self.ids.offsets, len(self.ids.values) + ids.offsets[1:])
        self.known = pa.concat_arrays([self.known, new_chunks])
        self.ids = RaggedArray(np.append(self.ids.values, ids.values), offsets)
        self.last_used = np.append(self.last_used, np.zeros(len(new_chunks), np.int64))

    def _make_room(self) -> None:
        """Evict the least recently used half of the cache until it fits in ``CACHE_BYTES``."""
        while (
            self.known.nbytes + self.ids.values.nbytes + 2 * self.last_used.nbytes
            > CACHE_BYTES
        ):
            retained = np.argsort(-self.last_used)[: len(self.known) // 2]
            self.known, self.ids, self.last_used = (
                self.known.take(retained),
                self.ids.take(retained),
                self.last_used[retained],
            )
