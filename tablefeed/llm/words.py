"""Tokenise text into words and word shingles, represented as 64-bit hashes.

Text is split on ASCII whitespace, and only the letters A to Z are lowercased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablefeed.llm.ragged import RaggedArray, numbers

# The multiplier of the SplitMix64 finaliser.
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def count_words(texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Return the distinct words in ``texts`` and their counts."""
    word_counts = pc.value_counts(
        pc.list_flatten(_split_words(texts)).cast(pa.binary())
    )
    words = [
        word.decode(errors="replace") for word in numbers(word_counts.field("values"))
    ]
    return words, numbers(word_counts.field("counts"))


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Return the word hashes of each text. A null text produces an empty row."""
    word_lists = _split_words(texts)
    encoded = pc.list_flatten(word_lists).cast(pa.binary()).dictionary_encode()
    vocabulary = numbers(encoded.dictionary)
    codes = numbers(encoded.indices)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    words = RaggedArray.of_lengths(
        hashes[codes], numbers(pc.list_value_length(word_lists))
    )
    # Drop the empty tokens produced by leading or trailing whitespace.
    return words.where(codes != encoded.dictionary.index(b"").as_py())


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's sorted, distinct ``width``-word shingle hashes. A shorter text with any words is one shingle."""
    words = word_hashes(texts)
    remaining = np.repeat(words.offsets[1:], words.lengths) - np.arange(
        len(words.values)
    )
    hashes = np.zeros(len(words.values), np.uint64)
    for shift in range(width):
        shifted = words.values[shift:]
        hashes[: len(shifted)] += shifted * (remaining[: len(shifted)] > shift)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    is_shingle_start = remaining >= width
    is_shingle_start[words.offsets[:-1][words.lengths > 0]] = True
    shingles = RaggedArray(hashes.view(np.int64), words.offsets).where(is_shingle_start)

    for row in shingles.rows():
        row.sort()
    is_first_occurrence = np.ones(len(shingles.values), bool)
    is_first_occurrence[1:] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets[:-1][shingles.lengths > 0]] = True
    return shingles.where(is_first_occurrence)


def _split_words(texts: pa.Array) -> pa.Array:
    return pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
