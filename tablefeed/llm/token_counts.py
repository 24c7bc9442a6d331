"""Token counting for byte-level BPE vocabularies, using vectorised merges.

Each task holds thousands of pre-tokens in one ragged array of symbols. Each iteration merges the
lowest-ranked pair of every pre-token in a few array operations and removes pre-tokens with no
mergeable pairs from the working set. The remaining symbols are the final tokens.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.llm.frames import broadcast_per_worker, read_vocabulary, make_text_udf
from tablefeed.llm.pretokens import (
    ENCODED_BYTES,
    ChunkEncoder,
    PreTokenizer,
    uses_split_pattern,
)
from tablefeed.llm.ragged import RaggedArray

_NO_MERGE = np.iinfo(np.int32).max


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, matching the ``tokenizers`` library's count for a byte-level BPE ``.json`` file.

    No special tokens, truncation or padding are applied, and an added token in the text counts as one token.
    Null or empty text has 0 tokens. All rows are kept, including duplicates, and an existing ``n_tokens``
    column is replaced. No shuffle is required. Each applicable merge rank takes one pass over its pre-token,
    so a single 400 KB pre-token, such as a blob without spaces, takes about eight seconds.
    """
    vocabulary = read_vocabulary(tokenizer_file)
    _validate_tokenizer(json.loads(vocabulary))
    get_encoder = broadcast_per_worker(
        docs.sparkSession,
        lambda data: ChunkEncoder(ArrayMerger(json.loads(data)).encode),
        vocabulary,
    )
    count_udf = make_text_udf(
        lambda texts: pa.array(get_encoder().count(texts)), "long", ENCODED_BYTES
    )
    return docs.withColumn("n_tokens", count_udf(F.col(text_column)))


def byte_symbols() -> list[str]:
    """Return the byte-level BPE alphabet. Visible bytes map to themselves, the rest to code points from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


class ArrayMerger:
    """Vectorised BPE encoder built from the merge rules of a ``tokenizers`` configuration."""

    def __init__(self, tokenizer: dict):
        vocab = tokenizer["model"]["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in tokenizer["model"]["merges"]
        ]
        left, right, self.merged = (
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64)
            .reshape(-1, 3)
            .T
        )
        self.byte_ids = np.array([vocab[symbol] for symbol in byte_symbols()], np.int64)
        keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self.ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.ranks]

        # If a merge can create a lower-ranked pair, occurrences of the same pair must be merged one at a time.
        rank_by_token = np.full(max(vocab.values()) + 1, -1)
        rank_by_token[self.merged] = np.arange(len(pairs))
        self.is_ordered = bool(
            (
                np.maximum(rank_by_token[left], rank_by_token[right])
                < np.arange(len(pairs))
            ).all()
        )

        self.added = {
            token["content"]: token["id"] for token in tokenizer.get("added_tokens", [])
        }
        added_pattern = "|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))
        )
        self.split_added = re.compile(f"({added_pattern or '(?!)'})").split
        self.split = PreTokenizer()

    def encode(self, chunks: list[str]) -> RaggedArray:
        """Return the token IDs of each chunk."""
        pretokens, bounds, added_ids = [], [0], {}
        for chunk in chunks:
            for part in self.split_added(chunk):
                if part in self.added:
                    # Use a single-byte placeholder for the added token, since one byte cannot be merged.
                    added_ids[len(pretokens)] = self.added[part]
                    pretokens.append("?")
                elif part:
                    pretokens += self.split(part)
            bounds.append(len(pretokens))
        pretoken_bytes = RaggedArray.of_bytes(pa.array(pretokens, pa.large_string()))
        tokens = self.merge(
            RaggedArray(self.byte_ids[pretoken_bytes.values], pretoken_bytes.offsets)
        )
        tokens.values[tokens.offsets[list(added_ids)]] = list(added_ids.values())
        return tokens.merged(np.array(bounds))

    def merge(self, sequences: RaggedArray) -> RaggedArray:
        """Apply BPE merges to non-empty symbol sequences until no mergeable pairs remain."""
        symbols = sequences.values.copy()
        lengths = sequences.lengths
        positions = np.arange(len(symbols))
        token_ids = np.full(len(symbols), -1, np.int32)
        # Merge rank of the pair starting at each symbol.
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(symbols):
            ends = np.cumsum(lengths)
            ranks[ends - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            is_active = min_ranks != _NO_MERGE
            keep_mask = np.repeat(is_active, lengths)
            token_ids[positions[~keep_mask]] = symbols[~keep_mask]

            matches = np.flatnonzero(
                keep_mask & (ranks == np.repeat(min_ranks, lengths))
            )
            matches = matches[
                self._compatible(matches, np.searchsorted(ends, matches, "right"))
            ]
            symbols[matches] = self.merged[ranks[matches]]
            keep_mask[matches + 1] = False
            lengths = (
                lengths
                - np.bincount(
                    np.searchsorted(ends, matches, "right"), minlength=len(ends)
                )
            )[is_active]
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            positions = positions[keep_indices]

            merged_indices = np.searchsorted(keep_indices, matches)
            stale_indices = np.concatenate([merged_indices - 1, merged_indices])
            ranks[stale_indices] = self._rank(
                symbols[stale_indices], symbols.take(stale_indices + 1, mode="wrap")
            )
        return RaggedArray(token_ids, sequences.offsets).where(token_ids >= 0)

    def _compatible(self, matches: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return a mask of matches to merge in this pass. Overlaps, as in "aaa", are resolved left to right."""
        if not self.is_ordered:
            return np.diff(row_indices, prepend=-1) > 0
        index = np.arange(len(matches))
        run_start = np.maximum.accumulate(
            np.where(np.diff(matches, prepend=-2) > 1, index, 0)
        )
        return (index - run_start) % 2 == 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self.keys, keys)
        return np.where(
            self.keys[indices] == keys, self.ranks[indices], np.int32(_NO_MERGE)
        )


def _validate_tokenizer(tokenizer: dict) -> None:
    model = tokenizer["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
        or not uses_split_pattern(tokenizer)
    ):
        raise ValueError(
            "array merging needs a plain byte-level BPE tokenizer with the usual split pattern"
        )
