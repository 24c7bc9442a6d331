"""Ragged arrays stored as flat values and offsets, used to hold texts, words and tokens within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text a task processes at a time. Longer texts are never split.
SLICE_BYTES = 2**20


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]`` and offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        offsets = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, out=offsets[1:])
        return cls(values, offsets)

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from an Arrow list column, treating nulls as empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0)
        return cls.of_lengths(numbers(pc.list_flatten(lists)), numbers(lengths))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build from the bytes of an Arrow string or binary column, treating nulls as empty rows."""
        if len(texts) == 0:
            return cls.of_lengths(np.zeros(0, np.uint8), [])
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self) -> Iterator[np.ndarray]:
        return map(self.row, range(len(self.offsets) - 1))

    def take(self, indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        offsets = RaggedArray.of_lengths(self.values, lengths).offsets
        positions = np.repeat(starts - offsets[:-1], lengths)
        positions += np.arange(len(positions))
        return RaggedArray(self.values[positions], offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values with a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def merged(self, bounds: np.ndarray) -> RaggedArray:
        """Concatenate rows ``bounds[i]:bounds[i + 1]`` into output row ``i``."""
        return RaggedArray(self.values, self.offsets[bounds])

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per row. ``terms`` must have one element per value."""
        non_empty_rows = np.flatnonzero(self.lengths)
        sums = np.zeros(len(self.offsets) - 1, np.result_type(terms, np.int64))
        sums[non_empty_rows] = np.add.reduceat(
            terms, self.offsets[non_empty_rows], dtype=sums.dtype
        )
        return sums

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``size`` bytes each, or ``size`` elements for list columns."""
    lengths = (
        pc.list_value_length(texts)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    end_offsets = np.cumsum(numbers(lengths.fill_null(0)), dtype=np.int64)
    start = 0
    for stop in [*np.flatnonzero(np.diff(end_offsets // size)) + 1, len(texts)]:
        yield slice(start, int(stop))
        start = int(stop)


def slice_batches(
    batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the size of their ``text`` column, using :func:`iter_slices`."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], size) if len(batch) else ():
            yield batch[row_slice]
