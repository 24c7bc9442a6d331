"""A wavelet matrix: a sequence of ids stored as bit planes that support access, rank and select.

Plane 0 holds the most significant bit of every id. Each subsequent plane holds the next bit, after
the ids have been stably partitioned by the previous bit, zeros first. Equal ids therefore end up
contiguous, and a position can be mapped from one plane to the next with a rank query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# The rank directory stores one count per block of this many 64-bit words, a 1/16 space overhead per plane.
BLOCK_WORDS = 8
_BLOCK_BITS = 64 * BLOCK_WORDS
# Ids are partitioned in blocks of this size so that their indices stay in the CPU cache.
_PARTITION_BLOCK_SIZE = 2**15


class BitPlane(NamedTuple):
    """A bit vector in blocks of little-endian words, with the count of ones before each block and in total."""

    words: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of_bits(cls, bits: np.ndarray) -> BitPlane:
        # Pad so that the position just past the last bit always falls within a block.
        packed = np.zeros((len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        words = packed.view("<u8").reshape(-1, BLOCK_WORDS)
        return cls(
            words,
            np.append(0, np.bitwise_count(words).sum(axis=1).cumsum()).astype("<u4"),
        )

    @classmethod
    def of_bytes(cls, data: bytes) -> BitPlane:
        num_blocks = (len(data) - 4) // (8 * BLOCK_WORDS + 4)
        words = np.frombuffer(data, "<u8", num_blocks * BLOCK_WORDS)
        return cls(
            words.reshape(-1, BLOCK_WORDS),
            np.frombuffer(data, "<u4", offset=words.nbytes),
        )

    def to_bytes(self) -> bytes:
        return self.words.tobytes() + self.ones_before.tobytes()

    @property
    def ones(self) -> int:
        return int(self.ones_before[-1])

    def bits(self, length: int) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8).ravel(), count=length, bitorder="little"
        ).view(bool)

    def access(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words.ravel()[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = np.clip(
            bit_offsets[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        # Shifting by all 64 bits gives 0 in NumPy.
        ones = np.bitwise_count(
            self.words[blocks] << (np.uint64(64) - prefix_bits)
        ).sum(axis=1, dtype=np.int64)
        return self.ones_before[blocks] + ones

    def select(self, bit: int, ordinals: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ordinals``."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        blocks = np.searchsorted(block_ranks, ordinals, "right") - 1
        unique_blocks, inverse = np.unique(blocks, return_inverse=True)
        matches = np.flatnonzero(
            np.unpackbits(self.words[unique_blocks].view(np.uint8), bitorder="little")
            == bit
        )
        first_match = np.searchsorted(matches, _BLOCK_BITS * inverse)
        return (
            _BLOCK_BITS * blocks
            + matches[first_match + ordinals - block_ranks[blocks]] % _BLOCK_BITS
        )


class WaveletMatrix(NamedTuple):
    """A sequence of fewer than 2**32 ids, each ``len(planes)`` bits wide."""

    planes: list[BitPlane]
    length: int

    @classmethod
    def of_ids(cls, ids: np.ndarray) -> WaveletMatrix:
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = (ids & (1 << shift)) != 0
            planes.append(BitPlane.of_bits(bits))
            if shift:
                partitioned = np.empty_like(ids)
                for block, indices, dest in _stable_partition_blocks(bits):
                    ids[block].take(indices, out=partitioned[dest], mode="clip")
                ids = partitioned
        return cls(planes, len(ids))

    @classmethod
    def of_planes(cls, planes: Iterable[bytes], length: int) -> WaveletMatrix:
        return cls(list(map(BitPlane.of_bytes, planes)), length)

    def ids(self) -> np.ndarray:
        """Decode the full sequence by inverting the partitions from the last plane to the first."""
        ids = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            ids[self.length - plane.ones :] |= 1 << shift
            restored = np.empty_like(ids)
            for block, indices, dest in _stable_partition_blocks(
                plane.bits(self.length)
            ):
                restored[block][indices] = ids[dest]
            ids = restored
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions without decoding the full sequence."""
        positions, ids = np.asarray(positions, np.int64), np.zeros(
            len(positions), np.int64
        )
        if ((positions < 0) | (positions >= self.length)).any():
            raise IndexError(f"positions must be from 0 to {self.length - 1}")
        for plane in self.planes:
            bits = plane.access(positions)
            ids = ids << 1 | bits
            positions = self._descend(plane, positions, bits)
        return ids

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of an id in ``[start, stop)``."""
        return len(self._run_of(token, start, self.length if stop is None else stop))

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of an id in ascending order."""
        run = self._run_of(token, 0, self.length)
        positions = np.arange(run.start, run.stop)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * (self.length - plane.ones))
        return positions

    def _run_of(self, token: int, start: int, stop: int) -> range:
        """Return the range that an id's occurrences in ``[start, stop)`` occupy after the last partition."""
        if not 0 <= token < 2 ** len(self.planes):
            return range(0)
        bounds = np.clip([start, stop], 0, self.length)
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = self._descend(plane, bounds, token >> shift & 1)
        return range(*bounds)

    def _descend(
        self, plane: BitPlane, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        ones = plane.rank(positions)
        return np.where(bits, self.length - plane.ones + ones, positions - ones)


def _stable_partition_blocks(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield (source block, indices within it, destination slice) for a stable partition by ``bits``."""
    offset = 0
    for mask in (~bits, bits):
        for start in range(0, len(bits), _PARTITION_BLOCK_SIZE):
            block = slice(start, start + _PARTITION_BLOCK_SIZE)
            (indices,) = mask[block].nonzero()
            yield block, indices, slice(offset, offset + len(indices))
            offset += len(indices)
