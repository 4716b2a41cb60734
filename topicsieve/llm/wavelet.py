"""Wavelet matrix: an integer sequence stored as bit planes (Claude, Navarro and Ordóñez, 2015).

The first plane holds each value's most significant bit. The values are then stably partitioned by that bit, zeros
first; the next plane holds the next bit, and so on. Bit ranks map a position from one plane to the next, so access,
rank and select queries take one step per plane and never decode the full sequence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Full sequences are partitioned in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class WaveletMatrix:
    """An integer sequence that supports access, rank and select queries.

    `planes` holds 64-bit words indexed by plane and block. `ones_before` is the rank directory: the number of set bits
    before each block of each plane.
    """

    length: int
    planes: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = np.zeros(
            (max_value.bit_length(), len(values) // _BLOCK_BITS + 1, _BLOCK_WORDS),
            "<u8",
        )
        for plane, shift in zip(planes, reversed(range(len(planes)))):
            bits = values & (1 << shift) != 0
            packed = np.packbits(bits, bitorder="little")
            plane.reshape(-1).view(np.uint8)[: len(packed)] = packed
            values = np.concatenate(
                [
                    values[chunk].take(indices)
                    for chunk, indices in _stable_partition_indices(bits)
                ]
            )
        ones = np.bitwise_count(planes).sum(axis=2, dtype="<u4")
        return cls(len(values), planes, np.cumsum(ones, axis=1, dtype="<u4") - ones)

    @classmethod
    def from_bytes(
        cls, length: int, planes: bytes, ones_before: bytes
    ) -> "WaveletMatrix":
        n_blocks = length // _BLOCK_BITS + 1
        words = np.frombuffer(planes, "<u8").reshape(-1, n_blocks, _BLOCK_WORDS)
        return cls(
            length, words, np.frombuffer(ones_before, "<u4").reshape(-1, n_blocks)
        )

    def values(self) -> np.ndarray:
        """Decode the full sequence. Inverting the partitioning is much faster than `access` on every position."""
        values = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(self.planes[::-1]):
            bits = np.unpackbits(
                plane.reshape(-1).view(np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            values[self.length - np.count_nonzero(bits) :] |= 1 << shift
            restored, offset = np.empty_like(values), 0
            for chunk, indices in _stable_partition_indices(bits):
                restored[chunk][indices] = values[offset : offset + len(indices)]
                offset += len(indices)
            values = restored
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = (
                plane.reshape(-1)[positions // 64] >> (positions % 64).astype(np.uint64)
                & 1
            ).astype(bool)
            values = 2 * values + bits
            positions = self._down(level, bits, positions)
        return values

    def rank(self, value: int, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of `value` before each position in `ends`."""
        if not 0 <= value < 1 << len(self.planes):
            return np.zeros(len(ends), np.int64)
        positions = self._bottom(value, np.append(ends, 0))
        return positions[:-1] - positions[-1]

    def select(self, value: int, occurrences: np.ndarray) -> np.ndarray:
        """Return the positions of the given zero-based occurrences of `value`. Each occurrence must exist."""
        positions = self._bottom(value, np.zeros(1, np.int64)) + occurrences
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bit = value >> shift & 1
            positions = self._select_bit(
                level, bit, positions - bit * self._n_zeros(level)
            )
        return positions

    def _bottom(self, value: int, positions: np.ndarray) -> np.ndarray:
        for level, shift in enumerate(reversed(range(len(self.planes)))):
            positions = self._down(level, value >> shift & 1, positions)
        return positions

    def _down(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        ones = self._rank_ones(level, positions)
        return np.where(bits, self._n_zeros(level) + ones, positions - ones)

    def _n_zeros(self, level: int) -> int:
        return self.length - self._rank_ones(level, np.array([self.length]))[0]

    def _rank_ones(self, level: int, positions: np.ndarray) -> np.ndarray:
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        mask_widths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = self.planes[level, blocks] & (
            (np.uint64(1) << mask_widths) - np.uint64(1)
        )
        return self.ones_before[level, blocks] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def _select_bit(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        ones_before = self.ones_before[level].astype(np.int64)
        block_ranks = (
            ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(ones_before)) - ones_before
        )
        blocks = np.searchsorted(block_ranks, ranks, "right") - 1
        rows = np.arange(len(ranks))
        words = self.planes[level, blocks] if bit else ~self.planes[level, blocks]
        counts = np.bitwise_count(words).astype(np.int64)
        remaining = (ranks - block_ranks[blocks])[:, None] - (
            np.cumsum(counts, axis=1) - counts
        )
        word_indices = (remaining >= 0).sum(axis=1) - 1
        bits = np.unpackbits(
            words[rows, word_indices].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        bit_offsets = (
            np.cumsum(bits, axis=1, dtype=np.int8)
            <= remaining[rows, word_indices, None]
        ).sum(axis=1)
        return _BLOCK_BITS * blocks + 64 * word_indices + bit_offsets


def _stable_partition_indices(bits: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (chunk slice, indices within the chunk) for all the zeros, then for all the ones."""
    for mask in (~bits, bits):
        for start in range(0, len(bits) or 1, _CHUNK_SIZE):
            chunk = slice(start, start + _CHUNK_SIZE)
            yield chunk, np.flatnonzero(mask[chunk])
