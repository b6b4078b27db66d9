"""Wavelet matrix (Claude and Navarro, 2012): a sequence stored as bit planes that support access, rank and select.

Each plane holds one bit of every symbol, least significant bit first. Between planes the symbols are stably
partitioned, zeros before ones, so a position is mapped to the next plane by counting the equal bits before it.
"""

from __future__ import annotations

import numpy as np

_WORD_BITS = 64
_BLOCK_WORDS = 4
# Planes are reordered in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


def plane_bytes(length: int) -> int:
    """Return the size of a plane in bytes, padded to whole blocks with room for one position past the end."""
    return (length // (_WORD_BITS * _BLOCK_WORDS) + 1) * _BLOCK_WORDS * _WORD_BITS // 8


def _iter_plane_chunks(plane: np.ndarray, length: int):
    """For each chunk and bit value, yield the chunk, its indices with that bit, and their slice in the next plane."""
    write_offsets = [0, length - int(np.bitwise_count(plane).sum())]
    for start in range(0, length, _CHUNK_SIZE):
        size = min(_CHUNK_SIZE, length - start)
        bits = np.unpackbits(
            plane[start // 8 : (start + _CHUNK_SIZE) // 8],
            count=size,
            bitorder="little",
        ).view(bool)
        for bit, indices in enumerate([np.flatnonzero(~bits), np.flatnonzero(bits)]):
            yield slice(start, start + size), indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)


def build_planes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build the packed bit planes for symbols less than ``2 ** depth``."""
    planes = np.zeros((depth, plane_bytes(len(symbols))), np.uint8)
    for level, plane in enumerate(planes):
        packed = np.packbits(symbols & (1 << level) != 0, bitorder="little")
        plane[: len(packed)] = packed
        reordered = np.empty_like(symbols)
        for chunk, indices, target in _iter_plane_chunks(plane, len(symbols)):
            reordered[target] = symbols[chunk].take(indices)
        symbols = reordered
    return planes


def read_planes(planes: np.ndarray, length: int) -> np.ndarray:
    """Decode the full sequence by inverting each plane's permutation, from the last plane to the first."""
    symbols = np.zeros(length, np.min_scalar_type(2 ** len(planes) - 1))
    for level, plane in reversed(list(enumerate(planes))):
        symbols[length - int(np.bitwise_count(plane).sum()) :] |= 1 << level
        restored = np.empty_like(symbols)
        for chunk, indices, source in _iter_plane_chunks(plane, length):
            restored[chunk][indices] = symbols[source]
        symbols = restored
    return symbols


class BitVector:
    """Packed bit vector with a two-level rank directory (25% space overhead) for constant-time rank queries."""

    def __init__(self, plane: np.ndarray, length: int):
        self._words = plane.view("<u8")
        self._length = length
        popcounts = np.bitwise_count(self._words)
        prefix_counts = np.cumsum(popcounts, dtype=np.uint32) - popcounts
        self._before_block = prefix_counts[::_BLOCK_WORDS].copy()
        self._within_block = (
            prefix_counts - np.repeat(self._before_block, _BLOCK_WORDS)
        ).astype(np.uint8)
        self.zeros = length - int(popcounts.sum())

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions // _WORD_BITS]
            >> (positions % _WORD_BITS).astype(np.uint64)
            & 1
        ).astype(np.int64)

    def rank(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of the given bit before each position."""
        word_indices = positions // _WORD_BITS
        low_mask = (np.uint64(1) << (positions % _WORD_BITS).astype(np.uint64)) - 1
        ones = (
            self._before_block[word_indices // _BLOCK_WORDS].astype(np.int64)
            + self._within_block[word_indices]
        )
        ones += np.bitwise_count(self._words[word_indices] & low_mask)
        return np.where(bits, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the bit's occurrence at each zero-based rank, by binary search on :meth:`rank`."""
        positions = np.zeros_like(ranks)
        for power in reversed(range(self._length.bit_length())):
            candidates = np.minimum(positions + (1 << power), self._length)
            positions = np.where(
                self.rank(bit, candidates) <= ranks, candidates, positions
            )
        return positions


class WaveletMatrix:
    """Query a sequence directly from its bit planes, without unpacking them."""

    def __init__(self, planes: np.ndarray, length: int):
        self._levels = [BitVector(plane, length) for plane in planes]
        self._length = length

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbol at each position."""
        symbols = np.zeros_like(positions)
        for level, vector in enumerate(self._levels):
            bits = vector.bits(positions)
            symbols |= bits << level
            positions = vector.rank(bits, positions) + bits * vector.zeros
        return symbols

    def _descend(self, symbol: int, start: int, end: int) -> np.ndarray:
        """Map the symbol's occurrences in ``[start, end)`` to their range after the last plane."""
        bounds = np.array([start, end])
        for level, vector in enumerate(self._levels):
            bit = symbol >> level & 1
            bounds = vector.rank(bit, bounds) + bit * vector.zeros
        return bounds

    def count(self, symbol: int, start: int, end: int) -> int:
        """Count the occurrences of the symbol in ``[start, end)``."""
        lower, upper = self._descend(symbol, start, end)
        return int(upper - lower)

    def occurrences(self, symbol: int) -> np.ndarray:
        """Return the positions of the symbol in ascending order."""
        positions = np.arange(*self._descend(symbol, 0, self._length))
        for level, vector in reversed(list(enumerate(self._levels))):
            bit = symbol >> level & 1
            positions = vector.select(bit, positions - bit * vector.zeros)
        return positions
