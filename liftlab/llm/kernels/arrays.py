"""Ragged arrays and sliding windows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# An odd multiplier with well-mixed bits: 2**64 over the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_XXH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The whole numbers of every range from ``start`` up to ``start + size``, one range after another."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Where each value last occurred before, or -1."""
    order = np.argsort(values, kind="stable")
    previous = np.full(len(values), -1)
    again = np.flatnonzero(values[order[1:]] == values[order[:-1]])
    previous[order[again + 1]] = order[again]
    return previous


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Combine the values of every window of ``width``, in a logarithmic number of passes. Halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two unsigned values in which their order counts."""
    bits = 8 * first.itemsize
    result = first * first.dtype.type(GOLDEN_RATIO_64 >> (64 - bits))
    result ^= result >> (bits // 2 - 1)
    result += second
    return result


def xxhash64(values: np.ndarray, seed: int = 42) -> np.ndarray:
    """The XXH64 of each 64-bit number, unsigned: the bits that the SQL function of this name gives."""
    first, second, third, fourth, fifth = _XXH_PRIMES
    hashes = values.view(np.uint64) * second
    hashes = (hashes << 31 | hashes >> 33) * first ^ (seed + fifth + 8)
    hashes = (hashes << 27 | hashes >> 37) * first + fourth
    hashes = (hashes ^ hashes >> 33) * second
    hashes = (hashes ^ hashes >> 29) * third
    return hashes ^ hashes >> 32
