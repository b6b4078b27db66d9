"""SimHash fingerprints and near-duplicate search using a table of Hamming distances to pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FINGERPRINT_BITS = 64


def compute_simhashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute each text's SimHash by bitwise majority vote. ``counts`` gives the number of hashes per text."""
    row_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.int64)
    votes = [
        np.bincount(row_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(votes) > counts[:, None], axis=1, bitorder="little")
        .view("<u8")
        .ravel()
    )


def choose_pivots(count: int) -> np.ndarray:
    """Return deterministic pivots, rounding ``count`` up to a multiple of 8 so distance rows fill whole 64-bit words."""
    return np.random.default_rng(0).integers(
        2**FINGERPRINT_BITS, size=-(-count // 8) * 8, dtype=np.uint64
    )


def iter_candidate_pairs(
    fingerprints: np.ndarray, groups: np.ndarray, pivots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs within each group that pass the pivot filter, in batches no larger than the input.

    By the triangle inequality, the Hamming distance between two fingerprints is at least the difference between their
    distances to any pivot. Rows are sorted by distance to the first pivot, so the pairs it prunes are never generated.
    """
    distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    sort_keys = groups.astype(np.int64) * 4 * FINGERPRINT_BITS + distances[:, 0]
    order = np.argsort(sort_keys, kind="stable")
    sort_keys = sort_keys[order]
    distances = distances[order]
    left = np.arange(len(sort_keys))
    candidate_counts = (
        np.searchsorted(sort_keys, sort_keys + max_distance, "right") - left - 1
    )
    for step in range(1, candidate_counts.max(initial=0) + 1):
        left = left[candidate_counts[left] >= step]
        is_pruned = (
            np.abs(distances.take(left, axis=0) - distances.take(left + step, axis=0))
            > max_distance
        )
        candidates = left[np.bitwise_or.reduce(is_pruned.view(np.uint64).T.copy()) == 0]
        yield order[candidates], order[candidates + step]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (union-find). ``roots`` maps each row to the lowest row index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def find_spanning_edges(
    fingerprints: np.ndarray, groups: np.ndarray, pivots: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest, at most one edge per fingerprint, connecting those within ``max_distance`` bits in a group."""
    roots = np.arange(len(fingerprints))
    for left, right in iter_candidate_pairs(fingerprints, groups, pivots, max_distance):
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = _union_sets(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(fingerprints))
    return fingerprints[has_parent], fingerprints[roots[has_parent]]
