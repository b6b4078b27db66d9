"""Compact windows (Feng and Deng, 2021): group all passages of a text by min-hash.

In the Cartesian tree of a text's token hashes, the node at ``centre`` spans the widest range in which its hash is the
minimum. Every passage within that range that contains the centre has the same min-hash, so one node represents all of
them. Only nodes wide enough to contain a passage are visited, which is about two per passage length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import cache
from math import ceil
from typing import NamedTuple

import numpy as np

from liftlab.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    mixed,
    sizes_to_offsets,
    find_previous_occurrences,
    concat_ranges,
    find_true_runs,
    sliding_reduce,
)

# Approximate number of (window, source token) pairs compared per batch.
_COMPARISONS_PER_BATCH = 1 << 13


class CompactWindows(NamedTuple):
    """Cartesian tree nodes, sorted by ``centres``. Each node spans the token range ``[left, right)``."""

    lefts: np.ndarray
    centres: np.ndarray
    rights: np.ndarray


def permuted(tokens: np.ndarray, hash_index: int) -> np.ndarray:
    """Hash the tokens with the min-hash function selected by ``hash_index``."""
    products = tokens * np.uint64(pow(GOLDEN_RATIO_64, 2 * hash_index + 1, 2**64))
    return np.right_shift(products, 32, out=products).astype(np.uint32)


def _find_window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the positions of the hashes that are the minimum of at least one window of size ``width``."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    window_mins = np.pad(sliding_reduce(hashes, width, np.minimum), width - 1, "edge")
    return np.flatnonzero(sliding_reduce(window_mins, width, np.maximum) == hashes)


def build_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> CompactWindows:
    """Build the nodes that span at least ``width`` tokens, processing all texts together one tree level at a time.

    Ties go to the leftmost hash. All tied hashes are handled in one step, so a text that repeats a single word does not
    produce a deep tree. Only a passage's minimum hash can be a centre, so the search is limited to window minima.
    """
    minima = _find_window_minima(hashes, width)
    min_hashes = hashes[minima]
    windows = CompactWindows(np.zeros_like(minima), minima, np.zeros_like(minima))
    # Each node spans the tokens in [left, right), which contain the candidate centres minima[start:end].
    lefts, rights = offsets[:-1], offsets[1:]
    starts = np.searchsorted(minima, lefts)
    ends = np.searchsorted(minima, rights)
    while len(wide_nodes := np.flatnonzero(rights - lefts >= width)):
        lefts = lefts[wide_nodes]
        rights = rights[wide_nodes]
        starts = starts[wide_nodes]
        ends = ends[wide_nodes]
        sizes = ends - starts
        node_offsets = sizes_to_offsets(sizes)[:-1]
        node_ids = np.repeat(np.arange(len(sizes)), sizes)
        candidates = (starts - node_offsets)[node_ids] + np.arange(len(node_ids))
        values = min_hashes[candidates]
        min_indices = np.flatnonzero(
            values == np.minimum.reduceat(values, node_offsets)[node_ids]
        )
        nodes = node_ids[min_indices]
        selected = candidates[min_indices]
        centres = minima[selected]
        is_first = np.diff(nodes, prepend=-1) > 0
        centre_lefts = np.where(is_first, lefts[nodes], np.roll(centres, 1) + 1)
        centre_starts = np.where(is_first, starts[nodes], np.roll(selected, 1) + 1)
        is_last = np.roll(is_first, -1)
        windows.lefts[selected], windows.rights[selected] = centre_lefts, rights[nodes]
        lefts = np.append(centre_lefts, centres[is_last] + 1)
        rights = np.append(centres, rights)
        starts = np.append(centre_starts, selected[is_last] + 1)
        ends = np.append(selected, ends)

    wide_nodes = np.flatnonzero(windows.rights - windows.lefts >= width)
    return CompactWindows(*(column[wide_nodes] for column in windows))


def compute_run_signatures(
    tokens: np.ndarray, offsets: np.ndarray, width: int, hash_indices: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intersect the compact windows of several hash functions.

    A run is a sequence of consecutive passages of ``width`` tokens that agree on all of these min-hashes. Returns each
    run's first passage start, last passage start and signature.
    """
    trees = [
        build_compact_windows(permuted(tokens, hash_index), offsets, width)
        for hash_index in hash_indices
    ]
    earliest_starts = [
        np.maximum(tree.lefts, tree.centres - width + 1) for tree in trees
    ]
    start_masks = np.zeros((len(trees), len(tokens)), bool)
    for start_mask, starts in zip(start_masks, earliest_starts):
        start_mask[starts] = True
    first_starts = np.flatnonzero(start_masks.any(axis=0))
    last_starts = np.full(len(first_starts), len(tokens))
    signatures = np.full(len(first_starts), hash_indices[0] + 1, np.uint64)
    for tree, start_mask in zip(trees, start_masks):
        nodes = np.cumsum(start_mask[first_starts]) - 1
        last_starts = np.minimum(
            last_starts, np.minimum(tree.centres, tree.rights - width)[nodes]
        )
        signatures = mixed(signatures, tokens[tree.centres[nodes]])
    return first_starts, last_starts, signatures


def occurs_in(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return a mask of the values found in ``reference``. Much faster than ``np.isin`` on short arrays."""
    if not len(reference):
        return np.zeros(len(values), bool)
    reference = np.sort(reference)
    return reference.take(reference.searchsorted(values), mode="clip") == values


def window_sums(mask: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = sizes_to_offsets(mask)
    return prefix_sums[width:] - prefix_sums[:-width]


def _trim_to_flagged(mask: np.ndarray, start: int, end: int) -> slice:
    flagged = np.flatnonzero(mask[start:end])
    return slice(start + flagged[0], start + flagged[-1] + 1)


def _jaccard(tokens: np.ndarray, source: np.ndarray) -> float:
    token_set = set(tokens.tolist())
    source_set = set(source.tolist())
    num_unshared = len(token_set - source_set)
    return (len(token_set) - num_unshared) / (len(source_set) + num_unshared)


def min_shared_tokens(width: int, threshold: float) -> int:
    """Return the minimum overlap for two sets of ``width`` tokens to reach the Jaccard similarity ``threshold``."""
    return ceil(width * 2 * threshold / (1 + threshold))


def _find_similar_windows(
    tokens: np.ndarray,
    source: np.ndarray,
    starts: np.ndarray,
    width: int,
    threshold: float,
) -> Iterator[tuple[slice, slice, float]]:
    """Yield the windows at ``starts`` that match a source window, skipping those covered by neighbouring matches."""
    source_width = min(width, len(source))
    positions = np.arange(len(source))
    previous = find_previous_occurrences(source)
    # A token only counts as distinct in windows that start after its previous occurrence.
    entry_windows = np.maximum(positions - source_width, previous) + 1
    num_windows = len(source) - source_width + 1
    entry_order = np.argsort(entry_windows, kind="stable")
    entry_counts = entry_windows[entry_order].searchsorted(
        positions[:num_windows], "right"
    )
    source_set_sizes = entry_counts - positions[:num_windows]
    batch_size = _COMPARISONS_PER_BATCH // len(source) + 1

    @cache
    def find_best_matches(batch_index: int) -> list[tuple[int, int, float]]:
        """Return ``(start, end, jaccard)`` of the best source match for each window in a batch, trimmed to shared tokens."""
        batch_starts = starts[batch_index * batch_size : (batch_index + 1) * batch_size]
        rows = np.arange(len(batch_starts))[:, None]
        vocab, token_ids = np.unique(
            tokens[batch_starts[0] : batch_starts[-1] + width], return_inverse=True
        )
        has_token = np.zeros((len(batch_starts), len(vocab) + 1), bool)
        source_ids = vocab.searchsorted(source)
        has_token[
            rows, token_ids[batch_starts[:, None] - batch_starts[0] + np.arange(width)]
        ] = True
        is_shared = has_token.take(
            np.where(
                vocab.take(source_ids, mode="clip") == source, source_ids, len(vocab)
            ),
            axis=1,
        )
        set_sizes = has_token.sum(axis=1, keepdims=True)
        exit_counts = (
            is_shared[:, :num_windows].cumsum(axis=1) - is_shared[:, :num_windows]
        )
        overlap = (
            is_shared.take(entry_order, axis=1)
            .cumsum(axis=1)
            .take(entry_counts - 1, axis=1)
            - exit_counts
        )
        best_start = (overlap / (set_sizes + source_set_sizes - overlap)).argmax(
            axis=1, keepdims=True
        )
        window, overlap = (
            best_start + positions[:source_width],
            overlap[rows, best_start],
        )
        window_mask = is_shared[rows, window]
        start = best_start + window_mask.argmax(axis=1)[:, None]
        end = best_start + source_width - window_mask[:, ::-1].argmax(axis=1)[:, None]
        trimmed_set_sizes = (
            (start <= window) & (window < end) & (previous[window] < start)
        ).sum(axis=1, keepdims=True)
        return list(
            zip(
                *(
                    column.ravel().tolist()
                    for column in (
                        start,
                        end,
                        overlap / (set_sizes + trimmed_set_sizes - overlap),
                    )
                )
            )
        )

    cursor = 0
    covered_end = -1
    start_list = starts.tolist()
    while cursor < len(start_list):
        candidates = range(
            cursor, max(bisect_right(start_list, covered_end), cursor + 1)
        )
        cursor = candidates.stop
        for index in reversed(candidates):
            start, end, jaccard = find_best_matches(index // batch_size)[
                index % batch_size
            ]
            if jaccard >= threshold:
                covered_end = start_list[index] + width
                yield slice(start_list[index], covered_end), slice(start, end), jaccard
                break


def find_similar_passages(
    tokens: np.ndarray, source: np.ndarray, width: int, threshold: float
) -> Iterator[tuple[slice, slice, float]]:
    """Yield ``(span, source_span, jaccard)`` for passages of at least ``width`` tokens that match a ``source`` passage.

    Two sets of ``width`` tokens need a minimum overlap to reach the Jaccard ``threshold``. Each run of windows with that
    overlap is trimmed to its shared tokens and compared with the best source span of the same length. If the run as a
    whole falls below the threshold, its windows that start and end on a shared token are compared individually.
    """
    is_shared = occurs_in(tokens, source)
    min_shared = min_shared_tokens(width, threshold)
    for start, end in zip(*find_true_runs(window_sums(is_shared, width) >= min_shared)):
        span = _trim_to_flagged(is_shared, start, end + width - 1)
        if span.stop - span.start < width:
            continue
        source_mask = occurs_in(source, tokens[span])
        source_width = min(span.stop - span.start, len(source))
        best_start = int(window_sums(source_mask, source_width).argmax())
        source_span = _trim_to_flagged(
            source_mask, best_start, best_start + source_width
        )
        if (jaccard := _jaccard(tokens[span], source[source_span])) >= threshold:
            yield span, source_span, jaccard
        else:
            starts = start + np.flatnonzero(
                is_shared[start:end] & is_shared[start + width - 1 : end + width - 1]
            )
            yield from _find_similar_windows(tokens, source, starts, width, threshold)
