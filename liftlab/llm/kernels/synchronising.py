"""Find all runs that repeat a period at least three times, using string synchronising sets (Kempa and Kociumaka, 2019).

At each level, every window of ``width`` symbols is hashed. A position is *synchronising* if the minimum hash of the
next ``width + 1`` windows is the first or the last. This depends only on its *context*, the next ``2 * width`` symbols,
so within a periodic run the selected positions recur with the period. The distance between two positions with equal
contexts is therefore a candidate period, and each level searches for periods in ``[2 * width, 4 * width)``.

A window that itself repeats a period three times is excluded, as all positions around it would otherwise tie. These
highly periodic regions are known in advance: the shortest periods come from direct symbol comparison, and the rest
from earlier levels. Hashes only generate candidates, which are verified against the symbols, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np

from liftlab.llm.kernels.arrays import (
    mixed,
    concat_ranges,
    find_true_runs,
    sliding_reduce,
)

MIN_REPEATS = 3

_MIN_WINDOW_WIDTH = 4
_EXCLUDED_HASH = np.iinfo(np.uint32).max


def _find_short_period_runs(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the runs whose periods are too short for the first level to detect."""
    for period in range(1, 2 * _MIN_WINDOW_WIDTH):
        starts, stops = find_true_runs(symbols[period:] == symbols[:-period])
        runs = np.column_stack([starts, stops + period, np.full(len(starts), period)])
        yield runs[stops + period - starts >= MIN_REPEATS * period]


def find_synchronising_positions(
    hashes: np.ndarray, width: int, known_runs: np.ndarray
) -> np.ndarray:
    """Return the synchronising positions, given the window hashes and the ``known_runs`` with shorter periods."""
    starts, ends, periods = known_runs.T
    highly_periodic = (
        (MIN_REPEATS * periods <= width)
        & (ends - starts >= width)
        & (starts < len(hashes))
    )
    ranks = hashes >> 1
    ranks[
        concat_ranges(
            starts[highly_periodic], (ends - starts - width + 1)[highly_periodic]
        )
    ] = _EXCLUDED_HASH
    min_ranks = sliding_reduce(ranks, width + 1, np.minimum)
    return np.flatnonzero(
        (np.minimum(ranks[:-width], ranks[width:]) == min_ranks)
        & (min_ranks != _EXCLUDED_HASH)
    )


def _propose_periods(
    positions: np.ndarray, context_hashes: np.ndarray, width: int
) -> np.ndarray:
    """Return (position, distance) candidates from positions with equal contexts. A context recurs at most 12 times."""
    keys = np.sort(context_hashes.astype(np.int64) << 31 | positions)
    candidates = []
    indices = np.flatnonzero(np.diff(keys) < 4 * width)
    for step in count(1):
        indices = indices[indices + step < len(keys)]
        distances = keys[indices + step] - keys[indices]
        indices = indices[distances < 4 * width]
        distances = distances[distances < 4 * width]
        candidates.append(
            np.column_stack([keys[indices] % (1 << 31), distances])[
                distances >= 2 * width
            ]
        )
        if not len(indices):
            return np.vstack(candidates)


def _verify_periods(symbols: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Check the candidate periods against the symbols and return the maximal runs that are long enough.

    A run yields a candidate in every period, so the period-sized blocks from one before each candidate to two after it
    cover the run. Blocks are deduplicated, so each is compared only once.
    """

    def matches_next_period(positions: np.ndarray, periods: np.ndarray) -> np.ndarray:
        in_bounds = (positions >= 0) & (positions + periods < len(symbols))
        return in_bounds & (
            symbols.take(positions, mode="clip")
            == symbols.take(positions + periods, mode="clip")
        )

    positions, periods = candidates.T
    periods, blocks = np.divmod(
        np.unique(((periods << 32) + positions // periods)[:, None] + np.arange(4)),
        1 << 32,
    )
    positions, periods = concat_ranges((blocks - 1) * periods, periods), np.repeat(
        periods, periods
    )
    is_match = matches_next_period(positions, periods)
    first_idx, last_idx = find_true_runs(
        is_match[:-1]
        & is_match[1:]
        & (np.diff(positions) == 1)
        & (np.diff(periods) == 0)
    )
    starts, stops, periods = (
        positions[first_idx],
        positions[last_idx] + 1,
        periods[first_idx],
    )
    is_maximal = ~matches_next_period(starts - 1, periods) & ~matches_next_period(
        stops, periods
    )
    runs = np.column_stack([starts, stops + periods, periods])
    return runs[is_maximal & (stops + periods - starts >= MIN_REPEATS * periods)]


def _keep_smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by start and end, keeping the smallest period, as multiples of a period are detected too."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]


def find_periodic_runs(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return rows of ``start``, exclusive ``end`` and smallest ``period``, sorted by start and period.

    ``symbols`` holds sequences with disjoint alphabets, concatenated at ``offsets``. Each level stops after the last
    sequence that is long enough for it, so putting the longest sequences first is faster.
    """
    runs = _keep_smallest_periods(np.vstack(list(_find_short_period_runs(symbols))))
    hashes = sliding_reduce(symbols.astype(np.uint32), _MIN_WINDOW_WIDTH, mixed)
    width = _MIN_WINDOW_WIDTH
    while end := offsets[1:][np.diff(offsets) >= MIN_REPEATS * 2 * width].max(
        initial=0
    ):
        hashes = hashes[: end - width + 1]
        positions = find_synchronising_positions(hashes, width, runs)
        context_hashes = mixed(hashes[:-width], hashes[width:])
        new_runs = _verify_periods(
            symbols, _propose_periods(positions, context_hashes[positions], width)
        )
        runs = _keep_smallest_periods(np.vstack([runs, new_runs]))
        hashes = context_hashes
        width = 2 * width
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]
