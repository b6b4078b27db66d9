"""Candidate filters: to match a passage of a run, a source needs one of a few rare tokens and nearly all sketch bits.

A *sketch* is a bitmap with one bit set per token in a set. Each bit that is set in a passage's sketch but not in a
source's implies a distinct token missing from the source. Counting those bits prunes most sources with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from liftlab.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    find_previous_occurrences,
    concat_ranges,
    find_true_runs,
)
from liftlab.llm.kernels.compact_windows import window_sums

SKETCH_WORDS = 4

_SKETCH_BITS = 64 * SKETCH_WORDS
_PASSAGES_PER_BATCH = 1 << 13
# In floating point, 5 * (1 - 0.8) is just under 1, which would reject a match exactly at the similarity threshold.
_ROUNDING_TOLERANCE = 1e-9


class Tokens(NamedTuple):
    """Tokens of a batch of texts: each one's hash, text index, occurrence count elsewhere and not-yet-removed flag."""

    hashes: np.ndarray
    owners: np.ndarray
    others: np.ndarray
    exposed: np.ndarray


class Probes(NamedTuple):
    """Filters for runs. A matching source has one probe's token and is missing at most ``spare`` bits of its sketch."""

    runs: np.ndarray
    tokens: np.ndarray
    sketches: np.ndarray
    spare: np.ndarray


def build_sketches(
    hashes: np.ndarray, set_ids: np.ndarray, num_sets: int
) -> np.ndarray:
    """Build one sketch per set as a row of 64-bit words. ``set_ids`` assigns each token hash to a set."""
    bits = np.zeros((num_sets, _SKETCH_BITS), bool)
    bits[set_ids, (hashes * np.uint64(GOLDEN_RATIO_64) >> 32) % _SKETCH_BITS] = True
    return np.packbits(bits, axis=1).view(np.int64)


def _ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[concat_ranges(starts, ends - starts)] = True
    return mask


def _find_removable_passages(
    tokens: Tokens, slack: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the passages where a source with every shared token would remove more tokens, and of those tokens.

    A match is a run of passages with enough shared tokens. It must still be at least ``width`` long after being trimmed
    to its first and last shared token.
    """
    shared_positions = np.flatnonzero(tokens.others)
    run_starts, run_ends = find_true_runs(
        (slack >= 0) & (tokens.owners[width - 1 :] == tokens.owners[: len(slack)])
    )
    starts = shared_positions[np.searchsorted(shared_positions, run_starts)]
    ends = (
        shared_positions[np.searchsorted(shared_positions, run_ends + width - 1) - 1]
        + 1
    )
    is_match = ends - starts >= width
    is_removable = tokens.exposed & _ranges_to_mask(
        starts[is_match], ends[is_match], len(tokens.hashes)
    )
    return (
        _ranges_to_mask(run_starts[is_match], run_ends[is_match], len(slack))
        & (window_sums(is_removable, width) > 0),
        is_removable,
    )


def _count_distinct_shared(
    tokens: Tokens, previous: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the distinct shared tokens in each range ``[start, end)``."""
    positions = concat_ranges(starts, ends - starts)
    range_ids = np.repeat(np.arange(len(starts)), ends - starts)
    return np.bincount(
        range_ids[
            (tokens.others[positions] > 0) & (previous[positions] < starts[range_ids])
        ],
        minlength=len(starts),
    )


def _select_rarest_tokens(
    costs: np.ndarray,
    is_first_seen: np.ndarray,
    is_removable: np.ndarray,
    min_shared: int,
    max_missing: np.ndarray,
) -> np.ndarray:
    """For each passage (a row of ``costs``), select shared tokens such that a source needs one to remove more tokens.

    A source with ``min_shared`` of a passage's tokens has one of any ``width - min_shared + 1`` tokens, and one of any
    ``max_missing + 1`` distinct tokens (prefix filtering). Matches are trimmed to shared tokens, so the source also has
    a token at or after the first removable token, and one at or before the last. The cheapest of these sets is selected.
    """
    is_rarest = np.zeros(costs.shape, bool)
    order = np.argsort(costs, kind="stable")[:, : costs.shape[1] - min_shared + 1]
    is_first_seen = np.take_along_axis(is_first_seen, order, 1)
    np.put_along_axis(
        is_rarest,
        order,
        is_first_seen.cumsum(axis=1) - is_first_seen <= max_missing[:, None],
        1,
    )
    forward_mask, backward_mask = (
        np.logical_or.accumulate(mask, 1)
        for mask in (is_removable, is_removable[:, ::-1])
    )
    set_costs = np.stack([is_rarest, forward_mask, backward_mask[:, ::-1]]) * costs
    return set_costs[set_costs.sum(axis=2).argmin(axis=0), np.arange(len(costs))] > 0


def _merge_probes(probes: Probes) -> Probes:
    """Merge probes by run and token, keeping the intersection of their sketches and the largest ``spare``."""
    order = np.lexsort([probes.tokens, probes.runs])
    run_ids, tokens, sketches, spare_bits = (column[order] for column in probes)
    group_starts = np.flatnonzero(
        (np.diff(run_ids, prepend=-1) > 0) | (tokens != np.roll(tokens, 1))
    )
    merged_sketches = np.bitwise_and.reduceat(sketches, group_starts)
    max_spare_bits = np.maximum.reduceat(spare_bits, group_starts)
    return Probes(
        run_ids[group_starts], tokens[group_starts], merged_sketches, max_spare_bits
    )


def choose_probes(
    tokens: Tokens,
    first_starts: np.ndarray,
    last_starts: np.ndarray,
    width: int,
    min_shared: int,
    threshold: float = 0.0,
) -> Iterator[Probes]:
    """Yield bounded batches of probes for runs whose passages start from ``first_starts`` through ``last_starts``.

    A match shares ``min_shared`` of a passage's ``width`` tokens. That is a weak filter where a few words repeat many
    times, since any other text that repeats them would pass. To reach the Jaccard ``threshold``, however, a match can
    also miss only a fraction of the *distinct* tokens, even if it extends beyond the passage and contains every other
    shared token of the run.
    """
    slack = window_sums(tokens.others > 0, width) - min_shared
    previous = find_previous_occurrences(tokens.hashes)
    is_candidate, is_removable = _find_removable_passages(tokens, slack, width)
    starts, run_ids = concat_ranges(
        first_starts, last_starts - first_starts + 1
    ), np.repeat(np.arange(len(first_starts)), last_starts - first_starts + 1)
    starts, run_ids = starts[is_candidate[starts]], run_ids[is_candidate[starts]]
    for batch in (
        slice(offset, offset + _PASSAGES_PER_BATCH)
        for offset in range(0, len(starts), _PASSAGES_PER_BATCH)
    ):
        positions = starts[batch, None] + np.arange(width)
        costs = tokens.others[positions]
        is_first_seen = previous[positions] < starts[batch, None]
        unique_runs, inverse = np.unique(run_ids[batch], return_inverse=True)
        num_shared = _count_distinct_shared(
            tokens,
            previous,
            first_starts[unique_runs],
            last_starts[unique_runs] + width,
        )[inverse]
        num_unshared = (is_first_seen & (costs == 0)).sum(axis=1)
        max_missing = (
            (num_shared + num_unshared) * (1 - threshold) + _ROUNDING_TOLERANCE
        ).astype(np.int64)
        spare_bits = np.minimum(slack[starts[batch]], max_missing - num_unshared)
        sketches = build_sketches(
            tokens.hashes[positions[costs > 0]], np.nonzero(costs)[0], len(positions)
        )
        is_selected = (
            _select_rarest_tokens(
                costs, is_first_seen, is_removable[positions], min_shared, max_missing
            )
            & (spare_bits >= 0)[:, None]
        )
        passage_ids = np.nonzero(is_selected)[0]
        hashes = tokens.hashes[positions[is_selected]]
        yield _merge_probes(
            Probes(
                run_ids[batch][passage_ids],
                hashes,
                sketches[passage_ids],
                spare_bits[passage_ids],
            )
        )
