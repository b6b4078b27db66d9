"""Linear-time, non-recursive suffix array construction with GSACA (Baier, 2016).

Suffixes are initially grouped by first symbol. A descending pass refines the groups until the suffixes in each share
the same longest Lyndon prefix. A second, ascending pass then determines the order within each group.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def _compute_lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group (identified by its first rank) and its previous smaller suffix (-1 if there is none)."""
    counts = np.bincount(symbols)
    bucket_starts = np.cumsum(counts) - counts
    by_symbol = np.argsort(symbols, kind="stable")
    order = by_symbol.tolist()
    rank = np.argsort(by_symbol).tolist()
    group = bucket_starts[symbols].tolist()
    group_ends = np.repeat(bucket_starts + counts, counts).tolist()
    prev_smaller = [-1] * len(symbols)

    def split_groups(parents: list[int]) -> None:
        """Move the given suffixes into new groups immediately after their current ones."""
        old_ends = [group_ends[group[parent]] for parent in parents]
        for parent in parents:
            last = group_ends[group[parent]] = group_ends[group[parent]] - 1
            displaced, old_rank = order[last], rank[parent]
            order[old_rank], rank[displaced] = displaced, old_rank
            order[last], rank[parent] = parent, last
        for parent, start, end in zip(
            parents, [group_ends[group[parent]] for parent in parents], old_ends
        ):
            group[parent], group_ends[start] = start, end

    end = len(order)
    while end > 1:
        suffix = order[end - 1]
        start = group[suffix]
        if start == end - 1:
            # Fast path: most groups have one member, so the branch below is inlined for that case.
            parent = suffix - 1
            while parent >= 0 and group[parent] >= start:
                parent = prev_smaller[parent]
            prev_smaller[suffix] = parent
            if parent >= 0:
                last = group_ends[group[parent]] = group_ends[group[parent]] - 1
                displaced, old_rank = order[last], rank[parent]
                order[old_rank], rank[displaced] = displaced, old_rank
                order[last], rank[parent], group[parent], group_ends[last] = (
                    parent,
                    last,
                    last,
                    last + 1,
                )
        else:
            child_counts: Counter[int] = Counter()
            for suffix in sorted(order[start:end]):
                parent = suffix - 1
                while parent >= 0 and group[parent] >= start:
                    parent = prev_smaller[parent]
                prev_smaller[suffix] = parent
                child_counts[parent] += 1
            del child_counts[-1]
            # A parent with more children in this group gets a longer, lexicographically larger Lyndon prefix.
            parents_by_count: dict[int, list[int]] = {}
            for parent, count in child_counts.items():
                parents_by_count.setdefault(count, []).append(parent)
            for count in sorted(parents_by_count, reverse=True):
                split_groups(parents_by_count[count])
        end = start
    return group, prev_smaller


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. Symbols must be small non-negative integers."""
    group, prev_smaller = _compute_lyndon_groups(
        np.append(symbols.astype(np.int64) + 1, 0)
    )
    next_free = list(range(len(group)))
    order = [len(symbols)] * len(group)
    for suffix in order:
        # Suffixes whose Lyndon prefix ends here are the smallest remaining in their groups.
        predecessor = suffix - 1
        while predecessor >= 0 and (group_id := group[predecessor]) >= 0:
            order[next_free[group_id]] = predecessor
            next_free[group_id] += 1
            group[predecessor] = -1
            predecessor = prev_smaller[predecessor]
    return np.array(order[1:], np.int64)


def find_repeated_starts(
    symbols: np.ndarray, eligible: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the ``eligible`` positions whose next ``width`` symbols also occur at another eligible position.

    Such suffixes are adjacent in the suffix array, so only neighbours need to be compared.
    """
    order = build_suffix_array(symbols)
    order = order[eligible[order]]
    prefixes = np.lib.stride_tricks.sliding_window_view(symbols, width)[order]
    equals_next = (prefixes[1:] == prefixes[:-1]).all(axis=1)
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[order[1:][equals_next]] = is_repeated[order[:-1][equals_next]] = True
    return is_repeated
