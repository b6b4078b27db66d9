"""Changepoint detection by optimal partitioning (Jackson et al., 2005), vectorised over series using prefix sums."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Costs within this tolerance are treated as ties.
_TIE_TOLERANCE = 1e-9
# Process series in small batches so that the arrays fit in the CPU cache.
_POSITIONS_PER_BATCH = 32_000


def _compute_boundary_mask(
    sums: np.ndarray,
    square_sums: np.ndarray,
    first_idx: np.ndarray,
    noise_var: np.ndarray,
    penalty: np.ndarray,
    min_days: int,
) -> np.ndarray:
    """Return a mask of segment boundaries. Each series is a column of prefix sums from row ``first_idx`` onwards."""
    last_idx = len(sums) - 1
    series_idx = np.arange(len(first_idx))

    def compute_cost(
        total: np.ndarray, square_sum: np.ndarray, days: np.ndarray
    ) -> np.ndarray:
        return (square_sum - total * total / days) / noise_var + penalty

    # Backward pass: compute the minimum cost of each suffix. The terminal value cancels the last segment's penalty.
    min_cost = np.full(sums.shape, np.inf)
    min_cost[last_idx] = -penalty
    for start in range(last_idx - min_days, -1, -1):
        ends, days = (
            slice(start + min_days, None),
            np.arange(min_days, last_idx - start + 1.0)[:, None],
        )
        segment_cost = compute_cost(
            sums[ends] - sums[start], square_sums[ends] - square_sums[start], days
        )
        min_cost[start] = (segment_cost + min_cost[ends]).min(axis=0)

    # Forward pass: pick the earliest boundary that still achieves the minimum cost, within the remaining tolerance.
    is_boundary = np.arange(last_idx + 1)[:, None] == first_idx
    start = first_idx
    slack = np.full(len(first_idx), _TIE_TOLERANCE)
    for end in range(min_days, last_idx + 1):
        segment_cost = compute_cost(
            sums[end] - sums[start, series_idx],
            square_sums[end] - square_sums[start, series_idx],
            end - start,
        )
        excess = segment_cost + min_cost[end] - min_cost[start, series_idx]
        should_split = (end - start >= min_days) & (excess <= slack)
        is_boundary[end] |= should_split
        start = np.where(should_split, end, start)
        slack = np.where(should_split, slack - excess, slack)
    return is_boundary


def _group_by_similar_length(lengths: np.ndarray) -> list[np.ndarray]:
    """Group series indices into small batches whose lengths differ by less than a factor of two."""
    bucket_ids = np.log2(lengths).astype(int)
    order = np.argsort(lengths)
    buckets = np.split(order, np.flatnonzero(np.diff(bucket_ids[order])) + 1)
    batch_counts = (
        min(len(bucket), 1 + lengths[bucket].sum() // _POSITIONS_PER_BATCH)
        for bucket in buckets
    )
    return [
        batch
        for bucket, count in zip(buckets, batch_counts)
        for batch in np.array_split(bucket, count)
    ]


def _compute_changepoints(
    sums: pa.ListArray,
    square_sums: pa.ListArray,
    noise_var: pa.Array,
    penalty: pa.Array,
    min_days: int,
) -> pa.ListArray:
    lengths = sums.value_lengths().to_numpy()
    ends = np.cumsum(lengths)
    sums, square_sums, noise_var, penalty = (
        column.to_numpy(zero_copy_only=False)
        for column in (sums.flatten(), square_sums.flatten(), noise_var, penalty)
    )
    boundaries = [None] * len(lengths)
    for rows in _group_by_similar_length(lengths):
        # Align the series at their ends. The padding before a shorter series does not affect its boundaries.
        max_length = lengths[rows].max()
        first_idx = max_length - lengths[rows]
        indices = np.maximum(ends[rows] + np.arange(-max_length, 0)[:, None], 0)
        with np.errstate(all="ignore"):
            is_boundary = _compute_boundary_mask(
                sums[indices],
                square_sums[indices],
                first_idx,
                noise_var[rows],
                penalty[rows],
                min_days,
            )
        for row, mask, start in zip(rows, is_boundary.T, first_idx):
            boundaries[row] = np.flatnonzero(mask[start:]).tolist()
    return pa.array(boundaries, pa.list_(pa.int32()))


def find_optimal_changepoints(
    sums: str, square_sums: str, noise_var: str, penalty: str, min_days: int
) -> Column:
    """Return the minimum-cost segment boundaries, from 0 to the series length. Ties go to the earliest boundaries.

    ``sums`` and ``square_sums`` name the columns with prefix sums of the values and of their squares. Each segment has
    at least ``min_days`` values, and its cost is its sum of squared deviations divided by ``noise_var``, plus
    ``penalty``. Null sums produce no segments.
    """

    def search(*columns: pa.Array) -> pa.Array:
        return _compute_changepoints(*columns, min_days)

    return arrow_udf(search, "array<int>")(sums, square_sums, noise_var, penalty)
