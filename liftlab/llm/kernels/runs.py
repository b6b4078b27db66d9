"""Passage runs as NumPy records, each spanning bytes ``start`` to ``end`` of the document keyed by ``doc`` and ``variant``."""

from __future__ import annotations

import numpy as np

_LOCATION_FIELDS = {"doc": "i8", "variant": "i8", "start": "i4", "end": "i4"}

SIGNATURE_RUN_DTYPE = np.dtype([*_LOCATION_FIELDS.items(), ("signature", "i8")])
COUNTED_RUN_DTYPE = np.dtype([*SIGNATURE_RUN_DTYPE.descr, ("holders", "i8")])
PAIRED_RUN_DTYPE = np.dtype(
    [
        *COUNTED_RUN_DTYPE.descr,
        *((f"source_{name}", dtype) for name, dtype in _LOCATION_FIELDS.items()),
    ]
)


def cast_runs(
    runs: np.ndarray | dict[str, np.ndarray],
    kind: np.dtype,
    **extra_fields: np.ndarray | int,
) -> np.ndarray:
    """Convert runs to records of dtype ``kind``, taking additional or overridden fields from ``extra_fields``."""
    records = np.empty(len(runs["start"]), kind)
    for name in kind.names:
        records[name] = extra_fields[name] if name in extra_fields else runs[name]
    return records


def is_group_start(runs: np.ndarray, *fields: str) -> np.ndarray:
    """Return a mask of the first run and each run that differs from its predecessor in any of ``fields``."""
    is_start = np.arange(len(runs)) == 0
    for name in fields:
        is_start[1:] |= runs[name][1:] != runs[name][:-1]
    return is_start


def span_sort_key(runs: np.ndarray, prefix: str = "") -> np.ndarray:
    """Pack each run's start and end into one integer that sorts by start, then end."""
    return runs[f"{prefix}start"].astype(np.int64) << 32 | runs[f"{prefix}end"]


def starts_after_gap(runs: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the runs that start after all earlier runs in their group end. Input must be sorted by group and start."""
    group_offsets = group_ids << 32
    is_start = np.ones(len(runs), bool)
    is_start[1:] = (group_offsets + runs["start"])[1:] > np.maximum.accumulate(
        group_offsets + runs["end"]
    )[:-1]
    return is_start


def get_earliest_runs(runs: np.ndarray) -> np.ndarray:
    """Return the earliest ``COUNTED_RUN_DTYPE`` record per signature, with ``holders`` summed over that signature."""
    runs = runs.take(np.argsort(runs["signature"]))
    group_starts = np.flatnonzero(is_group_start(runs, "signature"))
    earliest = runs.take(group_starts)
    group_sizes = np.diff(group_starts, append=len(runs))
    is_candidate = np.ones(len(runs), bool)
    for name, dtype in _LOCATION_FIELDS.items():
        values = np.where(is_candidate, runs[name], np.iinfo(dtype).max)
        earliest[name] = group_mins = np.minimum.reduceat(values, group_starts)
        is_candidate &= values == group_mins.repeat(group_sizes)
    earliest["holders"] = np.add.reduceat(runs["holders"], group_starts)
    return earliest


def is_cross_document(pairs: np.ndarray) -> np.ndarray:
    """Return a mask of the ``PAIRED_RUN_DTYPE`` records whose source is in a different document."""
    return (pairs["doc"] != pairs["source_doc"]) | (
        pairs["variant"] != pairs["source_variant"]
    )


def merge_overlapping_pairs(pairs: np.ndarray) -> np.ndarray:
    """Merge the ``PAIRED_RUN_DTYPE`` records that overlap in both documents."""
    document_fields = "source_variant", "source_doc", "variant", "doc"
    sort_keys = [
        span_sort_key(pairs, "source_"),
        span_sort_key(pairs),
        *(pairs[name] for name in document_fields),
    ]
    pairs = pairs.take(np.lexsort(sort_keys))
    is_start = starts_after_gap(
        pairs, np.cumsum(is_group_start(pairs, *document_fields))
    )
    source_starts = pairs["source_start"]
    source_ends = pairs["source_end"]
    is_start[1:] |= (source_starts[1:] > source_ends[:-1]) | (
        source_ends[1:] < source_starts[:-1]
    )
    group_starts = np.flatnonzero(is_start)
    merged = pairs.take(group_starts)
    for name, reducer in (
        ("end", np.maximum),
        ("source_start", np.minimum),
        ("source_end", np.maximum),
    ):
        merged[name] = reducer.reduceat(pairs[name], group_starts)
    return merged
