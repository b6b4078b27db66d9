"""Split texts into minimizer-anchored segments, so that identical windows always fall in segments with the same core."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from liftlab.llm.kernels.arrays import mixed, sizes_to_offsets, sliding_reduce

# Process windows in chunks that fit in the CPU cache, regardless of text length.
_CHUNK_SIZE = 1 << 15


class AnchoredSegments(NamedTuple):
    """Segments of consecutive windows that share a core (minimizer), stored as parallel arrays.

    Segment ``i`` has ``windows[i]`` windows and begins at byte ``starts[i]`` of text ``owners[i]``. Its core begins
    ``leads[i]`` bytes into the segment. ``cores`` and ``shapes`` are digests of the core and of the whole segment.
    """

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    leads: np.ndarray
    cores: np.ndarray
    shapes: list[bytes]


def _find_anchor_changes(
    data: np.ndarray, window_size: int, core_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of the windows where the core changes, and the start offsets of their cores."""
    window_starts, anchors, last_anchor = [], [], -1
    for chunk_start in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        hashes = sliding_reduce(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window_size - 1].astype(
                np.uint32
            )
            + 1,
            core_size,
            mixed,
        )
        sort_keys = hashes.astype(np.uint64) << 32 | np.arange(
            len(hashes), dtype=np.uint64
        )
        positions = sliding_reduce(
            sort_keys, window_size - core_size + 1, np.minimum
        ).astype(np.int32)
        changes = np.flatnonzero(
            np.diff(positions, prepend=np.int32(last_anchor - chunk_start))
        )
        window_starts.append(changes + chunk_start)
        anchors.append(positions[changes].astype(np.int64) + chunk_start)
        last_anchor = int(positions[-1]) + chunk_start
    return np.concatenate(window_starts), np.concatenate(anchors)


def segment_by_anchor(
    texts: Sequence[bytes], window_size: int, core_size: int
) -> AnchoredSegments:
    """Group consecutive windows of ``window_size`` bytes by core. Every text must be at least one window long.

    A window's core is its minimizer: the leftmost substring of ``core_size`` bytes with the smallest hash. It therefore
    depends only on the window's contents.
    """
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    changes, anchors = _find_anchor_changes(
        np.frombuffer(data, np.uint8), window_size, core_size
    )
    window_ends = offsets[1:] - window_size + 1
    boundaries = np.unique(np.concatenate([changes, offsets[:-1], window_ends]))
    text_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[text_ids]
    text_ids = text_ids[in_bounds]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]

    core_hashes = np.array(
        [
            xxh3_64_intdigest(data[anchor : anchor + core_size])
            for anchor in anchors.tolist()
        ],
        np.uint64,
    )
    segment_digests = [
        xxh3_128_digest(data[start:end])
        for start, end in zip(starts.tolist(), (ends + window_size - 1).tolist())
    ]
    return AnchoredSegments(
        text_ids,
        starts - offsets[text_ids],
        ends - starts,
        anchors - starts,
        core_hashes.view(np.int64),
        segment_digests,
    )
