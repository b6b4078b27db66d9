"""Vectorized word tokenization and shingling for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh64_intdigest

from liftlab.llm.kernels.arrays import (
    mixed,
    sizes_to_offsets,
    concat_ranges,
    find_true_runs,
    sliding_reduce,
)

SEED = 42

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\v\f\r".encode(),
    f"{string.ascii_lowercase}     ".encode(),
)
_CHUNK_BYTES = 8
_HASH_BATCH_SIZE = 1 << 16


class Words(NamedTuple):
    """Words of a batch of texts, split on ASCII whitespace.

    ``data`` holds the texts joined by spaces, with ASCII letters lowercased. Text ``n`` starts at byte ``origins[n]``
    and contains the words in the range ``offsets[n]:offsets[n + 1]``.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Words:
        """Normalize the texts and split them into words."""
        data = np.frombuffer(
            b" ".join([*texts, b" " * _CHUNK_BYTES]).translate(_NORMALIZATION_TABLE),
            np.uint8,
        )
        text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        starts, ends = find_true_runs(data != _SPACE)
        return cls(
            data, text_offsets[:-1], starts, ends, np.searchsorted(starts, text_offsets)
        )

    def hashes(self) -> np.ndarray:
        """Hash the full contents of each word, reading eight bytes at a time."""
        sizes = self.ends - self.starts
        chunk_counts = (sizes + _CHUNK_BYTES - 1) // _CHUNK_BYTES
        chunk_offsets = (
            concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * _CHUNK_BYTES
        )
        remaining_bytes = np.repeat(sizes, chunk_counts) - chunk_offsets
        chunks = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=1
        )
        excess_bits = (8 * np.maximum(_CHUNK_BYTES - remaining_bytes, 0)).view(
            np.uint64
        )
        word_chunks = (
            chunks[np.repeat(self.starts, chunk_counts) + chunk_offsets] << excess_bits
        )
        salts = remaining_bytes.view(np.uint64)
        return np.add.reduceat(
            mixed(mixed(mixed(word_chunks, salts), salts), salts),
            sizes_to_offsets(chunk_counts)[:-1],
        )


class Shingles(NamedTuple):
    """Shingles of a batch of texts, in order. Text ``n`` has the shingles in the range ``offsets[n]:offsets[n + 1]``.

    ``starts`` and ``ends`` give each shingle's byte range within its own text.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], size: int) -> Shingles:
        """Build all shingles of ``size`` consecutive words. Texts with fewer words produce none."""
        words = Words.of(texts)
        counts = np.maximum(np.diff(words.offsets) - size + 1, 0)
        first_words = concat_ranges(words.offsets[:-1], counts)
        text_starts = np.repeat(words.origins, counts)
        hashes = sliding_reduce(words.hashes(), size, mixed)[first_words]
        return cls(
            hashes,
            words.starts[first_words] - text_starts,
            words.ends[size - 1 :][first_words] - text_starts,
            sizes_to_offsets(counts),
        )


def hash_shingles(texts: Sequence[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of each shingle of ``size`` words joined by single spaces, and the shingle count per text.

    A text with fewer words produces one shingle of all its words. A text with no words produces none.
    """
    words = Words.of(texts)
    keep_mask = words.data != _SPACE
    keep_mask[words.ends] = True
    normalized = words.data[keep_mask].tobytes()
    word_offsets = sizes_to_offsets(words.ends - words.starts + 1)

    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    starts = word_offsets[first_words]
    ends = (
        word_offsets[
            first_words + np.repeat(np.minimum(word_counts, size), shingle_counts)
        ]
        - 1
    )
    digests = np.empty(len(first_words), np.uint64)
    for batch in (
        slice(offset, offset + _HASH_BATCH_SIZE)
        for offset in range(0, len(first_words), _HASH_BATCH_SIZE)
    ):
        digests[batch] = [
            xxh64_intdigest(normalized[start:end], SEED)
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
    return digests, shingle_counts
