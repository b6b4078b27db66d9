"""Subword segmentation lattices and the forward-backward algorithm over them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from liftlab.llm.kernels.arrays import sizes_to_offsets, concat_ranges

MIN_PROBABILITY = 1e-9


class Trie:
    """Prefix tree over the pieces of a byte-level vocabulary, with vectorized traversal. Node 0 is the root."""

    def __init__(self, pieces: Sequence[bytes]):
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(np.fromiter(transitions, np.int64))
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(pieces))

    def children(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding byte, or 0 if there is none."""
        return self._edges.get_indexer(nodes << 8 | symbols) + 1


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words of the texts, plus the dictionary index and text index of each occurrence."""
    words = pc.ascii_split_whitespace(texts)
    encoded = words.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(words).to_numpy(),
    )


def _compute_path_log_probs(
    sources: np.ndarray,
    targets: np.ndarray,
    log_probs: np.ndarray,
    levels: np.ndarray,
    num_nodes: int,
) -> np.ndarray:
    """Return the log of the total probability of all paths to each node, or 0 for nodes with no incoming edges.

    Edges must be contiguous by target and by level, in topological order: every source belongs to an earlier level.
    """
    path_log_probs = np.zeros((num_nodes, *log_probs.shape[1:]))
    target_starts = np.flatnonzero(np.diff(targets, prepend=-1))
    level_offsets = np.flatnonzero(
        np.diff(levels[target_starts], prepend=-1, append=-1)
    )
    unique_targets = targets[target_starts]
    edge_offsets = np.append(target_starts, len(targets))[level_offsets]
    for (level_start, start), (level_end, end) in pairwise(
        zip(level_offsets.tolist(), edge_offsets.tolist())
    ):
        terms = path_log_probs.take(sources[start:end], axis=0) + log_probs[start:end]
        path_log_probs[unique_targets[level_start:level_end]] = np.logaddexp.reduceat(
            terms, target_starts[level_start:level_end] - start
        )
    return path_log_probs


class Lattice:
    """Segmentation lattice for a batch of whole words, each prefixed with a space as the vocabulary expects.

    Nodes are word prefixes and edges are pieces. Nodes are numbered by prefix length and then by word, so all words
    advance one byte per step. Sums are computed in log space to avoid underflow on long words.
    """

    def __init__(self, words: pa.Array, trie: Trie):
        prefixed_words = [
            word and b" " + word for word in words.cast(pa.binary()).to_pylist()
        ]
        sizes = np.fromiter(map(len, prefixed_words), np.int64, len(prefixed_words))
        # Sort longest first, so that the words of at least a given length always come first.
        order = np.argsort(-sizes, kind="stable")
        level_sizes = np.bincount(sizes)[::-1].cumsum()[::-1]
        self._lengths = np.repeat(np.arange(len(level_sizes)), level_sizes)
        self._words = order[concat_ranges(np.zeros_like(level_sizes), level_sizes)]
        self._whole = sizes_to_offsets(level_sizes)[sizes] + np.argsort(order)
        has_next = self._lengths < sizes[self._words]
        next_bytes = np.frombuffer(b"".join(prefixed_words) + b" ", np.uint8)[
            sizes_to_offsets(sizes)[self._words] + self._lengths
        ]
        next_nodes = (np.arange(len(has_next)) + level_sizes[self._lengths]).astype(
            np.int32
        )

        sources = targets = np.flatnonzero(has_next).astype(np.int32)
        states = np.zeros(len(sources), np.int64)
        edges = [np.zeros((3, 0), np.int32)]
        while len(sources):
            states = trie.children(states, next_bytes[targets])
            targets = next_nodes[targets]
            matched = np.flatnonzero(trie.piece_at[states] >= 0)
            edges.append(
                np.stack(
                    [sources[matched], targets[matched], trie.piece_at[states[matched]]]
                )
            )
            active = np.flatnonzero((states > 0) & has_next[targets])
            sources = sources[active]
            targets = targets[active]
            states = states[active]
        edges = np.hstack(edges)
        self._sources, self._targets, self._pieces = edges.take(
            np.argsort(edges[1], kind="stable"), axis=1
        )

    def _prefixes(self, log_probs: np.ndarray) -> np.ndarray:
        return _compute_path_log_probs(
            self._sources,
            self._targets,
            log_probs,
            self._lengths[self._targets],
            len(self._words),
        )

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return log-likelihoods of shape (languages, words), given ``probabilities`` of shape (pieces, languages)."""
        return self._prefixes(np.log(probabilities.take(self._pieces, axis=0)))[
            self._whole
        ].T

    def expected_counts(
        self, probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece for one language, using ``weights`` as the word frequencies."""
        log_probs = np.log(probabilities[self._pieces])
        reverse_order = np.argsort(-self._sources, kind="stable")
        sources = self._sources
        targets = self._targets
        word_ids = self._words[self._sources]
        forward = self._prefixes(log_probs)
        backward = _compute_path_log_probs(
            targets[reverse_order],
            sources[reverse_order],
            log_probs[reverse_order],
            self._lengths[sources[reverse_order]],
            len(self._words),
        )
        posteriors = np.exp(
            forward[sources]
            + log_probs
            + backward[targets]
            - forward[self._whole][word_ids]
        )
        return np.bincount(
            self._pieces, posteriors * weights[word_ids], len(probabilities)
        )
