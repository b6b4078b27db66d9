"""Find documents that share a passage of a given word count, regardless of its length in bytes.

Repeat removal uses a byte threshold, so it can miss a long passage of short words. This module reports such documents
without removing anything.

Candidates are pruned as in repeat removal, but at the word level. A passage's minimizer (the ``core`` column) is the
smallest hash among its fixed-length n-grams, and consecutive passages with the same minimizer form a *segment*. Equal
passages have equal minimizers, so a segment with a unique minimizer can be discarded. Comparing the first passage of
each remaining segment catches nearly all copies and long quotations, so a full comparison is needed only for the
minimizers of documents that are still unmatched. The texts are scanned once and never shuffled: each segment carries
its passage hashes, which take eight bytes per word in the scratch folder.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from liftlab.functions.expressions import aliased_columns
from liftlab.llm.collisions import find_duplicate_key_candidates
from liftlab.llm.documents import DOC_KEY, select_keyed_docs
from liftlab.llm.kernels.arrays import (
    mixed,
    sizes_to_offsets,
    concat_ranges,
    sliding_reduce,
)
from liftlab.llm.kernels.shingles import Words
from liftlab.llm.tasks import slice_text_batches
from liftlab.llm.workspace import Materializer, materialize, workspace
from liftlab.operators.skew import prefilter_with_bloom, salted_join

_SLICE_BYTES = 1 << 18
_HASH_BYTES = 8
_CONTENT_KEY = ["core", "passage"]
_EXPLODE_HASH_OFFSETS = f"explode(sequence(1, length(passages), {_HASH_BYTES})) AS at"


def _hash_passages(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the minimizer and hash of every passage, and the offset of each text's first passage in those arrays."""
    words = Words.of(texts.to_pylist())
    ngram_size = (length + 1) // 2
    ngram_hashes = sliding_reduce(words.hashes(), ngram_size, mixed)
    window_size = length - ngram_size + 1
    passage_counts = np.maximum(np.diff(words.offsets) - length + 1, 0)
    starts = concat_ranges(words.offsets[:-1], passage_counts)
    minimizers, hashes = (
        sliding_reduce(ngram_hashes, window_size, combine)[starts].view(np.int64)
        for combine in (np.minimum, mixed)
    )
    return minimizers, hashes, sizes_to_offsets(passage_counts)


def _pieces(docs: DataFrame, length: int) -> DataFrame:
    """Return one row per segment, with its minimizer (``core``) and concatenated passage hashes (``passages``)."""

    def split_into_segments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            minimizers, hashes, offsets = _hash_passages(batch["text"], length)
            boundaries = np.union1d(np.flatnonzero(np.diff(minimizers)) + 1, offsets)
            key_columns = (
                batch.select(DOC_KEY)
                .take(np.searchsorted(offsets, boundaries[:-1], "right") - 1)
                .columns
            )
            buffers = [
                None,
                pa.py_buffer((_HASH_BYTES * boundaries).astype(np.int32)),
                pa.py_buffer(hashes),
            ]
            passages = pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
            yield pa.record_batch(
                [*key_columns, minimizers[boundaries[:-1]], passages],
                [*DOC_KEY, "core", "passages"],
            )

    texts = select_keyed_docs(docs).select(
        *DOC_KEY, *aliased_columns(text="binary(text)")
    )
    return texts.mapInArrow(
        split_into_segments, "doc long, variant long, core long, passages binary"
    )


def _find_docs_sharing_passages(
    segments: DataFrame, materializer: Materializer
) -> DataFrame:
    """Find documents that share the passage hash at byte position ``at`` with another. Scans ``segments`` twice."""
    passages = segments.select(
        *DOC_KEY,
        "core",
        *aliased_columns(passage=f"substring(passages, at, {_HASH_BYTES})"),
    )
    in_multiple_docs = " OR ".join(
        f"min({column}) < max({column})" for column in DOC_KEY
    )
    counts = passages.groupBy(*_CONTENT_KEY).agg(
        *aliased_columns(holders="count(*)", in_several=in_multiple_docs)
    )
    shared_passages = materializer(counts.filter("in_several").drop("in_several"))
    return salted_join(
        passages, shared_passages, _CONTENT_KEY, "semi", sizes="holders"
    ).select(*DOC_KEY)


def sharing_a_passage(docs: DataFrame, length: int) -> DataFrame:
    """Return the ``DOC_KEY`` of every document that shares ``length`` consecutive words with another document.

    Words are split on whitespace and ASCII-lowercased. Passages are compared by two 64-bit hashes.
    """
    with workspace(docs.sparkSession) as materializer:
        segments = find_duplicate_key_candidates(
            _pieces(docs, length), "core", materializer
        )
        matched_docs = materializer(
            _find_docs_sharing_passages(
                segments.selectExpr("*", "1 AS at"), materializer
            ).distinct()
        )
        unresolved_minimizers = materializer(
            segments.join(matched_docs, DOC_KEY, "anti").select("core")
        )
        # Identical segments belong to already matched documents or to a single document, so deduplicating them is safe.
        candidates = materializer(
            prefilter_with_bloom(
                segments, unresolved_minimizers, ["core"]
            ).dropDuplicates(["core", "passages"])
        )
        return materialize(
            matched_docs.union(
                _find_docs_sharing_passages(
                    candidates.selectExpr("*", _EXPLODE_HASH_OFFSETS), materializer
                )
            ).distinct()
        )
