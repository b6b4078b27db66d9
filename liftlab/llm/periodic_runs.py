"""Detect and collapse consecutively repeated word sequences, such as those left by broken scrapers and generators.

A *run* is a maximal sequence of words that repeats with some minimal period. Collapsing a run keeps only its first
period. Runs never cross documents, so no shuffle is needed: each task scans its texts one megabyte at a time, in
``O(n log n)`` time for ``n`` words regardless of the periods.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from liftlab.llm.documents import DOC_KEY, select_keyed_docs
from liftlab.llm.kernels.arrays import sizes_to_offsets, find_true_runs
from liftlab.llm.kernels.synchronising import MIN_REPEATS, find_periodic_runs
from liftlab.llm.spans import rewrite_documents
from liftlab.llm.tasks import slice_text_batches

_SLICE_BYTES = 1 << 20
_SCAN_SCHEMA = (
    "doc_id long, doc long, variant long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "spans array<struct<start: long, end: long>>, collapsed string"
)


@dataclass(frozen=True)
class PeriodicRunRule:
    """Minimum length of a run in words, and minimum number of repetitions of its period."""

    least_words: int = 24
    least_repeats: int = MIN_REPEATS

    def __post_init__(self) -> None:
        if self.least_repeats < MIN_REPEATS:
            raise ValueError(f"a run holds its period at least {MIN_REPEATS} times")


def _group_runs_by_text(
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray | None = None,
    **extra_fields: np.ndarray,
) -> pa.Array:
    """Group runs into one list per text, with text-relative positions. ``starts`` must be sorted batch-wide word indices."""
    base_offsets = offsets[np.searchsorted(offsets, starts, "right") - 1]
    fields = {
        "start": starts - base_offsets,
        **({} if ends is None else {"end": ends - base_offsets}),
        **extra_fields,
    }
    runs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), runs
    )


def _find_runs_in_texts(texts: pa.Array, rule: PeriodicRunRule) -> dict[str, pa.Array]:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word)
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    encoded_words = words.dictionary_encode()

    runs = find_periodic_runs(
        text_indices * len(encoded_words.dictionary) + encoded_words.indices.to_numpy(),
        offsets,
    )
    starts, ends, periods = runs.T
    starts, ends, periods = runs[
        ends - starts >= np.maximum(rule.least_words, rule.least_repeats * periods)
    ].T
    coverage_deltas = np.zeros(len(words) + 1, np.int32)
    np.add.at(coverage_deltas, starts + periods, 1)
    np.add.at(coverage_deltas, ends, -1)
    is_dropped = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
    retained_offsets = offsets - np.searchsorted(np.flatnonzero(is_dropped), offsets)
    retained_words = pa.ListArray.from_arrays(
        retained_offsets.astype(np.int32), words.filter(~is_dropped)
    )
    return {
        "n_words": pa.array(np.diff(offsets)),
        "runs": _group_runs_by_text(
            offsets, starts, length=ends - starts, period=periods
        ),
        "spans": _group_runs_by_text(offsets, *find_true_runs(is_dropped)),
        "collapsed": pc.binary_join(retained_words, " "),
    }


def _scan_docs(docs: DataFrame, rule: PeriodicRunRule) -> DataFrame:
    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            batch = batch.take(
                pc.array_sort_indices(pc.binary_length(batch["text"]), "descending")
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("doc_id", *DOC_KEY)},
                    **_find_runs_in_texts(batch["text"], rule),
                }
            )

    return select_keyed_docs(docs).mapInArrow(scan_batches, _SCAN_SCHEMA)


def find_runs(docs: DataFrame, rule: PeriodicRunRule = PeriodicRunRule()) -> DataFrame:
    """Return ``doc_id``, ``n_words``, all ``runs``, the dropped ``spans`` and the ``collapsed`` text for every input row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run has a ``start``, ``length`` and
    ``period``. Runs may overlap or nest, and are sorted by start, then period. A word is dropped if it falls after the
    first period of any run, and ``collapsed`` is the remaining words joined by spaces.

    Null, empty and blank texts have no words. There is no limit on text length or period length. Each row is processed
    independently, including duplicate rows and rows with a null id. Other columns are ignored, and empty input
    returns no rows.
    """
    return _scan_docs(docs, rule).drop(*DOC_KEY)


def remove_periodic_runs(
    docs: DataFrame, rule: PeriodicRunRule = PeriodicRunRule()
) -> DataFrame:
    """Return every row of ``docs`` without the words dropped by :func:`find_runs` and the whitespace preceding each."""
    slice_start = "coalesce(get(spans, at - 1).end, 0)"
    slice_end = "coalesce(get(spans, at).start, size(words))"
    retained_slices = f"transform(sequence(0, size(spans)), at -> slice(words, int({slice_start}) + 1, int({slice_end} - {slice_start})))"
    text_expr = rf"transform(array(regexp_extract_all(text, '\\s*+\\S*+', 0)), words -> array_join(flatten({retained_slices}), ''))[0]"
    return rewrite_documents(
        docs,
        _scan_docs(docs, rule)
        .filter("size(spans) > 0")
        .select(*DOC_KEY, "spans")
        .distinct(),
        text_expr,
    )
