"""Exact substring deduplication: use suffix arrays to remove long byte strings that occur more than once in a corpus.

A suffix array of the whole corpus would not fit in one task, so suffixes are partitioned by content. Every window of
the configured length has a *core*, a long substring determined by the window's own bytes. Adjacent windows with the
same core form a *piece*: the core plus its left and right context. Equal windows have equal cores, so:

* a piece with a unique core contains no duplicates, and its text is never shuffled;
* identical pieces, matched by digest and verified byte for byte, are deduplicated, and all their windows are repeats;
* the distinct pieces that share a core go into a suffix array, with the core encoded as a single symbol, where equal
  windows are adjacent.

A skewed core with too many distinct pieces, such as one at the edge of a boilerplate passage, is first split by
extending the core into its context. After two splits a core is a whole window, so no group remains oversized.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from liftlab.concurrency import run_concurrently
from liftlab.functions.expressions import exprs, aliased_columns, over_clause, struct
from liftlab.llm.collisions import find_duplicate_key_candidates
from liftlab.llm.documents import (
    DOC_KEY,
    select_keyed_docs,
    join_texts_salted,
    join_texts,
)
from liftlab.llm.kernels.anchors import segment_by_anchor
from liftlab.llm.kernels.arrays import sizes_to_offsets, concat_ranges, find_true_runs
from liftlab.llm.kernels.suffixes import find_repeated_starts
from liftlab.llm.short_repeats import sharing_a_passage
from liftlab.llm.spans import (
    SPANS_OR_EMPTY,
    merge_spans,
    outside_spans_expr,
    rewrite_documents,
)
from liftlab.llm.tasks import slice_text_batches, rebatch_by_group
from liftlab.llm.workspace import Materializer, materialize, workspace
from liftlab.operators.skew import salted_join, spread

_SLICE_BYTES = 1 << 21
_PIECES_PER_SLICE = 32
_LOCATION_COLUMNS = [*DOC_KEY, "start", "windows", "lead"]
# Location of a piece's first occurrence: its document, and its byte offset relative to the duplicate.
_ORIGINAL_EXPRS = {
    "first_doc": "first.doc",
    "first_variant": "first.variant",
    "shift": "first.start - start",
}


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Minimum length in bytes of a duplicate substring, and maximum number of pieces per core to sort together.

    ``group_pieces`` bounds task memory and never affects the result.
    """

    length: int = 400
    group_pieces: int = 64

    def __post_init__(self) -> None:
        if min(self.length, self.group_pieces) < 1:
            raise ValueError("length and group_pieces must be positive")

    @property
    def widths(self) -> tuple[int, int, int]:
        """Number of possible core offsets within a window after zero, one and two splits."""
        fanout = max(isqrt(self.length * 3 // 8), 1)
        return fanout * fanout, fanout, 1

    @property
    def core_bytes(self) -> int:
        """Length of a core in bytes before any split."""
        return self.length - self.widths[0] + 1


def _pieces(docs: DataFrame, method: SubstringDedupConfig) -> DataFrame:
    """Split the corpus into pieces, each with its location and digests of its ``core`` and full content (``shape``)."""

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            pieces = segment_by_anchor(
                batch["text"].to_pylist(), method.length, method.core_bytes
            )
            position_columns = [
                column.astype(np.int32)
                for column in (pieces.starts, pieces.windows, pieces.leads)
            ]
            key_columns = batch.select(DOC_KEY).take(pieces.owners).columns
            yield pa.record_batch(
                [
                    *key_columns,
                    *position_columns,
                    pieces.cores,
                    pa.array(pieces.shapes),
                ],
                [*_LOCATION_COLUMNS, "core", "shape"],
            )

    texts = (
        select_keyed_docs(docs)
        .select(*DOC_KEY, *aliased_columns(text="binary(text)"))
        .filter(f"length(text) >= {method.length}")
    )
    return texts.mapInArrow(
        segment_batches,
        "doc long, variant long, start int, windows int, lead int, core long, shape binary",
    )


def _deduplicate_pieces(
    pieces: DataFrame, shape: Sequence[str], store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the pieces with an exact duplicate, and the distinct pieces that share a core (counted in ``rivals``)."""
    content_key = ["core", *shape]
    distinct_pieces = store(
        pieces.groupBy(*content_key).agg(
            *aliased_columns(
                copies="count(*)", first=f"min({struct(*_LOCATION_COLUMNS)})"
            )
        )
    )
    shared_cores = store(
        distinct_pieces.groupBy("core")
        .agg(*aliased_columns(rivals="count(*)"))
        .filter("rivals > 1")
    )
    duplicates = salted_join(
        pieces, distinct_pieces.filter("copies > 1"), content_key, sizes="copies"
    )
    candidates = salted_join(distinct_pieces, shared_cores, ["core"], sizes="rivals")
    return store(
        duplicates.select(*_LOCATION_COLUMNS[:-1], *aliased_columns(**_ORIGINAL_EXPRS))
    ), store(candidates.select(*content_key, "first.*", "rivals"))


def _merge_adjacent_duplicates(duplicates: DataFrame) -> DataFrame:
    """Merge adjacent duplicates whose originals are also adjacent, reducing a copied document to a few rows."""
    window = over_clause([*DOC_KEY, *_ORIGINAL_EXPRS], "start")
    return (
        duplicates.withColumns(exprs(opens=f"start > lag(start + windows) {window}"))
        .withColumns(exprs(stretch=f"count_if(opens) {window}"))
        .groupBy(*DOC_KEY, *_ORIGINAL_EXPRS, "stretch")
        .agg(
            *aliased_columns(
                start="min(start)", windows="max(start + windows) - min(start)"
            )
        )
    )


def _verify_duplicates(
    duplicates: DataFrame, docs: DataFrame, method: SubstringDedupConfig
) -> None:
    """Compare every duplicate with its original byte for byte, so that a hash collision cannot cause a removal."""
    copies = duplicates.filter(
        "doc != first_doc OR variant != first_variant OR shift != 0"
    ).groupBy(*DOC_KEY)
    copy_bytes = f"substring(whole, one.start + 1, one.windows + {method.length - 1})"
    expected_struct = struct(
        doc="one.first_doc",
        variant="one.first_variant",
        start="one.start + one.shift",
        bytes=copy_bytes,
    )
    extract_expr = f"inline(transform(array(binary(text)), whole -> transform(copies, one -> {expected_struct}))[0])"
    with workspace(docs.sparkSession) as store:
        copies = store(
            copies.agg(
                *aliased_columns(
                    copies=f"collect_list({struct('start', 'windows', *_ORIGINAL_EXPRS)})"
                )
            )
        )
        comparisons = join_texts_salted(
            store(join_texts(copies, docs).selectExpr(extract_expr).distinct()), docs
        )
        if comparisons.filter(
            "substring(binary(text), start + 1, length(bytes)) != bytes"
        ).count():
            raise ArithmeticError(
                "two different pieces of text have the same 128-bit digest"
            )


def _with_context_bytes(
    pieces: DataFrame, docs: DataFrame, method: SubstringDedupConfig
) -> DataFrame:
    """Fetch each piece's ``left`` and ``right`` context, and set ``core`` to the SHA-256 of the core's bytes."""
    core_start = "piece.start + piece.lead + 1"
    core_end = f"{core_start} + {method.core_bytes}"
    piece_struct = struct(
        **{
            column: f"piece.{column}"
            for column in ("start", "windows", "lead", "rivals")
        },
        left="substring(whole, piece.start + 1, piece.lead)",
        core=f"unhex(sha2(substring(whole, {core_start}, {method.core_bytes}), 256))",
        right=f"substring(whole, {core_end}, piece.windows + {method.widths[0] - 2} - piece.lead)",
    )
    requests = pieces.groupBy(*DOC_KEY).agg(
        *aliased_columns(pieces="collect_list(struct(start, windows, lead, rivals))")
    )
    extract_expr = f"transform(array(binary(text)), whole -> transform(pieces, piece -> {piece_struct}))[0]"
    return join_texts(requests, docs).selectExpr(*DOC_KEY, f"inline({extract_expr})")


def _split_by_core_offset(pieces: DataFrame, width: int, next_width: int) -> DataFrame:
    """Split pieces by the core's offset in their windows, extending each part's core with bytes common to all its windows."""
    blocks_expr = f"explode(sequence((lead - windows + 1) DIV {next_width}, lead DIV {next_width}))"
    parts = (
        pieces.withColumns(exprs(block=blocks_expr))
        .withColumns(
            exprs(
                from_left=f"int(block * {next_width})",
                from_right=f"int({width} - (block + 1) * {next_width})",
            )
        )
        .withColumns(exprs(most=f"least(lead, from_left + {next_width - 1})"))
        .withColumns(exprs(least="greatest(lead - windows + 1, from_left)"))
    )
    core_extension = "substring(left, lead - from_left + 1, from_left), substring(right, 1, from_right)"
    part_struct = struct(
        start="start + lead - most",
        windows="most - least + 1",
        lead="most - from_left",
        left="substring(left, lead - most + 1, most - from_left)",
        core=f"unhex(sha2(concat(core, {core_extension}, binary(string(block))), 256))",
        right=f"substring(right, from_right + 1, {width - 1} - least - from_right)",
    )
    return parts.select(*DOC_KEY, *aliased_columns(part=part_struct)).select(
        *DOC_KEY, "part.*"
    )


def _find_repeated_windows(pieces: DataFrame, width: int) -> DataFrame:
    """Return the runs of windows that occur in at least two distinct pieces with the same core."""

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group_ids in rebatch_by_group(batches, "core", _PIECES_PER_SLICE):
            symbols = np.frombuffer(
                b"".join(batch["symbols"].to_pylist()), np.uint8
            ).astype(np.uint16)
            piece_offsets = sizes_to_offsets(
                pc.binary_length(batch["symbols"]).to_numpy()
            )[:-1]
            symbols[piece_offsets + batch["lead"].to_numpy()] = 256 + group_ids
            is_window_start = np.zeros(len(symbols), bool)
            is_window_start[
                concat_ranges(piece_offsets, batch["windows"].to_numpy())
            ] = True

            run_starts, run_ends = find_true_runs(
                find_repeated_starts(symbols, is_window_start, width)
            )
            piece_indices = np.searchsorted(piece_offsets, run_starts, "right") - 1
            starts = (
                batch["start"].to_numpy()[piece_indices]
                + run_starts
                - piece_offsets[piece_indices]
            )
            yield pa.record_batch(
                [
                    *batch.select(DOC_KEY).take(piece_indices).columns,
                    starts,
                    run_ends - run_starts,
                ],
                _LOCATION_COLUMNS[:-1],
            )

    texts = pieces.select(
        "core",
        *_LOCATION_COLUMNS,
        *aliased_columns(symbols="concat(left, X'00', right)"),
    )
    by_core = spread(texts, "core").sortWithinPartitions("core")
    return by_core.mapInArrow(
        search_batches, "doc long, variant long, start long, windows long"
    )


def find_repeated_spans(
    docs: DataFrame, method: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return the byte ``spans`` covered by duplicate substrings, for each ``DOC_KEY`` that has any."""
    with workspace(docs.sparkSession) as store:
        duplicates, candidates = _deduplicate_pieces(
            find_duplicate_key_candidates(_pieces(docs, method), "core", store),
            ["shape"],
            store,
        )
        duplicates = store(_merge_adjacent_duplicates(duplicates))
        _verify_duplicates(duplicates, docs, method)
        match_dfs, candidates = [duplicates], store(
            _with_context_bytes(candidates, docs, method)
        )
        for width, next_width in zip(method.widths, method.widths[1:]):
            match_dfs.append(
                _find_repeated_windows(
                    candidates.filter(f"rivals <= {method.group_pieces}"), width
                )
            )
            oversized = candidates.filter(f"rivals > {method.group_pieces}")
            if oversized.isEmpty():
                break
            duplicates, candidates = _deduplicate_pieces(
                _split_by_core_offset(oversized, width, next_width),
                ["left", "right"],
                store,
            )
            match_dfs.append(duplicates)
        windows = reduce(
            DataFrame.union, (df.select(_LOCATION_COLUMNS[:-1]) for df in match_dfs)
        )
        return materialize(
            merge_spans(
                windows.withColumns(exprs(end=f"start + windows + {method.length - 1}"))
            )
        )


def _compute_removals(docs: DataFrame, method: SubstringDedupConfig) -> DataFrame:
    docs_with_spans = (
        select_keyed_docs(docs)
        .join(find_repeated_spans(docs, method), DOC_KEY, "left")
        .withColumns(exprs(spans=SPANS_OR_EMPTY))
    )
    retained_bytes = f"binary(array_join({outside_spans_expr('binary(text)')}, ''))"
    return docs_with_spans.select(
        *DOC_KEY,
        "doc_id",
        *aliased_columns(n_bytes="bigint(octet_length(text))"),
        "spans",
        *aliased_columns(kept=retained_bytes),
    )


def find_repeats(
    docs: DataFrame, method: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed UTF-8 byte ``spans`` and the ``kept`` bytes for every input row.

    A byte is removed if it lies in a substring of ``method.length`` bytes that also occurs elsewhere, in the same text
    or another. All occurrences are removed, including the first. Substrings never cross documents. Null text is treated
    as empty, and texts shorter than that length are unchanged. Every row is a separate document, with or without an id,
    so duplicate rows count as copies. Other columns are ignored, and empty input returns no rows.
    """
    return _compute_removals(docs, method).drop(*DOC_KEY)


def audit_repeats(
    docs: DataFrame,
    method: SubstringDedupConfig = SubstringDedupConfig(),
    passage_words: int = 51,
) -> DataFrame:
    """Extend :func:`find_repeats` with ``shares_passage``: whether ``passage_words`` consecutive words occur in another document.

    This reveals quotations that are not removed because their words are short or differ in spacing or case. Null texts
    and texts with fewer words are never flagged. For this check, rows with the same id and text count as one document.
    """
    if passage_words < 1:
        raise ValueError("passage_words must be positive")
    jobs = partial(_compute_removals, docs, method), partial(
        sharing_a_passage, docs, passage_words
    )
    removals, overlapping_docs = run_concurrently(docs.sparkSession, *jobs)
    flagged = removals.join(
        overlapping_docs.withColumns(exprs(shares_passage="true")), DOC_KEY, "left"
    )
    return flagged.drop(*DOC_KEY).fillna({"shares_passage": False})


def remove_repeats(
    docs: DataFrame, method: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return every row of ``docs`` without the spans found by :func:`find_repeats` and any multi-byte characters they split."""
    valid_utf8_expr = (
        r"if(is_valid_utf8(piece), piece, btrim(make_valid_utf8(piece), '\uFFFD'))"
    )
    retained_segments = (
        f"transform({outside_spans_expr('binary(text)')}, piece -> {valid_utf8_expr})"
    )
    return rewrite_documents(
        docs, find_repeated_spans(docs, method), f"array_join({retained_segments}, '')"
    )
