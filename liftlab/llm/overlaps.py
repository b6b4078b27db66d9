"""Exact overlap filter that prunes the match candidates for a run of passages.

A run's candidates are the *holders* of its signature: the runs that share it. A signature from a frequent line has very
many holders, nearly all of them false positives. A similar passage can lack only a few of a passage's shingles, so it
must contain one of the rarest (prefix filtering). These are the run's *probes*, and holders with none of them are
skipped. In templated text no shingle is rare, so a holder must also have nearly all bits of the probe's *sketch*, which
is checked in the join. A repetitive run has few distinct shingles, so a holder may lack proportionally fewer. Runs
overlap heavily, so their text is stored, and its shingles counted, per *region* of overlapping runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from liftlab.functions.expressions import exprs, aliased_columns, struct
from liftlab.llm.collisions import build_hash_filter
from liftlab.llm.documents import DOC_KEY, join_texts
from liftlab.llm.holders import (
    RUN_LIST_SCHEMA,
    RUN_LIST_DTYPES,
    RunBuckets,
    count_signature_occurrences,
)
from liftlab.llm.kernels.arrays import sizes_to_offsets, concat_ranges
from liftlab.llm.kernels.compact_windows import min_shared_tokens
from liftlab.llm.kernels.packing import get_list_indices, pack, unpack
from liftlab.llm.kernels.probes import (
    SKETCH_WORDS,
    Tokens,
    choose_probes,
    build_sketches,
)
from liftlab.llm.kernels.runs import (
    COUNTED_RUN_DTYPE,
    PAIRED_RUN_DTYPE,
    starts_after_gap,
    is_cross_document,
    is_group_start,
    span_sort_key,
    cast_runs,
)
from liftlab.llm.kernels.shingles import Shingles
from liftlab.llm.spans import SPANS_OR_EMPTY
from liftlab.llm.tasks import slice_text_batches
from liftlab.llm.workspace import Materializer, workspace
from liftlab.operators.skew import salted_join, spread

RUN_KEY = [*DOC_KEY, "start", "end"]
REGION_KEY = [*DOC_KEY, "origin"]

_SLICE_BYTES = 1 << 20
_PROBE_KEY = ["signature", "token"]
_HOLDERS_PER_TILE = 64
# Record layouts of a region's packed ``runs`` and ``shared`` shingles columns.
_CONTESTED_RUN_DTYPE = np.dtype(
    [("start", "i4"), ("end", "i4"), ("signature", "i8"), ("unsettled", "?")],
    align=True,
)
_SHARED_TOKEN_DTYPE = np.dtype([("at", "i4"), ("others", "i8")])
_PROBE_SCHEMA = "doc long, variant long, origin int, start int, end int, signature long, token long, asked array<long>, spare long"
_MISSING_SKETCH_BITS = " + ".join(
    f"bit_count(asked[{word}] & ~sketch[{word}])" for word in range(SKETCH_WORDS)
)


def _sketches_to_list_array(sketches: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        SKETCH_WORDS * np.arange(len(sketches) + 1, dtype=np.int32), sketches.ravel()
    )


def _with_tokens(rows: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the ``text`` column with its shingles, as packed ``tokens`` and as a ``sketch``."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            tokens, _, _, offsets = Shingles.of(
                batch["text"].to_pylist(), shingle_words
            )
            packed_tokens = pack(tokens, offsets)
            sketches = build_sketches(
                tokens, np.repeat(np.arange(len(batch)), np.diff(offsets)), len(batch)
            )
            yield batch.drop_columns("text").append_column(
                "tokens", packed_tokens
            ).append_column("sketch", _sketches_to_list_array(sketches))

    new_fields = [
        StructField("tokens", BinaryType()),
        StructField("sketch", ArrayType(LongType())),
    ]
    return rows.mapInArrow(
        shingle_batches, StructType([*rows.drop("text").schema, *new_fields])
    )


def _flag_unresolved_runs(lot: pa.Table, removed: pa.Table) -> pa.Table:
    """Return each document's sorted ``runs`` with unchecked holders, and the signatures of the ``unsettled`` ones."""
    runs = unpack(lot["runs"], PAIRED_RUN_DTYPE)
    runs = runs.compress(runs["holders"] > 2)
    runs = runs.take(np.lexsort([span_sort_key(runs), runs["variant"], runs["doc"]]))
    is_doc_start = is_group_start(runs, *DOC_KEY)
    offsets = np.append(np.flatnonzero(is_doc_start), len(runs))
    doc_prefix = np.cumsum(is_doc_start) << 32
    doc_keys = {name: runs[name][is_doc_start] for name in DOC_KEY}

    # Number documents from 1, reserving 0 for the spans of documents that have no runs.
    index_by_key = {
        key: index
        for index, key in enumerate(
            zip(*(column.tolist() for column in doc_keys.values())), 1
        )
    }
    doc_indices = np.array(
        [
            index_by_key.get(key, 0)
            for key in zip(*(removed[name].to_pylist() for name in DOC_KEY))
        ],
        np.int64,
    )
    row_indices, start, end = _flatten_struct_lists(removed["spans"].combine_chunks())
    starts, ends = (
        np.sort((doc_indices[row_indices] << 32) + bound) for bound in (start, end)
    )
    is_uncovered = (
        np.append(0, ends)[np.searchsorted(starts, doc_prefix + runs["start"], "right")]
        < doc_prefix + runs["end"]
    )

    is_unresolved = is_uncovered & is_cross_document(runs)
    signatures = pa.ListArray.from_arrays(
        sizes_to_offsets(is_unresolved)[offsets].astype(np.int32),
        runs["signature"][is_unresolved],
    )
    packed_runs = pack(
        cast_runs(runs, _CONTESTED_RUN_DTYPE, unsettled=is_unresolved), offsets
    )
    return pa.table({**doc_keys, "runs": packed_runs, "unsettled": signatures})


def find_contested_regions(
    run_buckets: RunBuckets, spans: DataFrame, docs: DataFrame, store: Materializer
) -> DataFrame:
    """Return the regions of runs that ``spans`` leave ``unsettled``, and of the unchecked holders of their signatures.

    A region groups overlapping ``runs`` with the ``text`` they cover, which starts at byte offset ``origin``.
    """

    def merge_into_regions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES, "runs"):
            runs = unpack(batch["runs"], _CONTESTED_RUN_DTYPE)
            is_candidate = may_be_unresolved(runs["signature"])
            runs, row_indices = (
                runs.compress(is_candidate),
                get_list_indices(batch["runs"], _CONTESTED_RUN_DTYPE)[is_candidate],
            )
            first_idx = np.flatnonzero(starts_after_gap(runs, row_indices))
            ends, is_unresolved = (
                np.maximum.reduceat(runs[name], first_idx)
                for name in ("end", "unsettled")
            )
            region_columns = (
                runs["start"][first_idx],
                ends,
                pack(runs, np.append(first_idx, len(runs))),
                is_unresolved,
            )
            doc_keys = batch.select(DOC_KEY).take(row_indices[first_idx])
            yield pa.record_batch(
                [*doc_keys.columns, *region_columns],
                [*REGION_KEY, "end", "runs", "unsettled"],
            )

    schema = (
        "doc long, variant long, origin int, end int, runs binary, unsettled boolean"
    )
    region_text = aliased_columns(
        text="substring(binary(text), origin + 1, end - origin)"
    )
    with workspace(docs.sparkSession) as temp_store:
        flagged_runs = temp_store(
            run_buckets.beside(
                spans,
                _flag_unresolved_runs,
                "doc long, variant long, runs binary, unsettled array<long>",
            )
        )
        may_be_unresolved = build_hash_filter(
            flagged_runs.selectExpr("explode(unsettled) AS signature"), "signature"
        )
        regions = temp_store(
            flagged_runs.drop("unsettled").mapInArrow(merge_into_regions, schema)
        )
        return store(
            join_texts(regions, docs).select(
                *REGION_KEY, "runs", "unsettled", *region_text
            )
        )


def filter_candidate_regions(
    regions: DataFrame, shingle_words: int, min_shared: int, store: Materializer
) -> DataFrame:
    """Keep the regions with unresolved ``runs`` and at least ``min_shared`` repeated shingles, listed in ``shared``."""

    # Encode shingles as runs to reuse the counting logic: start is the region's origin, and end is the shingle's index.
    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            tokens, _, _, offsets = Shingles.of(
                batch["text"].to_pylist(), shingle_words
            )
            sizes = np.diff(offsets)
            positions = batch["origin"].to_numpy().repeat(sizes), concat_ranges(
                np.zeros_like(sizes), sizes
            ).astype(np.int32)
            packed_columns = (pack(column, offsets) for column in (*positions, tokens))
            yield pa.record_batch(
                [*batch.select(DOC_KEY).columns, *packed_columns, batch["unsettled"]],
                [*DOC_KEY, *RUN_LIST_DTYPES, "unsettled"],
            )

    def collect_shared_shingles(lot: pa.Table) -> pa.Table:
        repeated = unpack(lot["runs"], COUNTED_RUN_DTYPE)
        repeated = repeated.take(
            np.lexsort([repeated["start"], repeated["variant"], repeated["doc"]])
        )
        offsets = np.append(
            np.flatnonzero(is_group_start(repeated, *DOC_KEY, "start")), len(repeated)
        )
        shared = pack(
            cast_runs(
                repeated,
                _SHARED_TOKEN_DTYPE,
                at=repeated["end"],
                others=repeated["holders"] - 1,
            ),
            offsets,
        )
        region_keys = (repeated[name][offsets[:-1]] for name in (*DOC_KEY, "start"))
        return pa.table([*region_keys, shared], [*REGION_KEY, "shared"]).filter(
            np.diff(offsets) >= min_shared
        )

    with workspace(regions.sparkSession) as temp_store:
        shingles = temp_store(
            regions.drop("runs").mapInArrow(
                shingle_batches, f"{RUN_LIST_SCHEMA}, unsettled boolean"
            )
        )
        by_bucket = count_signature_occurrences(
            shingles.filter("unsettled"), shingles, temp_store
        ).lists.groupBy("lot")
        shared_shingles = by_bucket.applyInArrow(
            collect_shared_shingles, "doc long, variant long, origin int, shared binary"
        )
        return store(
            regions.filter("unsettled")
            .drop("unsettled")
            .join(shared_shingles.hint("merge"), REGION_KEY)
        )


def _flatten_struct_lists(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into each struct's parent row index, followed by one array per field."""
    row_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return row_indices, *(
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    )


def build_probes(
    candidate_regions: DataFrame,
    spans: DataFrame,
    shingle_words: int,
    width: int,
    similarity: float,
) -> DataFrame:
    """Return one probe per run and ``token``, with the required sketch in ``asked``.

    Any source that would extend the removed ``spans`` contains the token of at least one probe, and lacks at most
    ``spare`` bits of that probe's sketch.
    """
    match_params = width, min_shared_tokens(width, similarity), similarity

    def generate_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            tokens, starts, ends, offsets = Shingles.of(
                batch["text"].to_pylist(), shingle_words
            )
            # Put the row index in the upper 32 bits so that byte offsets are ordered across all rows.
            base_offsets = np.repeat(
                (np.arange(len(batch)) << 32) + batch["origin"].to_numpy(),
                np.diff(offsets),
            )
            starts = starts + base_offsets
            ends = ends + base_offsets
            other_counts = np.zeros(len(tokens), np.int64)
            shared = unpack(batch["shared"], _SHARED_TOKEN_DTYPE)
            other_counts[
                offsets[get_list_indices(batch["shared"], _SHARED_TOKEN_DTYPE)]
                + shared["at"]
            ] = shared["others"]
            row_indices, start, end = _flatten_struct_lists(batch["spans"])
            is_uncovered = (
                np.append(0, (row_indices << 32) + end)[
                    np.searchsorted((row_indices << 32) + start, starts, "right")
                ]
                < ends
            )
            runs = unpack(batch["runs"], _CONTESTED_RUN_DTYPE)
            row_indices = get_list_indices(batch["runs"], _CONTESTED_RUN_DTYPE)[
                runs["unsettled"]
            ]
            start, end, signature = (
                runs[name][runs["unsettled"]] for name in ("start", "end", "signature")
            )
            first_idx = np.searchsorted(starts, (row_indices << 32) + start)
            last_idx = np.searchsorted(ends, (row_indices << 32) + end)
            token_info = Tokens(tokens, base_offsets, other_counts, is_uncovered)
            for run_idx, probe_tokens, sketches, max_missing_bits in choose_probes(
                token_info, first_idx, last_idx - width + 1, *match_params
            ):
                probe_columns = (
                    start[run_idx],
                    end[run_idx],
                    signature[run_idx],
                    probe_tokens.view(np.int64),
                    _sketches_to_list_array(sketches),
                    max_missing_bits,
                )
                region_keys = batch.select(REGION_KEY).take(row_indices[run_idx])
                yield pa.record_batch(
                    [*region_keys.columns, *probe_columns],
                    [*REGION_KEY, "start", "end", *_PROBE_KEY, "asked", "spare"],
                )

    regions_with_spans = (
        spread(candidate_regions, *DOC_KEY)
        .join(spans, DOC_KEY, "left")
        .withColumns(exprs(spans=SPANS_OR_EMPTY))
    )
    return regions_with_spans.mapInArrow(generate_probes, _PROBE_SCHEMA)


def get_distinct_sources(
    regions: DataFrame, probes: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the ``tokens``, ``sketch`` and earliest ``source`` of each distinct run with a probed signature."""
    may_be_probed = build_hash_filter(probes, "signature")

    def extract_run_texts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES // 2, "runs"):
            batch = batch.sort_by([(name, "ascending") for name in REGION_KEY])
            runs, texts = (
                unpack(batch["runs"], _CONTESTED_RUN_DTYPE),
                batch["text"].to_pylist(),
            )
            # Reverse the order so that deduplication keeps the earliest of the batch's identical runs.
            probed_idx = np.flatnonzero(may_be_probed(runs["signature"]))[::-1]
            runs, row_indices = (
                runs.take(probed_idx),
                get_list_indices(batch["runs"], _CONTESTED_RUN_DTYPE)[probed_idx],
            )
            starts, ends = (
                (runs[name] - batch["origin"].to_numpy()[row_indices]).tolist()
                for name in ("start", "end")
            )
            run_texts = (
                texts[row][start:end]
                for row, start, end in zip(row_indices.tolist(), starts, ends)
            )
            distinct_runs = dict(
                zip(zip(runs["signature"].tolist(), run_texts), range(len(runs)))
            )
            distinct_idx = np.fromiter(distinct_runs.values(), np.int64)
            run_columns = (
                runs[name][distinct_idx] for name in ("start", "end", "signature")
            )
            distinct_texts = pa.array([text for _, text in distinct_runs], pa.binary())
            doc_keys = batch.select(DOC_KEY).take(row_indices[distinct_idx])
            yield pa.record_batch(
                [*doc_keys.columns, *run_columns, distinct_texts],
                [*RUN_KEY, "signature", "text"],
            )

    schema = "doc long, variant long, start int, end int, signature long, text binary"
    grouped_runs = regions.mapInArrow(extract_run_texts, schema).groupBy(
        "signature", "text"
    )
    return _with_tokens(
        grouped_runs.agg(*aliased_columns(source=f"min({struct(*RUN_KEY)})")),
        shingle_words,
    )


def _explode_probed_tokens(holders: DataFrame, probes: DataFrame) -> DataFrame:
    """Return one row per holder and distinct token probed for its signature, plus a few hash filter false positives."""
    may_be_probed = build_hash_filter(probes, "signature ^ token")
    passthrough_columns = ["signature", "source", "sketch"]

    def explode_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES // 4, "tokens"):
            tokens = unpack(batch["tokens"], np.int64)
            row_indices = get_list_indices(batch["tokens"], np.int64)
            probed_idx = np.flatnonzero(
                may_be_probed(batch["signature"].to_numpy()[row_indices] ^ tokens)
            )
            probed_idx = probed_idx[
                np.lexsort([tokens[probed_idx], row_indices[probed_idx]])
            ]
            probed_idx = probed_idx[
                (
                    np.diff(row_indices[probed_idx], prepend=-1)
                    | np.diff(tokens[probed_idx], prepend=0)
                )
                != 0
            ]
            yield batch.select(passthrough_columns).take(
                row_indices[probed_idx]
            ).append_column("token", pa.array(tokens[probed_idx]))

    return holders.mapInArrow(
        explode_tokens,
        StructType(
            [
                *holders.select(passthrough_columns).schema,
                StructField("token", LongType()),
            ]
        ),
    )


def partners(
    probes: DataFrame, holders: DataFrame, lots: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return pairs of a run and each ``source`` matching one of its probes, and the regions with candidates remaining.

    If a probe has more than ``lots`` holders, they are hashed into that many buckets and only the earliest in each is
    joined. A run that matches most of its holders is thus resolved without comparing it with all of them.
    """
    holder_tokens = store(_explode_probed_tokens(holders, probes))
    holder_counts = store(
        holder_tokens.groupBy(*_PROBE_KEY).agg(
            *aliased_columns(holders="count(*)", first_doc="min(source.doc)")
        )
    ).hint("merge")
    num_tiles_expr = f"int(ceil(least(holders, {lots}) / {_HOLDERS_PER_TILE}))"

    bucket_columns = aliased_columns(
        lot=f"pmod(xxhash64(source), {lots})",
        alone=f"if(holders <= {lots}, source, NULL)",
    )
    by_bucket = salted_join(
        holder_tokens, holder_counts, _PROBE_KEY, sizes="holders"
    ).groupBy(*_PROBE_KEY, "holders", *bucket_columns)
    earliest_holders = by_bucket.agg(
        *aliased_columns(earliest=f"min({struct('source', 'sketch')})")
    )
    earliest_holders = earliest_holders.select(
        *_PROBE_KEY,
        "earliest.*",
        *aliased_columns(tile=f"int(pmod(lot, {num_tiles_expr}))"),
    )
    probes = salted_join(probes, holder_counts, _PROBE_KEY).filter("first_doc <= doc")
    tiled_probes = probes.select(
        *RUN_KEY,
        *_PROBE_KEY,
        "asked",
        "spare",
        *aliased_columns(tile=f"explode(sequence(0, {num_tiles_expr} - 1))"),
    )
    pairs = salted_join(
        tiled_probes, earliest_holders.hint("merge"), [*_PROBE_KEY, "tile"]
    ).filter(f"{_MISSING_SKETCH_BITS} <= spare")
    is_earlier_source = (
        "source.doc < doc OR (source.doc = doc AND source.variant < variant)"
    )
    return pairs.filter(is_earlier_source).select(*RUN_KEY, "source"), probes.filter(
        f"holders > {lots}"
    ).select(*REGION_KEY)
