"""Near-duplicate passage removal across documents, using compact windows.

Tokens are word shingles. For each MinHash function, a Cartesian tree groups all passages of a text into a few
compact windows. An interval join over the windows of several functions yields runs of passages that share a
*signature*, and runs with equal signatures are candidate pairs. Each run is first verified against the earliest run
with its signature, using the Jaccard similarity of their shingles, so a passage quoted by a third of the corpus costs
only one comparison per occurrence.

The earliest run may share the signature by chance. Passages that do not appear verbatim in their candidate source are
therefore paired with each other again, by a hash of all their words, and verified the same way. This guarantees that
exact duplicates are always found.
Any run that remains is compared with the other earlier runs with its signature, until it matches or none are left.
This guarantees that a near duplicate sharing a signature with its source is found, wherever that signature first occurs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from liftlab.functions.expressions import (
    exprs,
    literal,
    aliased_columns,
    explode_rows,
    over_clause,
    struct,
)
from liftlab.llm import overlaps
from liftlab.llm.collisions import build_hash_filter, find_duplicate_hashes
from liftlab.llm.documents import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    select_keyed_docs,
    join_texts_salted,
)
from liftlab.llm.holders import (
    RUN_LIST_SCHEMA,
    RUN_LIST_DTYPES,
    RunBuckets,
    pair_with_earliest,
)
from liftlab.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    mixed,
    concat_ranges,
    sliding_reduce,
)
from liftlab.llm.kernels.compact_windows import (
    min_shared_tokens,
    compute_run_signatures,
    find_similar_passages,
    window_sums,
)
from liftlab.llm.kernels.packing import get_list_indices, pack, unpack
from liftlab.llm.kernels.runs import (
    PAIRED_RUN_DTYPE,
    is_cross_document,
    merge_overlapping_pairs,
)
from liftlab.llm.kernels.shingles import Shingles
from liftlab.llm.spans import (
    PRECEDING_ROWS_FRAME,
    SPANS_OR_EMPTY,
    merge_spans,
    outside_spans_expr,
    rewrite_documents,
)
from liftlab.llm.tasks import slice_text_batches
from liftlab.llm.workspace import Materializer, materialize, workspace
from liftlab.operators.skew import prefilter_with_bloom, spread

_SLICE_BYTES = 1 << 20
_RUN_KEY = overlaps.RUN_KEY
_SOURCE_KEY = [f"source_{column}" for column in _RUN_KEY]
_PAIR_KEY = [*_RUN_KEY, *_SOURCE_KEY]
_SOURCE_FIELDS = {
    name: f"source.{column}" for name, column in zip(_SOURCE_KEY, _RUN_KEY)
}
_IS_UNCOVERED = (
    "exists(spans, span -> span.start <= start AND end <= span.end) IS NOT TRUE"
)
# Candidate sources checked per probe of an unmatched run. Grows by this factor on each pass until all are checked.
_NUM_BUCKETS = 32
_RETAINED_TEXT = f"array_join({outside_spans_expr('binary(text)')}, '')"


@dataclass(frozen=True)
class PassageDedupConfig:
    """Minimum passage length and shingle size, both in words, and the similarity threshold for a match.

    There are ``bands`` signatures of ``band_hashes`` MinHash values each. Two passages with similarity s share one with
    probability 1 - (1 - s ** band_hashes) ** bands: 95% for minimum-length passages at 0.8, and higher for longer or
    more similar ones.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 3
    band_hashes: int = 2

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.words - self.shingle_words,
            self.bands,
            self.band_hashes,
        )
        if min(sizes) < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "a passage must be longer than a shingle, the similarity at most 1, and all positive"
            )

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.words - self.shingle_words + 1


def _compute_signature_runs(docs: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return the byte range and signature of each run of passages, as packed lists per document and band."""

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            tokens, starts, ends, offsets = Shingles.of(
                batch["text"].to_pylist(), config.shingle_words
            )
            for hash_ids in (
                np.arange(config.bands * config.band_hashes)
                .reshape(config.bands, -1)
                .tolist()
            ):
                first_windows, last_windows, signatures = compute_run_signatures(
                    tokens, offsets, config.width, hash_ids
                )
                runs = (
                    starts[first_windows].astype(np.int32),
                    ends[last_windows + config.width - 1].astype(np.int32),
                    signatures,
                )
                packed_columns = (
                    pack(column, np.searchsorted(first_windows, offsets))
                    for column in runs
                )
                yield pa.record_batch(
                    [*batch.select(DOC_KEY).columns, *packed_columns],
                    [*DOC_KEY, *RUN_LIST_DTYPES],
                )

    texts = select_keyed_docs(docs).select(
        *DOC_KEY, *aliased_columns(text="binary(text)")
    )
    return texts.mapInArrow(compute_signatures, RUN_LIST_SCHEMA)


def _prefilter_shared_runs(
    run_lists: DataFrame, counted: str, store: Materializer
) -> DataFrame:
    """Keep the runs whose signature is duplicated in the ``counted`` column, plus a few false positives."""
    with workspace(run_lists.sparkSession) as temp_store:
        may_be_duplicate = build_hash_filter(
            temp_store(find_duplicate_hashes(run_lists, counted, "signature")),
            "signature",
        )

    def filter_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES // 4, "signatures"):
            runs = {
                name: unpack(batch[name], dtype)
                for name, dtype in RUN_LIST_DTYPES.items()
            }
            candidate_indices = np.flatnonzero(may_be_duplicate(runs["signatures"]))
            offsets = np.searchsorted(
                get_list_indices(batch["signatures"], np.int64)[candidate_indices],
                np.arange(len(batch) + 1),
            )
            packed_columns = (
                pack(column[candidate_indices], offsets) for column in runs.values()
            )
            yield pa.record_batch(
                [*batch.select(DOC_KEY).columns, *packed_columns],
                [*DOC_KEY, *RUN_LIST_DTYPES],
            ).filter(np.diff(offsets) > 0)

    return store(
        run_lists.select(*DOC_KEY, *RUN_LIST_DTYPES).mapInArrow(
            filter_runs, RUN_LIST_SCHEMA
        )
    )


def _find_repeated_runs(
    docs: DataFrame, config: PassageDedupConfig, store: Materializer
) -> RunBuckets:
    """Apply :func:`pair_with_earliest` to the signature runs of all documents."""
    with workspace(docs.sparkSession) as staging_store:
        with workspace(docs.sparkSession) as temp_store:
            runs = _prefilter_shared_runs(
                temp_store(_compute_signature_runs(docs, config)),
                "signatures",
                staging_store,
            )
        repeated_runs = pair_with_earliest(runs, staging_store)
        return repeated_runs._replace(lists=store(repeated_runs.lists))


def _build_candidate_pairs(
    repeated_runs: RunBuckets, within_documents: bool
) -> DataFrame:
    """Unpack each bucket of paired runs and merge the overlapping pairs, as in :func:`_merge_pairs`."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        pairs = unpack(bucket["runs"], PAIRED_RUN_DTYPE)
        pairs = merge_overlapping_pairs(
            pairs if within_documents else pairs.compress(is_cross_document(pairs))
        )
        return pa.table({name: pairs[name] for name in _PAIR_KEY})

    side_schemas = (
        f"{prefix}doc long, {prefix}variant long, {prefix}start int, {prefix}end int"
        for prefix in ("", "source_")
    )
    return repeated_runs.lists.groupBy("lot").applyInArrow(
        merge_bucket, ", ".join(side_schemas)
    )


def _merge_pairs(pairs: DataFrame) -> DataFrame:
    """Merge the pairs that overlap in both documents."""
    partition_keys = [*DOC_KEY, *_SOURCE_KEY[:2]]
    order_by = "start, end, source_start, source_end"
    window = over_clause(partition_keys, order_by)
    overlaps_previous = (
        f"start <= max(end) {over_clause(partition_keys, order_by, PRECEDING_ROWS_FRAME)}"
        f" AND source_start <= lag(source_end) {window} AND source_end >= lag(source_start) {window}"
    )
    islands = pairs.withColumns(exprs(opens=f"({overlaps_previous}) IS NOT TRUE"))
    islands = islands.withColumns(exprs(island=f"count_if(opens) {window}")).groupBy(
        *partition_keys, "island"
    )
    bounds = aliased_columns(
        start="min(start)",
        end="max(end)",
        source_start="min(source_start)",
        source_end="max(source_end)",
    )
    return islands.agg(*bounds).select(*_PAIR_KEY)


def _with_passages(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Fetch the bytes of both sides of each ``pair`` as ``text`` and ``source``. Same-document pairs get an empty source."""
    sides = [
        dict(
            zip(_RUN_KEY, side), pair=struct(*_PAIR_KEY), own=literal(side == _RUN_KEY)
        )
        for side in (_RUN_KEY, _SOURCE_KEY)
    ]
    requests = pairs.select(explode_rows(sides)).where(
        "own OR doc != pair.doc OR variant != pair.variant"
    )
    passage_columns = aliased_columns(
        cut="substring(binary(text), start + 1, end - start)"
    )
    passages = join_texts_salted(requests, docs).select("pair", "own", *passage_columns)
    pivot_columns = aliased_columns(
        text="max(cut) FILTER (WHERE own)",
        source="coalesce(max(cut) FILTER (WHERE NOT own), X'')",
    )
    return spread(passages, "pair").groupBy("pair").agg(*pivot_columns)


def _enumerate_windows(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and text index of every sliding window of ``width`` tokens."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def _salt_hashes_by_pair(hashes: np.ndarray, pairs: np.ndarray) -> pa.Array:
    """Salt hashes with their pair index so they only match within a pair, allowing all pairs to be searched at once."""
    return pa.array(hashes + pairs.view(np.uint64) * GOLDEN_RATIO_64)


def _find_unmatched_passages(
    own: Shingles, source: Shingles, base_offsets: np.ndarray, width: int
) -> list[pa.Array]:
    """Return, per pair, the minimum-length passages with no exact match in the source, and their distinct hashes.

    Byte offsets are relative to the document. ``base_offsets`` gives the position of each pair's text within it.
    """
    (window_starts, pair_ids), (source_starts, source_pair_ids) = _enumerate_windows(
        own.offsets, width
    ), _enumerate_windows(source.offsets, width)
    hashes = sliding_reduce(own.hashes, width, mixed)[window_starts]
    source_hashes = sliding_reduce(source.hashes, width, mixed)[source_starts]
    # Dictionary encoding assigns codes in order of first appearance, so the source hashes get the lowest codes.
    all_hashes = pa.concat_arrays(
        [
            _salt_hashes_by_pair(source_hashes, source_pair_ids),
            _salt_hashes_by_pair(hashes, pair_ids),
        ]
    )
    source_codes, own_codes = np.split(
        all_hashes.dictionary_encode().indices.to_numpy(), [len(source_hashes)]
    )
    max_source_code = source_codes.max(initial=-1)
    is_unmatched = own_codes > max_source_code
    is_new = np.diff(np.maximum.accumulate(np.append(max_source_code, own_codes))) > 0
    offsets, distinct_offsets = (
        pair_ids[mask].searchsorted(np.arange(len(base_offsets) + 1))
        for mask in (is_unmatched, is_new)
    )
    window_starts, shift = (
        window_starts[is_unmatched],
        base_offsets[pair_ids[is_unmatched]],
    )
    bounds = (
        (shift + bound).astype(np.int32)
        for bound in (own.starts[window_starts], own.ends[window_starts + width - 1])
    )
    return [
        *(pack(column, offsets) for column in (*bounds, hashes[is_unmatched])),
        pack(hashes[is_new], distinct_offsets),
    ]


def _match_similar_passages(
    own: Shingles, source: Shingles, config: PassageDedupConfig
) -> list[list[tuple]]:
    """Return, per pair, the byte ranges of each verified passage and its source, and their similarity."""
    own_hashes, source_hashes = (
        _salt_hashes_by_pair(side.hashes, _enumerate_windows(side.offsets, 1)[1])
        for side in (own, source)
    )
    shared_counts = window_sums(
        pc.is_in(own_hashes, source_hashes).to_numpy(zero_copy_only=False), config.width
    )
    (window_starts, pair_ids), passages = _enumerate_windows(
        own.offsets, config.width
    ), [[] for _ in own.offsets[1:]]

    def get_byte_range(side: Shingles, pair_id: int, passage: slice) -> tuple[int, int]:
        offset = side.offsets[pair_id]
        return side.starts.item(offset + passage.start), side.ends.item(
            offset + passage.stop - 1
        )

    for pair_id in np.unique(
        pair_ids[
            shared_counts[window_starts]
            >= min_shared_tokens(config.width, config.similarity)
        ]
    ).tolist():
        tokens = (
            side.hashes[side.offsets[pair_id] : side.offsets[pair_id + 1]]
            for side in (own, source)
        )
        for passage, source_passage, score in find_similar_passages(
            *tokens, config.width, config.similarity
        ):
            passages[pair_id].append(
                (
                    *get_byte_range(own, pair_id, passage),
                    *get_byte_range(source, pair_id, source_passage),
                    score,
                )
            )
    return passages


def _verify_pairs(pairs: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return each ``pair``'s verified ``passages``, the unmatched ones as packed runs, and their distinct hashes (``different``)."""
    bound_fields = [
        (name, pa.int64()) for name in ("start", "end", "source_start", "source_end")
    ]
    passage_type = pa.struct([*bound_fields, ("similarity", pa.float64())])
    empty_unmatched = dict.fromkeys([*RUN_LIST_DTYPES, "different"], b"")
    schema = pa.schema(
        [
            ("passages", pa.list_(passage_type)),
            *((name, pa.binary()) for name in empty_unmatched),
        ]
    )

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            # Each side consists of whole words and is at least one passage long, so equal sides are one match with similarity 1.
            is_exact = pc.equal(batch["text"], batch["source"])
            exact_pairs, inexact_pairs = batch.filter(is_exact), batch.filter(
                pc.invert(is_exact)
            )
            sizes = pc.binary_length(exact_pairs["text"]).to_pylist()
            exact_results = [
                {"passages": [(0, size, 0, size, 1.0)], **empty_unmatched}
                for size in sizes
            ]
            yield pa.RecordBatch.from_pylist(exact_results, schema).append_column(
                "pair", exact_pairs["pair"]
            )
            if len(inexact_pairs):
                sides = [
                    Shingles.of(inexact_pairs[name].to_pylist(), config.shingle_words)
                    for name in ("text", "source")
                ]
                unmatched_columns = _find_unmatched_passages(
                    *sides,
                    inexact_pairs["pair"].field("start").to_numpy(),
                    config.width,
                )
                passages = pa.array(
                    _match_similar_passages(*sides, config), pa.list_(passage_type)
                )
                yield pa.record_batch(
                    [passages, *unmatched_columns], schema
                ).append_column("pair", inexact_pairs["pair"])

    return pairs.mapInArrow(
        verify_batches, from_arrow_schema(schema).add(pairs.schema["pair"])
    )


def _explode_verified_passages(verdicts: DataFrame) -> DataFrame:
    """Return one row per verified passage, with the byte offsets of both sides relative to their documents."""
    absolute_bounds = {
        f"{prefix}{bound}": f"int(pair.{prefix}start + {prefix}{bound})"
        for prefix in ("", "source_")
        for bound in ("start", "end")
    }
    key_columns = [f"pair.{column}" for column in (*DOC_KEY, *_SOURCE_KEY[:2])]
    return verdicts.selectExpr("pair", "inline(passages)").select(
        *key_columns, *aliased_columns(**absolute_bounds), "similarity"
    )


def _match_earliest_sources(
    repeated_runs: RunBuckets,
    docs: DataFrame,
    config: PassageDedupConfig,
    store: Materializer,
) -> DataFrame:
    """Return the passages similar to the earliest run with their signature, plus all exact duplicates."""
    with workspace(docs.sparkSession) as temp_store:
        pairs = temp_store(_build_candidate_pairs(repeated_runs, within_documents=True))
        results = temp_store(_verify_pairs(_with_passages(pairs, docs), config))
        unmatched = results.select(
            *(f"pair.{column}" for column in DOC_KEY), *RUN_LIST_DTYPES, "different"
        )
        # Count distinct hashes per pair: a hash that repeats only within one pair cannot match another document.
        repeated_runs = pair_with_earliest(
            _prefilter_shared_runs(unmatched, "different", temp_store), temp_store
        )
        exact_pairs = temp_store(
            _build_candidate_pairs(repeated_runs, within_documents=False)
        )
        if not exact_pairs.isEmpty():
            results = results.unionByName(
                _verify_pairs(_with_passages(exact_pairs, docs), config)
            )
        return store(_explode_verified_passages(results))


def _match_remaining_sources(
    repeated_runs: RunBuckets,
    matches: DataFrame,
    docs: DataFrame,
    config: PassageDedupConfig,
    store: Materializer,
) -> Iterator[DataFrame]:
    """Yield matches between the runs not covered by ``matches`` and the other earlier runs with their signature."""
    shingle_size = config.shingle_words
    min_shared = min_shared_tokens(config.width, config.similarity)
    spans = store(merge_spans(matches))
    regions = overlaps.find_contested_regions(repeated_runs, spans, docs, store)
    pending = overlaps.filter_candidate_regions(
        regions, shingle_size, min_shared, store
    )
    sources = None
    num_buckets = _NUM_BUCKETS
    while not pending.isEmpty():
        with workspace(docs.sparkSession) as temp_store:
            probes = temp_store(
                overlaps.build_probes(
                    pending, spans, shingle_size, config.width, config.similarity
                )
            )
            if probes.isEmpty():
                return
            # Spans only grow, so later passes probe a subset of the first pass's signatures.
            if sources is None:
                sources = store(
                    overlaps.get_distinct_sources(regions, probes, shingle_size)
                )
            pairs, unfinished = overlaps.partners(
                probes, sources, num_buckets, temp_store
            )
            pairs = temp_store(
                _merge_pairs(
                    pairs.select(*_RUN_KEY, *aliased_columns(**_SOURCE_FIELDS))
                )
            )
            new_matches = (
                _explode_verified_passages(
                    _verify_pairs(_with_passages(pairs, docs), config)
                )
                .join(spans, DOC_KEY, "left")
                .where(_IS_UNCOVERED)
            )
            earliest = new_matches.groupBy(*_RUN_KEY).agg(
                *aliased_columns(source=f"min({struct(*_SOURCE_KEY, 'similarity')})")
            )
            new_matches = store(earliest.select(*_RUN_KEY, "source.*"))
            pending, num_buckets = (
                store(pending.join(unfinished, overlaps.REGION_KEY, "semi")),
                num_buckets * _NUM_BUCKETS,
            )
        yield new_matches
        matches = matches.unionByName(new_matches)
        spans = merge_spans(prefilter_with_bloom(matches, pending, DOC_KEY))


def _find_all_matches(docs: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return every verified passage with its source and their ``similarity``."""
    with workspace(docs.sparkSession) as store:
        repeated_runs = _find_repeated_runs(docs, config, store)
        initial_matches = _match_earliest_sources(repeated_runs, docs, config, store)
        return materialize(
            reduce(
                DataFrame.unionByName,
                _match_remaining_sources(
                    repeated_runs, initial_matches, docs, config, store
                ),
                initial_matches,
            )
        )


def find_passage_matches(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return the matches used by :func:`find_repeated_passages`: bytes ``start`` to ``end`` of ``doc_id``, and their source."""
    id_columns = aliased_columns(
        doc_id=f"nullif(doc, {NULL_ID_SENTINEL}L)",
        source_id=f"nullif(source_doc, {NULL_ID_SENTINEL}L)",
    )
    return _find_all_matches(docs, config).select(
        id_columns[0],
        "start",
        "end",
        id_columns[1],
        "source_start",
        "source_end",
        "similarity",
    )


def find_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed byte ``spans`` and the ``kept`` text for every input row.

    ``source_ids`` lists the documents it duplicates, and ``repeated_by`` counts the documents that have it as a source.

    Words are split on whitespace and compared after ASCII lowercasing. A passage is kept in the document with the
    smallest id, and may repeat within it. Null text is treated as empty, and texts shorter than a passage are unchanged.
    Null ids sort last, and rows with the same id are ordered by a hash of their text. Rows with the same id and text
    count as one document, but each gets an output row. Other columns are ignored, and empty input returns no rows.
    """
    matches = _find_all_matches(docs, config)
    sources = matches.groupBy(*DOC_KEY).agg(
        *aliased_columns(
            source_ids=f"sort_array(collect_set(nullif(source_doc, {NULL_ID_SENTINEL}L)))"
        )
    )
    by_source = matches.groupBy(
        *aliased_columns(doc="source_doc", variant="source_variant")
    )
    repeat_counts = by_source.agg(
        *aliased_columns(repeated_by="count(DISTINCT doc, variant)")
    )
    joined = (
        select_keyed_docs(docs)
        .join(merge_spans(matches).join(sources, DOC_KEY), DOC_KEY, "left")
        .join(repeat_counts, DOC_KEY, "left")
    )
    provenance_columns = aliased_columns(
        source_ids="coalesce(source_ids, array())",
        repeated_by="coalesce(repeated_by, 0)",
    )
    text_columns = aliased_columns(
        n_bytes="bigint(octet_length(text))", spans="spans", kept=_RETAINED_TEXT
    )
    return joined.withColumns(exprs(spans=SPANS_OR_EMPTY)).select(
        "doc_id", *text_columns, *provenance_columns
    )


def remove_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return every row of ``docs`` with the spans found by :func:`find_repeated_passages` removed from its text."""
    return rewrite_documents(
        docs, merge_spans(_find_all_matches(docs, config)), _RETAINED_TEXT
    )
