"""Near-duplicate detection with SimHash and pivot distance tables.

Fingerprints are deduplicated first, so any number of exact copies collapses to one row. The fingerprint bits are split
into blocks, and two close fingerprints must match on all but a few of them. Fingerprints that match on a given
combination of blocks form a bucket, and oversized buckets are split into tiles. Within a bucket, a task computes each
fingerprint's distance to the pivots, prunes pairs whose pivot distances differ too much, and computes the Hamming
distance of the remaining pairs. The search has no false negatives at any scale.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from liftlab.functions.expressions import exprs, literal, aliased_columns
from liftlab.llm.components import connected_components
from liftlab.llm.documents import select_keyed_docs, deduplicate_mostly_retained
from liftlab.llm.kernels.pivots import (
    FINGERPRINT_BITS,
    choose_pivots,
    compute_simhashes,
    find_spanning_edges,
)
from liftlab.llm.kernels.shingles import hash_shingles
from liftlab.llm.tasks import slice_text_batches, rebatch_by_group
from liftlab.llm.workspace import materialize
from liftlab.operators.skew import join_lookup, salted_join, spread

_SLICE_BYTES = 1 << 20
_FINGERPRINTS_PER_SLICE = 1 << 13
# Each extra matching block makes buckets more selective, but multiplies the number of buckets per fingerprint.
_MAX_MATCHING_BLOCKS = 4


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: the shingle size in words and the maximum Hamming distance between near-duplicates.

    ``pivots`` and ``bucket_rows`` (the size above which a bucket is tiled) affect only performance, not the result.
    """

    shingle_words: int = 4
    distance: int = 4
    pivots: int = 32
    bucket_rows: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.pivots, self.bucket_rows) < 1
            or not 0 <= self.distance <= FINGERPRINT_BITS // 4
        ):
            raise ValueError(
                f"the distance must be from 0 to {FINGERPRINT_BITS // 4}, and the other numbers positive"
            )


def fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``doc_id``, ``DOC_KEY`` and SimHash fingerprint (``print``, a signed integer)."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            fingerprints = compute_simhashes(
                *hash_shingles(batch["text"].to_pylist(), shingle_words)
            )
            yield batch.drop_columns("text").append_column(
                "print", pa.array(fingerprints.view(np.int64))
            )

    texts = select_keyed_docs(docs).withColumns(exprs(text="binary(text)"))
    return texts.mapInArrow(
        fingerprint_batches, "doc_id long, doc long, variant long, print long"
    )


def build_bucket_masks(num_fingerprints: int, config: SimHashConfig) -> list[int]:
    """Build bit masks such that any two close fingerprints match under at least one.

    The masks are sized to keep buckets small for ``num_fingerprints`` random fingerprints.
    """
    for matching_blocks in range(1, _MAX_MATCHING_BLOCKS + 1):
        num_blocks = config.distance + matching_blocks
        if (
            num_fingerprints / 2 ** (FINGERPRINT_BITS * matching_blocks / num_blocks)
            <= config.bucket_rows / 4
        ):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(block_masks, matching_blocks)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _assign_search_groups(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return one row per fingerprint and search ``group``: a bucket, or a pair of tiles in an oversized bucket."""
    with_masks = fingerprints.withColumns(
        exprs(
            mask=f"explode({literal(build_bucket_masks(fingerprints.count(), config))})"
        )
    )
    bucketed = with_masks.select(
        "print", *aliased_columns(bucket="xxhash64(mask, print & mask)")
    )
    oversized_buckets = (
        bucketed.groupBy("bucket")
        .agg(*aliased_columns(tiles=f"ceil(count(*) / {config.bucket_rows})"))
        .filter("tiles > 1")
    )
    return (
        join_lookup(bucketed, oversized_buckets, ["bucket"], "left")
        .withColumns(exprs(tile="pmod(xxhash64(print), tiles)"))
        .withColumns(
            exprs(other="explode_outer(array_remove(sequence(0, tiles - 1), tile))")
        )
        .select(
            "print",
            *aliased_columns(
                group="xxhash64(bucket, least(tile, other), greatest(tile, other))"
            ),
        )
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (``a``, ``b``) over distinct ``print`` values, with the same connectivity as all close pairs."""
    pivots = choose_pivots(config.pivots)
    max_distance = config.distance

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group_ids in rebatch_by_group(
            batches, "group", _FINGERPRINTS_PER_SLICE
        ):
            a, b = find_spanning_edges(
                batch["print"].to_numpy().view(np.uint64),
                group_ids,
                pivots,
                max_distance,
            )
            yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    search_groups = spread(
        _assign_search_groups(fingerprints, config), "group"
    ).sortWithinPartitions("group")
    return search_groups.mapInArrow(find_edges, "a long, b long")


def _cluster_fingerprints(
    fingerprinted_docs: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Return each distinct ``print`` with its ``first`` document and the ``root`` of its connected component."""
    fingerprints = materialize(
        fingerprinted_docs.groupBy("print").agg(
            *aliased_columns(first="min(struct(doc, variant, doc_id))")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, config)
    ).withColumnRenamed("node", "print")
    return materialize(
        fingerprints.join(roots, "print", "left").withColumns(
            exprs(root="coalesce(root, print)")
        )
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint`` and ``component_id``, the smallest id in its component.

    Fingerprints cover the full text. A null, empty or blank text has fingerprint 0 and is matched like any other, and
    bits on which the shingles tie are set to 0. Rows with a null id are matched too; ``component_id`` is null only if
    every id in the component is null. Duplicate rows each appear in the output. Other columns are ignored, and empty
    input produces empty output.
    """
    fingerprinted_docs = materialize(fingerprint_documents(docs, config.shingle_words))
    clusters = _cluster_fingerprints(fingerprinted_docs, config)
    component_ids = clusters.groupBy("root").agg(
        *aliased_columns(component_id="min(first.doc_id)")
    )
    labels = salted_join(
        clusters.select("print", "root"), component_ids, ["root"]
    ).drop("root")
    return salted_join(fingerprinted_docs, labels, ["print"]).selectExpr(
        "doc_id", "print AS fingerprint", "component_id"
    )


def remove_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. Duplicate rows are kept only once."""
    fingerprinted_docs = materialize(fingerprint_documents(docs, config.shingle_words))
    representatives = (
        _cluster_fingerprints(fingerprinted_docs, config)
        .groupBy("root")
        .agg(*aliased_columns(first="min(first)"))
        .select("first.*")
    )
    return deduplicate_mostly_retained(docs, fingerprinted_docs, representatives)
