"""Exact deduplication with an extendible hash index on shared storage, using only Spark SQL.

A text's *key* is the leading bits of its SHA-256. The index consists of two tables:

* ``directory`` has one slot per key prefix at the global depth, pointing to the bucket that holds those keys.
  While a bucket has too many keys, the directory doubles and that bucket splits; the others gain a second slot.
* ``buckets`` has an entry for every row, organized in pages. Splitting cannot separate rows that share a key, so a hot
  key is spread across overflow pages.

The task processing a page chains its entries by key and then by text bytes, so hash collisions become separate links
in the same chain. A text is fetched only if another row has the same key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from liftlab.functions.expressions import (
    columns_without_inlining,
    exprs,
    aliased_columns,
    over_clause,
    struct,
)
from liftlab.llm.documents import (
    DOC_KEY,
    ascii_lower,
    select_keyed_docs,
    deduplicate_by_key,
    join_texts,
)
from liftlab.llm.workspace import (
    Materializer,
    create_scratch_folder,
    workspace,
    written,
)
from liftlab.operators.skew import salted_join
from liftlab.scratch import checkpoint
from liftlab.sources.files import Location

_HEX_DIGITS = 15
_PAGE_KEY = ["bucket", "page"]
_LINK_KEY = [*_PAGE_KEY, "link"]


@dataclass(frozen=True)
class IndexConfig:
    """The key width in bits, the maximum keys per bucket, and the target rows per page for a single key.

    These settings affect how work is partitioned, never the result.
    """

    key_bits: int = 60
    bucket_keys: int = 1024
    page_rows: int = 64

    def __post_init__(self) -> None:
        if (
            not 1 <= self.key_bits <= 4 * _HEX_DIGITS
            or min(self.bucket_keys, self.page_rows) < 1
        ):
            raise ValueError(
                f"key_bits must be from 1 to {4 * _HEX_DIGITS}, and the sizes positive"
            )

    def slot(self, depth: int) -> str:
        """Return SQL for the directory slot: the leading ``depth`` bits of ``key``."""
        return f"shiftright(key, {self.key_bits - depth})"


def _build_index_entries(docs: DataFrame, shape: IndexConfig) -> DataFrame:
    digests = select_keyed_docs(docs).select(
        "doc_id",
        *DOC_KEY,
        columns_without_inlining(text_sha256=f"sha2({ascii_lower('text')}, 256)"),
    )
    prefix = f"bigint(conv(left(text_sha256, {_HEX_DIGITS}), 16, 10))"
    return digests.withColumns(
        exprs(key=f"shiftright({prefix}, {4 * _HEX_DIGITS - shape.key_bits})")
    )


def _grow_directory(keys: DataFrame, shape: IndexConfig) -> tuple[DataFrame, int]:
    """Return the directory and its global depth, growing from the depth at which the average bucket is at capacity."""
    depth = max((keys.count() // shape.bucket_keys).bit_length() - 1, 0)
    directory = keys.sparkSession.range(1 << depth).select(
        *aliased_columns(slot="id", local_depth=str(depth))
    )
    while True:
        slot_counts = keys.groupBy(*aliased_columns(slot=shape.slot(depth))).count()
        overfull_slots = checkpoint(slot_counts.filter(f"count > {shape.bucket_keys}"))
        if overfull_slots.isEmpty():
            first_key = f"shiftleft(shiftright(slot, {depth} - local_depth), {shape.key_bits} - local_depth)"
            return directory.withColumns(exprs(bucket=first_key)), depth
        split_cols = aliased_columns(
            slot="explode(array(2 * slot, 2 * slot + 1))",
            local_depth="local_depth + nvl2(count, 1, 0)",
        )
        directory = directory.join(overfull_slots, "slot", "left").select(*split_cols)
        depth += 1


def _assign_pages(
    entries: DataFrame,
    keys: DataFrame,
    directory: DataFrame,
    depth: int,
    shape: IndexConfig,
) -> DataFrame:
    """Assign each entry a ``bucket`` and ``page``. Page 0 is the primary page; the others are overflow pages."""
    key_buckets = (
        keys.withColumns(exprs(slot=shape.slot(depth)))
        .join(directory, "slot")
        .select("key", "holders", "bucket")
    )
    overflow_page = (
        f"1 + pmod(xxhash64(doc, variant), ceil(holders / {shape.page_rows}))"
    )
    page = f"if(holders > {shape.page_rows}, {overflow_page}, 0)"
    return salted_join(entries, key_buckets, ["key"]).withColumns(exprs(page=page))


def _resolve_duplicate_groups(
    entries: DataFrame, docs: DataFrame, store: Materializer
) -> DataFrame:
    """Group entries that share a key by their text bytes, and add each group's ``keep_id`` and ``group_size``."""
    texts = join_texts(entries, docs).withColumns(
        exprs(text=f"binary({ascii_lower('text')})")
    )
    links = texts.withColumns(
        exprs(link=f"dense_rank() {over_clause(_PAGE_KEY, 'key, text')}")
    )
    is_overflow_head = f"page > 0 AND row_number() {over_clause(_LINK_KEY, 'doc')} = 1"
    group_stats = {
        "keep_id": f"max(doc_id) {over_clause(_LINK_KEY)}",
        "group_size": f"sum(repeats) {over_clause(_LINK_KEY)}",
    }
    links = store(
        links.withColumns(
            exprs(**group_stats, text=f"if({is_overflow_head}, text, NULL)")
        )
    )

    # Merge groups across a key's overflow pages by comparing one representative text per link.
    representatives = links.filter("text IS NOT NULL")
    totals = representatives.groupBy("key", "text").agg(
        *aliased_columns(last_id="max(keep_id)", total="sum(group_size)")
    )
    cross_page_totals = salted_join(representatives, totals, ["key", "text"]).select(
        *_LINK_KEY, "last_id", "total"
    )
    joined = links.drop("text").join(cross_page_totals, _LINK_KEY, "left")
    merged_stats = exprs(
        keep_id="coalesce(last_id, keep_id)", group_size="coalesce(total, group_size)"
    )
    return joined.withColumns(merged_stats).drop("last_id", "total")


def build_index(
    docs: DataFrame, folder: str | None = None, shape: IndexConfig = IndexConfig()
) -> DataFrame:
    """Write ``directory`` and ``buckets`` under ``folder`` (a new scratch folder by default) and return ``buckets``.

    Rows with the same id and text share one entry, with their count in ``repeats``.
    """
    spark = docs.sparkSession
    index_dir = (
        Location(spark, folder)
        if folder
        else create_scratch_folder(spark, "copy-index")
    )
    with workspace(spark) as store:
        raw_entries = _build_index_entries(docs, shape)
        entries = store(
            raw_entries.groupBy(*raw_entries.columns).agg(
                *aliased_columns(repeats="count(*)")
            )
        )
        keys = store(entries.groupBy("key").agg(*aliased_columns(holders="count(*)")))
        directory, depth = _grow_directory(keys, shape)
        paged_entries = store(
            _assign_pages(
                entries, keys, written(directory, index_dir / "directory"), depth, shape
            )
        )

        singletons = paged_entries.filter("holders = 1").withColumns(
            exprs(link="0", keep_id="doc_id", group_size="repeats")
        )
        buckets = singletons.unionByName(
            _resolve_duplicate_groups(paged_entries.filter("holders > 1"), docs, store)
        ).drop("holders")
        return written(
            buckets.repartition(*_PAGE_KEY).sortWithinPartitions(
                *_PAGE_KEY, "key", "link"
            ),
            index_dir / "buckets",
        )


def find_exact_duplicates(
    docs: DataFrame, folder: str | None = None, shape: IndexConfig = IndexConfig()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts of any length are duplicates if they are identical after ASCII lowercasing; null is treated as empty. Each
    group keeps its largest id, so a null id is kept only if every id in the group is null. Every occurrence of a
    repeated row is counted and reported. Other columns are ignored, and empty input returns no rows.
    """
    rows = build_index(docs, folder, shape).withColumns(
        exprs(repeat="explode(array_repeat(true, int(repeats)))")
    )
    return rows.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, shape: IndexConfig = IndexConfig()
) -> DataFrame:
    """Keep one row of ``docs`` per group found by :func:`find_exact_duplicates`, preserving all columns."""
    retained_entries = build_index(docs, shape=shape).filter("doc_id <=> keep_id")
    return deduplicate_by_key(
        docs,
        retained_entries.groupBy("text_sha256", "doc").agg(
            *aliased_columns(variant="min(variant)")
        ),
    )


def lookup_duplicates(
    docs: DataFrame,
    indexed_docs: DataFrame,
    folder: str,
    shape: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``keep_id`` of its duplicate in ``indexed_docs``, or null if there is none.

    ``folder`` and ``shape`` must match those used to index ``indexed_docs``. Each key is routed through the directory
    to its bucket, and the new text is compared with one representative text per link in that key's chain.
    """
    directory, buckets = (
        docs.sparkSession.read.parquet(f"{folder}/{name}")
        for name in ("directory", "buckets")
    )
    [(depth,)] = directory.selectExpr("max(local_depth)").collect()
    entries = checkpoint(_build_index_entries(docs, shape))
    routed = salted_join(
        entries.withColumns(exprs(slot=shape.slot(depth))), directory, ["slot"]
    )
    chains = buckets.filter("doc_id = keep_id").select(
        "bucket", "key", "keep_id", *aliased_columns(link=struct(*DOC_KEY))
    )
    candidates = checkpoint(
        salted_join(routed, chains, ["bucket", "key"])
        .select(*DOC_KEY, "link", "keep_id")
        .distinct()
    )

    new_texts, indexed_texts = (
        join_texts(requests, source_docs).withColumns(
            exprs(text=f"binary({ascii_lower('text')})")
        )
        for requests, source_docs in (
            (candidates, docs),
            (candidates.select("link.*", "link").distinct(), indexed_docs),
        )
    )
    matches = (
        salted_join(checkpoint(new_texts), indexed_texts, ["link", "text"], "semi")
        .select(*DOC_KEY, "keep_id")
        .distinct()
    )
    return entries.join(matches, DOC_KEY, "left").select("doc_id", "keep_id")
