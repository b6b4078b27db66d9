"""Test exact deduplication against a dict-based reference, and check the structure of its hash index."""

import hashlib
import re
from collections import defaultdict

import pytest
from liftlab.llm.exact_copies import (
    IndexConfig,
    build_index,
    find_exact_duplicates,
    lookup_duplicates,
    drop_exact_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    to_multiset,
    make_corpus,
    make_text,
    collect_texts,
)
from tests.support import (
    LARGE_SCALE_SETTINGS,
    plans_of_checkpoints_and_writes,
    settings,
)

# A third of these rows share one text, in two case variants, to create a hot key.
ROWS = [
    (n, make_text(3, n % 170) if n % 3 else "Hot Text" if n % 2 else "hot tEXT")
    for n in range(600)
] + EDGE_CASE_ROWS


def reference_duplicates(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    canonical_ids = {
        text: max(set(ids) - {None}, default=None) for text, ids in ids_by_text.items()
    }
    return [
        (
            doc_id,
            canonical_ids[text],
            len(ids),
            doc_id == canonical_ids[text],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def test_matches_reference_on_edge_cases_and_hot_keys(spark):
    assert to_multiset(find_exact_duplicates(make_corpus(spark, ROWS))) == to_multiset(
        reference_duplicates(ROWS)
    )


@pytest.mark.parametrize(
    "shape",
    [IndexConfig(3, 1, 8), IndexConfig(8, 10, 1000)],
    ids=["overflowing", "chained"],
)
def test_resolves_hash_collisions_by_comparing_bytes(spark, shape):
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert to_multiset(
            find_exact_duplicates(make_corpus(spark, ROWS), shape=shape)
        ) == to_multiset(reference_duplicates(ROWS))


def test_splits_only_overfull_buckets_and_spreads_hot_key_across_pages(spark, tmp_path):
    config = IndexConfig(bucket_keys=6, page_rows=20)
    entries = build_index(make_corpus(spark, ROWS), str(tmp_path), config).toPandas()
    directory = (
        spark.read.parquet(str(tmp_path / "directory"))
        .toPandas()
        .set_index("slot")
        .sort_index()
    )
    global_depth = directory.local_depth.max()
    assert (
        list(directory.index) == list(range(2**global_depth))
        and directory.local_depth.min() < global_depth
    )
    assert (
        directory.groupby("bucket").size()
        == 2 ** (global_depth - directory.groupby("bucket").local_depth.max())
    ).all()
    assert (
        directory.bucket[
            entries.key.to_numpy() >> (config.key_bits - global_depth)
        ].to_numpy()
        == entries.bucket
    ).all()
    assert entries.groupby("bucket").key.nunique().max() <= config.bucket_keys
    assert entries.groupby(["bucket", "page"]).size().max() < 2 * config.page_rows


def test_hot_key_overflow_pages_are_salted_across_tasks(spark, tmp_path):
    config = IndexConfig(page_rows=4)
    docs = make_corpus(spark, ROWS)
    with settings(
        spark, LARGE_SCALE_SETTINGS
    ), plans_of_checkpoints_and_writes() as plans:
        assert to_multiset(
            find_exact_duplicates(docs, str(tmp_path), config)
        ) == to_multiset(reference_duplicates(ROWS))
        matches_df = lookup_duplicates(
            make_corpus(spark, [(n, "HOT text") for n in range(50)]),
            docs,
            str(tmp_path),
            config,
        )
        assert to_multiset(matches_df) == to_multiset((n, 597) for n in range(50))
    assert re.search(r"hashpartitioning\(key#\w+, text#\w+, salt#", "".join(plans))


def test_looks_up_new_documents_in_persisted_index(spark, tmp_path):
    config = IndexConfig(key_bits=5, bucket_keys=4)
    indexed_docs = make_corpus(spark, ROWS)
    build_index(indexed_docs, str(tmp_path), config)
    new_docs = make_corpus(
        spark,
        [
            (1, "HOT TEXT"),
            (1, "HOT TEXT"),
            (2, "never seen"),
            (None, None),
            (3, make_text(3, 1)),
        ],
    )
    expected = [(1, 597), (1, 597), (2, None), (None, 1001), (3, 511)]
    assert to_multiset(
        lookup_duplicates(new_docs, indexed_docs, str(tmp_path), config)
    ) == to_multiset(expected)


def test_keeps_one_row_per_duplicate_group(spark):
    docs = make_corpus(
        spark,
        [
            (1, "A"),
            (2, "a"),
            (2, "a"),
            (None, "a"),
            (3, None),
            (0, ""),
            (None, "É"),
            (4, "é"),
        ],
    )
    assert collect_texts(drop_exact_duplicates(docs), docs) == to_multiset(
        [(2, "a"), (3, None), (None, "É"), (4, "é")]
    )


def test_empty_input(spark):
    assert find_exact_duplicates(make_corpus(spark, [])).isEmpty()
