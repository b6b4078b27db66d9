"""Test shard interleaving against an in-memory global sort, and check the output files without Spark."""

import zlib
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from liftlab.functions.expressions import aliased_columns
from liftlab.llm.interleaving import InterleaveConfig, interleave_docs, write_shards
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, collect_texts
from tests.support import LARGE_SCALE_SETTINGS, plan_of, settings

SOURCES = {"web": 1500, "books": 410, "code": 77, None: 33, "rare": 3}


def make_mixed_corpus(spark):
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    return make_corpus(
        spark,
        [
            (doc_id, f"text {doc_id % 7}", "en", source)
            for doc_id, source in enumerate(sources)
        ],
    )


def reference_shard_positions(
    docs, config: InterleaveConfig
) -> dict[int, tuple[int, int]]:
    strata = defaultdict(list)
    for doc_id, stratum, sort_key in docs.select(
        "doc_id", *aliased_columns(**config.lottery)
    ).collect():
        strata[stratum].append((sort_key, doc_id))
    global_order = sorted(
        ((rank + (stratum % 2**64 >> 44) / 2**20) / len(members), stratum, doc_id)
        for stratum, members in strata.items()
        for rank, (_, doc_id) in enumerate(sorted(members))
    )
    shards = groupby(
        enumerate(global_order),
        lambda item: item[0] * config.shards // len(global_order),
    )
    return {
        row[2]: (shard, slot)
        for shard, rows in shards
        for slot, (_, row) in enumerate(rows)
    }


def assert_balanced_and_contiguous(rows, num_shards: int):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows) and all(
        slots == list(range(len(slots))) for slots in slots_by_shard
    )
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


@pytest.mark.parametrize(
    "limits",
    [{}, {**LARGE_SCALE_SETTINGS, "spark.sql.shuffle.partitions": "13"}],
    ids=["small", "huge"],
)
def test_positions_match_global_sort_regardless_of_spark_config(spark, limits):
    docs = make_mixed_corpus(spark)
    config = InterleaveConfig(shards=7)
    with settings(spark, limits):
        rows = interleave_docs(docs, config).collect()
    assert {
        row.doc_id: (row.shard, row.slot) for row in rows
    } == reference_shard_positions(docs, config)
    assert_balanced_and_contiguous(rows, 7)
    doc_counts = Counter((row.shard, row.source) for row in rows)
    assert all(
        abs(doc_counts[shard, source] - count / 7) < 3
        for shard in range(7)
        for source, count in SOURCES.items()
    )


def test_seed_changes_order_and_singleton_sources_spread_across_shards(spark):
    docs = make_corpus(
        spark,
        [(doc_id, "same text", "en", f"site {doc_id}") for doc_id in range(160)]
        + [(-1, "", "", "")],
    )
    docs = docs.union(
        make_mixed_corpus(spark).selectExpr(
            "doc_id + 1000 AS doc_id", "* EXCEPT (doc_id)"
        )
    )
    shards_a, shards_b = (
        dict(
            interleave_docs(docs, InterleaveConfig(seed=seed))[
                "doc_id", "shard"
            ].collect()
        )
        for seed in (1, 2)
    )
    assert (
        sum(shards_a[doc_id] == shards_b[doc_id] for doc_id in shards_a)
        < len(shards_a) / 10
    )
    assert max(Counter(shards_a[doc_id] for doc_id in range(160)).values()) < 25


def test_shuffles_texts_once_and_hot_source_does_not_skew_partitions(spark):
    docs = spark.range(8000).selectExpr(
        "id AS doc_id", "'copy' AS text", "if(id < 7000, -1, id % 9) AS source"
    )
    interleaved_df = interleave_docs(docs, InterleaveConfig(shards=2))
    assert (
        plan_of(interleaved_df).replace("BroadcastExchange", "").count("Exchange") == 1
    )
    partition_sizes = (
        interleaved_df.selectExpr("spark_partition_id() AS task", "slot")
        .groupBy("task")
        .agg({"slot": "count"})
        .collect()
    )
    assert len(partition_sizes) == 8 and all(
        990 <= num_rows <= 1010 for _, num_rows in partition_sizes
    )


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    docs = make_corpus(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "'mine' AS ticket", "'mine' AS rank"
    )
    shards_df = write_shards(
        docs.selectExpr("*", "'old' AS SHARD", "-1 AS slot"),
        str(tmp_path),
        InterleaveConfig(shards=3),
    )
    assert collect_texts(shards_df.drop("shard", "slot"), docs) == Counter(
        EDGE_CASE_ROWS
    )
    assert_balanced_and_contiguous(shards_df.collect(), 3)
    for shard_dir in tmp_path.glob("shards/shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
    with pytest.raises(FileExistsError):
        write_shards(docs, str(tmp_path))


def test_fewer_rows_than_shards_and_empty_input(spark):
    assert_balanced_and_contiguous(
        write_shards(make_corpus(spark, EDGE_CASE_ROWS[:5])).collect(), 16
    )
    assert write_shards(make_corpus(spark, [])).select("shard", "slot").collect() == []
