"""Integration tests for the corpus pipeline stages."""

import re

import pytest

import corpus_pipeline
from liftlab.llm.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus,
    make_text,
    collect_texts,
)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, make_text(20, "question"))], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, folder):
    clean_rows = [(n, make_text(600, n), "en", f"source {n % 3}") for n in range(40)]
    dirty_rows = [
        (100, f"{clean_rows[0][1]} more"),
        (101, f"{make_text(50, 'host')} {make_text(20, 'question')}", "en"),
    ]
    docs = make_corpus(spark, clean_rows + dirty_rows + EDGE_CASE_ROWS)
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = materialize(stage(spark, docs, folder))
        input_rows, output_rows = collect_texts(input_df, input_df), collect_texts(
            docs, input_df
        )
        assert not output_rows - input_rows
        dropped_ids[name] = sorted(
            (doc_id for doc_id, _ in (input_rows - output_rows).elements()), key=str
        )
    # The first row is uppercase text and an emoji, which never occur in the synthetic language. The rest have no letters.
    assert dropped_ids["language_id"] == [-(2**63), 1000, 1001, 1002, 1003, None]
    assert dropped_ids["simhash_near_dedup"] == [100, 1004]
    assert dropped_ids["benchmark_decontamination"] == [101]
    assert 0 < len(dropped_ids["source_mixing"]) < 40
    assert corpus_pipeline.write_tokens(spark, docs, folder).count() == docs.count()


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, folder):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    deduplicated, decontaminated, mixed = (
        collect_texts(stage(spark, docs, folder), docs)
        for _, stage in corpus_pipeline.STAGES[1:4]
    )
    assert set(to_multiset(EDGE_CASE_ROWS) - deduplicated) == {
        (1001, ""),
        (1002, " \t\r\n"),
        (None, None),
        (1004, make_text(90, "repeated")),
    }
    assert (
        decontaminated == to_multiset(EDGE_CASE_ROWS)
        and not mixed - decontaminated
        and mixed != decontaminated
    )
    report = corpus_pipeline.write_tokens(spark, docs, folder).collect()
    assert (
        len(report) == len(EDGE_CASE_ROWS)
        and sum(row.n_tokens == 1 for row in report) == 4
    )


def test_empty_input(spark, folder):
    make_corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
