"""Test operations on packed run lists against their row-wise equivalents. All runs and texts are synthetic."""

from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from liftlab.llm import passages, workspace
from liftlab.llm.collisions import build_hash_filter
from liftlab.llm.holders import (
    RUN_LIST_SCHEMA,
    pair_with_earliest,
    count_signature_occurrences,
)
from liftlab.llm.kernels.runs import (
    COUNTED_RUN_DTYPE,
    PAIRED_RUN_DTYPE,
    merge_overlapping_pairs,
)
from liftlab.operators.skew import prefilter_with_bloom
from tests.llm.support import make_corpus, make_text
from tests.llm.test_passages import compute_signatures
from tests.support import LARGE_SCALE_SETTINGS, settings


def collect_records(batches, dtype) -> list[tuple]:
    runs = [
        (row.lot, run)
        for row in batches.lists.collect()
        for run in np.frombuffer(row.runs, dtype).tolist()
    ]
    assert len({(batch_id, *run[:2]) for batch_id, run in runs}) == len(
        {run[:2] for _, run in runs}
    )
    return sorted(run for _, run in runs)


@pytest.mark.parametrize("chosen", [{}, LARGE_SCALE_SETTINGS])
def test_pairs_each_run_with_earliest_occurrence_of_its_signature(spark, chosen):
    rng = np.random.default_rng(0)
    rows = []
    runs_by_signature = defaultdict(list)
    for doc, variant in (
        (doc, variant)
        for doc in (-(2**63), *range(20), 2**63 - 1)
        for variant in (9, -4)
    ):
        starts = rng.permutation(30).astype(np.int32)
        signatures = np.where(rng.random(30) < 0.3, -7, rng.integers(-400, 400, 30))
        rows.append(
            (
                doc,
                variant,
                starts.tobytes(),
                (starts + 9).tobytes(),
                signatures.tobytes(),
            )
        )
        for start, signature in zip(starts.tolist(), signatures.tolist()):
            runs_by_signature[signature].append((doc, variant, start, start + 9))
    run_lists_df = spark.createDataFrame(
        [*rows, (50, 0, b"", b"", b"")], RUN_LIST_SCHEMA
    )
    with settings(spark, chosen), workspace.workspace(spark) as store:
        paired_runs = collect_records(
            pair_with_earliest(run_lists_df, store), PAIRED_RUN_DTYPE
        )
        counted_runs = collect_records(
            count_signature_occurrences(
                run_lists_df.filter("variant = 9"), run_lists_df, store
            ),
            COUNTED_RUN_DTYPE,
        )
    duplicate_runs = sorted(
        (*run, signature, len(runs), *min(runs))
        for signature, runs in runs_by_signature.items()
        for run in runs
        if len(runs) > 1
    )
    assert paired_runs == [run for run in duplicate_runs if run[:4] != run[6:]]
    assert counted_runs == [run[:6] for run in duplicate_runs if run[1] == 9]


def test_packed_pair_merge_matches_dataframe_merge(spark):
    rng = np.random.default_rng(1)
    pairs = np.zeros(2000, PAIRED_RUN_DTYPE)
    for prefix in ("", "source_"):
        pairs[f"{prefix}doc"], pairs[f"{prefix}variant"] = rng.integers(
            -1, 2, (2, len(pairs))
        )
        pairs[f"{prefix}start"] = rng.integers(40 if prefix else 200, size=len(pairs))
        pairs[f"{prefix}end"] = pairs[f"{prefix}start"] + rng.integers(
            1, 20, len(pairs)
        )
    pairs_df = spark.createDataFrame(
        pairs[passages._PAIR_KEY].tolist(), passages._PAIR_KEY
    )
    assert sorted(
        merge_overlapping_pairs(pairs)[passages._PAIR_KEY].tolist()
    ) == sorted(map(tuple, passages._merge_pairs(pairs_df).collect()))
    assert not len(merge_overlapping_pairs(pairs[:0]))


def test_packed_hash_filter_matches_dataframe_bloom_filter(spark):
    df = spark.range(-20_000, 20_000)
    keys_df = df.filter("id % 9 = 0")
    values = np.arange(-20_000, 20_000)
    candidates = values[build_hash_filter(keys_df, "id")(values)].tolist()
    assert candidates == sorted(
        row.id for row in prefilter_with_bloom(df, keys_df, ["id"]).collect()
    )
    assert (
        set(values[values % 9 == 0].tolist()) <= set(candidates)
        and len(candidates) < 5000
    )


def test_runs_sharing_a_signature_are_not_materialized_as_rows(spark):
    shared_passage = make_text(2000, "quoted")
    row_counts = []
    texts = [f"{make_text(20, seed)} {shared_passage}" for seed in range(30)]

    def write_and_count(df, path, write=workspace.written):
        written_df = write(df, path)
        row_counts.append(written_df.count())
        return written_df

    with patch.object(workspace, "written", write_and_count):
        matches = passages.find_passage_matches(
            make_corpus(spark, enumerate(texts))
        ).collect()
    assert {
        match.doc_id
        for match in matches
        if match.end - match.start >= len(shared_passage.encode())
    } == set(range(1, 30))
    # The largest intermediate table has one row per repeated signature, regardless of how many runs share it.
    signature_counts = Counter(
        signature for text in texts for signature in compute_signatures(text)
    )
    assert max(row_counts) == sum(count > 1 for count in signature_counts.values())
