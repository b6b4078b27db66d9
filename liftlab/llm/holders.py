"""Count the occurrences of each passage run's signature and find its earliest occurrence.

There is one run every few words, so a row per run would cost far more than the texts themselves. Runs instead arrive
as packed per-document lists (see ``RUN_LIST_DTYPES``) and stay packed while Spark groups and joins them by hash bucket
(the ``lot`` column). The number of buckets scales with the input size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from liftlab.functions.expressions import exprs, aliased_columns
from liftlab.llm.documents import DOC_KEY
from liftlab.llm.kernels.arrays import xxhash64
from liftlab.llm.kernels.packing import get_list_indices, pack, unpack
from liftlab.llm.kernels.runs import (
    COUNTED_RUN_DTYPE,
    PAIRED_RUN_DTYPE,
    SIGNATURE_RUN_DTYPE,
    get_earliest_runs,
    is_cross_document,
    span_sort_key,
    cast_runs,
)
from liftlab.llm.tasks import slice_text_batches
from liftlab.llm.workspace import Materializer
from liftlab.session import get_shuffle_partitions
from liftlab.settings import ROWS_PER_TASK

RUN_LIST_DTYPES = {"starts": np.int32, "ends": np.int32, "signatures": np.int64}
RUN_LIST_SCHEMA = (
    "doc long, variant long, starts binary, ends binary, signatures binary"
)

_BUCKET_SCHEMA = "lot long, runs binary"
_RUNS_PER_BUCKET = 1 << 17
_RUNS_PER_STORED_LIST = 1 << 10


class RunBuckets(NamedTuple):
    """Packed ``runs`` hashed into ``count`` buckets (``lot``). All runs of a document are in the same bucket."""

    lists: DataFrame
    count: int

    def beside(
        self,
        df: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each bucket's run lists with the rows of ``df`` whose ``DOC_KEY`` hashes to it, and apply ``kernel``."""
        df = df.withColumns(exprs(lot=f"pmod(xxhash64(doc ^ variant), {self.count})"))
        return (
            self.lists.groupBy("lot")
            .cogroup(df.groupBy("lot"))
            .applyInArrow(kernel, schema)
        )


def _unpack_signature_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in slice_text_batches(batches, 8 * _RUNS_PER_BUCKET, "signatures"):
        row_indices = get_list_indices(batch["signatures"], np.int64)
        key_arrays = (batch[name].to_numpy()[row_indices] for name in DOC_KEY)
        run_arrays = (
            unpack(batch[name], dtype) for name, dtype in RUN_LIST_DTYPES.items()
        )
        yield cast_runs(
            dict(zip(SIGNATURE_RUN_DTYPE.names, [*key_arrays, *run_arrays])),
            SIGNATURE_RUN_DTYPE,
        )


def _bucket_runs(
    runs: np.ndarray, hashes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    bucket_ids = hashes % num_buckets
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    bucket_starts = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1))
    return pa.record_batch(
        [
            bucket_ids[order[bucket_starts]],
            pack(runs.take(order), np.append(bucket_starts, len(runs))),
        ],
        ["lot", "runs"],
    )


def _find_shared_signatures(run_lists: DataFrame, num_buckets: int) -> DataFrame:
    """Return the earliest run of each repeated signature by bucket, with the bucket's total occurrences in ``holders``.

    Map-side aggregation emits each signature once per batch slice, so frequent signatures do not skew a bucket.
    """

    def pre_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _unpack_signature_runs(batches):
            earliest = get_earliest_runs(cast_runs(runs, COUNTED_RUN_DTYPE, holders=1))
            yield _bucket_runs(earliest, earliest["signature"], num_buckets)

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        earliest = get_earliest_runs(unpack(bucket["runs"], COUNTED_RUN_DTYPE))
        earliest = earliest.compress(earliest["holders"] > 1)
        runs = pack(
            earliest,
            np.append(
                np.arange(0, len(earliest), _RUNS_PER_STORED_LIST), len(earliest)
            ),
        )
        bucket_ids, occurrences = (
            np.full(len(runs), value)
            for value in (bucket["lot"][0].as_py(), earliest["holders"].sum())
        )
        return pa.table({"lot": bucket_ids, "runs": runs, "holders": occurrences})

    return (
        run_lists.mapInArrow(pre_aggregate, _BUCKET_SCHEMA)
        .groupBy("lot")
        .applyInArrow(aggregate_bucket, f"{_BUCKET_SCHEMA}, holders long")
    )


def _join_earliest_occurrence(
    run_lists: DataFrame,
    reference_lists: DataFrame,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    store: Materializer,
) -> RunBuckets:
    """Apply ``combine`` to each run whose signature repeats in ``reference_lists`` and its earliest occurrence there.

    Buckets skewed by a frequent signature are salted across several tasks.
    """
    spark = run_lists.sparkSession
    [(num_runs,)] = reference_lists.selectExpr(
        "coalesce(sum(length(signatures)), 0) DIV 8"
    ).collect()
    num_buckets = max(num_runs // _RUNS_PER_BUCKET + 1, get_shuffle_partitions(spark))

    def bucket_by_signature(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _bucket_runs(runs, runs["signature"], num_buckets)
            for runs in _unpack_signature_runs(batches)
        )

    def join_bucket(probe_side: pa.Table, build_side: pa.Table) -> pa.Table:
        runs = unpack(probe_side["runs"], SIGNATURE_RUN_DTYPE)
        earliest = unpack(build_side["runs"], COUNTED_RUN_DTYPE)
        match_indices = (
            pc.index_in(pa.array(runs["signature"]), pa.array(earliest["signature"]))
            .fill_null(-1)
            .to_numpy()
        )
        joined = combine(
            runs.compress(match_indices >= 0),
            earliest.take(match_indices[match_indices >= 0]),
        )
        return pa.table(
            _bucket_runs(
                joined,
                xxhash64(joined["doc"] ^ joined["variant"]).view(np.int64),
                num_buckets,
            )
        )

    shared = store(
        _find_shared_signatures(
            reference_lists.select(*DOC_KEY, *RUN_LIST_DTYPES), num_buckets
        )
    )
    shared = shared.withColumns(
        exprs(salts=f"ceil(holders / {ROWS_PER_TASK.of(spark)})")
    )
    skewed_buckets = broadcast(
        shared.filter("salts > 1").select("lot", "salts").distinct()
    )
    bucketed = (
        run_lists.select(*DOC_KEY, *RUN_LIST_DTYPES)
        .mapInArrow(bucket_by_signature, _BUCKET_SCHEMA)
        .join(skewed_buckets, "lot", "left")
    )
    salted = bucketed.select(
        "lot",
        "runs",
        *aliased_columns(salt="if(salts IS NULL, 0, pmod(xxhash64(runs), salts))"),
    )
    replicated = shared.select(
        "lot", "runs", *aliased_columns(salt="explode(sequence(0, salts - 1))")
    )
    cogrouped = salted.groupBy("lot", "salt").cogroup(replicated.groupBy("lot", "salt"))
    return RunBuckets(cogrouped.applyInArrow(join_bucket, _BUCKET_SCHEMA), num_buckets)


def pair_with_earliest(run_lists: DataFrame, store: Materializer) -> RunBuckets:
    """Pair every later occurrence of a signature with its earliest run, as ``PAIRED_RUN_DTYPE`` records."""

    def build_pairs(runs: np.ndarray, earliest: np.ndarray) -> np.ndarray:
        source_fields = {
            f"source_{name}": earliest[name] for name in (*DOC_KEY, "start", "end")
        }
        pairs = cast_runs(
            runs, PAIRED_RUN_DTYPE, holders=earliest["holders"], **source_fields
        )
        return pairs.compress(
            is_cross_document(pairs) | (span_sort_key(runs) != span_sort_key(earliest))
        )

    return _join_earliest_occurrence(run_lists, run_lists, build_pairs, store)


def count_signature_occurrences(
    run_lists: DataFrame, reference_lists: DataFrame, store: Materializer
) -> RunBuckets:
    """Return runs whose signature repeats in ``reference_lists``, with its count there, as ``COUNTED_RUN_DTYPE``."""
    return _join_earliest_occurrence(
        run_lists,
        reference_lists,
        lambda runs, earliest: cast_runs(
            runs, COUNTED_RUN_DTYPE, holders=earliest["holders"]
        ),
        store,
    )
