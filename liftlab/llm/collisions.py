"""Find the small fraction of rows in a large table that share a hash with another row."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from liftlab.llm.kernels.arrays import xxhash64
from liftlab.llm.kernels.packing import pack, unpack
from liftlab.llm.tasks import slice_text_batches
from liftlab.llm.workspace import Materializer, workspace
from liftlab.operators.skew import build_bloom_filter, prefilter_with_bloom
from liftlab.session import get_shuffle_partitions

# Approximate number of bytes of hashes to sort at a time, both before and after the shuffle.
_SORT_BUFFER_BYTES = 4 << 20
_RANGES_PER_PARTITION = 4


def find_duplicate_key_candidates(
    df: DataFrame, key: str, materialize: Materializer
) -> DataFrame:
    """Return all rows with a duplicate ``key``, plus some false positives, stored with ``materialize``.

    ``df`` is computed once. Only the keys are shuffled, after map-side aggregation.
    """
    with workspace(df.sparkSession) as materialize_temp:
        df = materialize_temp(df)
        duplicate_keys_df = materialize_temp(
            df.groupBy(key).count().filter("count > 1").select(key)
        )
        return materialize(prefilter_with_bloom(df, duplicate_keys_df, [key]))


def find_duplicate_hashes(df: DataFrame, packed_col: str, output_col: str) -> DataFrame:
    """Return the 64-bit hashes that occur more than once across the lists in ``packed_col``, as ``output_col``.

    Hashes stay packed during the shuffle and are grouped into ranges, whose count grows with the table. Each input
    slice emits a hash at most twice, so a frequent hash cannot skew a range. ``df`` is read twice.
    """
    [(total_bytes,)] = df.selectExpr(
        f"coalesce(sum(length({packed_col})), 0)"
    ).collect()
    num_ranges = max(
        total_bytes // _SORT_BUFFER_BYTES,
        _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
    )

    def partition_by_range(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lower_bounds = np.arange(num_ranges, dtype=np.uint64) * (2**64 // num_ranges)
        for chunk in slice_text_batches(batches, _SORT_BUFFER_BYTES, packed_col):
            hashes = np.sort(unpack(chunk[packed_col], np.uint64))
            hashes = np.append(
                hashes[:2], hashes[2:].compress(hashes[2:] != hashes[:-2])
            )
            offsets = np.append(np.searchsorted(hashes, lower_bounds), len(hashes))
            range_batch = pa.record_batch(
                [np.arange(num_ranges), pack(hashes, offsets)], ["range", "hashes"]
            )
            yield range_batch.filter(np.diff(offsets) > 0)

    def find_duplicates_in_range(group: pa.Table) -> pa.Table:
        hashes = np.sort(unpack(group["hashes"], np.int64))
        is_duplicate = hashes[1:] == hashes[:-1]
        return pa.table(
            {
                output_col: hashes[1:].compress(
                    is_duplicate & np.diff(is_duplicate, prepend=False)
                )
            }
        )

    ranges_df = df.select(packed_col).mapInArrow(
        partition_by_range, "range long, hashes binary"
    )
    return ranges_df.groupBy("range").applyInArrow(
        find_duplicates_in_range, f"{output_col} long"
    )


def build_hash_filter(
    keys_df: DataFrame, key: str
) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter of ``key`` and return a function that tests 64-bit values against it inside a task.

    This is the equivalent of :func:`prefilter_with_bloom` for packed lists. False positives are possible.
    """
    bloom_df, num_pages, num_probes = build_bloom_filter(
        keys_df.selectExpr(f"xxhash64({key}) AS key_hash")
    )
    words = np.zeros((num_pages, 64), np.int64)
    for batch in bloom_df.toArrow().to_batches():
        words[batch["wanted_page"].to_numpy()] = (
            batch["wanted_bits"].flatten().to_numpy().reshape(-1, 64)
        )
    broadcast_words = keys_df.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    def might_contain(values: np.ndarray) -> np.ndarray:
        hashes = xxhash64(values)
        matches = np.ones(len(values), np.uint64)
        bits = broadcast_words.value.take(
            ((hashes >> 36) % num_pages << 6 | hashes >> 30 & 63).view(np.int64)
        )
        for probe in range(num_probes):
            matches &= bits >> (hashes >> 6 * probe & 63)
        return matches > 0

    return might_contain
