"""Shared helpers for Python tasks: size-bounded slicing of Arrow batches and per-worker model caching."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Model = TypeVar("Model")
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def slice_by_bytes(rows: Rows, texts: pa.Array, target_bytes: int) -> Iterator[Rows]:
    """Split ``rows`` into slices whose ``texts`` all start within a window of ``target_bytes``.

    This bounds memory use, since a slice exceeds the target by at most one text.
    """
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // target_bytes, prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(rows)]):
        yield rows.slice(start, end - start)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split each batch with :func:`slice_by_bytes`, based on the byte size of ``column``."""
    for batch in batches:
        yield from slice_by_bytes(batch, batch[column], target_bytes)
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` into slices of about ``target_rows`` rows, without splitting any group.

    Each slice is yielded with the zero-based group id of each of its rows.
    """

    def with_group_ids(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        return rows, rows[key].dictionary_encode().indices.to_numpy()

    remainder = None
    for batch in batches:
        rows, group_ids = with_group_ids(
            batch if remainder is None else pa.concat_batches([remainder, batch])
        )
        slice_start = 0
        for group_start in (np.flatnonzero(np.diff(group_ids)) + 1).tolist():
            if group_start - slice_start >= target_rows:
                yield rows.slice(slice_start, group_start - slice_start), group_ids[
                    slice_start:group_start
                ] - group_ids[slice_start]
                slice_start = group_start
        remainder = rows.slice(slice_start)
    if remainder:
        yield with_group_ids(remainder)


class WorkerModelCache(Generic[Model]):
    """Builds a model once per Python worker, from plain broadcast values of bounded size, and caches it across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Model], *values: object
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"values": values})

    def get(self) -> Model:
        """Return this worker's model, building it on first use."""
        cache = self._shared.value
        if "model" not in cache:
            cache["model"] = self._build(*cache["values"])
        return cache["model"]


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file, resolving a bare file name against ``TOKENIZER_DIR``."""
    if os.path.dirname(name):
        return name
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"give the path of {name}, or set TOKENIZER_DIR to its folder")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_ranks(name: str) -> dict[bytes, int]:
    """Load a ``.tiktoken`` vocabulary as a mapping from token bytes to token id."""
    with open(resolve_tokenizer_path(name), "rb") as file:
        return {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
