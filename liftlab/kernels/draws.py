"""Random draws from a population that is cut into blocks, in two steps.

A *split* sees only the blocks' weights, and decides how many of each iteration's draws fall in which block. Each block
then makes its own share of the draws. Together that is an exact draw from the whole population.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

DRAW_ALLOCATION_SCHEMA = "block bigint, iteration bigint, draws bigint"
PARTIAL_MOMENTS_SCHEMA = (
    "iteration bigint, n bigint, total double, squares double, low double, high double"
)
RESAMPLED_TOTALS_SCHEMA = "iteration bigint, likes bigint, views bigint"

# Draws are made a few iterations at a time, so that their arrays stay in the processor's cache.
_DRAWS_PER_CHUNK = 50_000

Columns = tuple[np.ndarray, ...]
Kernel = Callable[..., Iterator[Columns]]


def _create_rng(seed: int) -> np.random.Generator:
    return np.random.default_rng(seed % 2**64)


def _iter_chunks(work: int, *columns: Sequence[int]) -> Iterator[Columns]:
    chunks = min(len(columns[0]), 1 + work // _DRAWS_PER_CHUNK)
    return zip(*(np.array_split(np.asarray(column), chunks) for column in columns))


def hypergeometric_split(
    members: pa.StructArray, iterations: list[int], size: int, seed: int
) -> Iterator[Columns]:
    """How a sample of distinct users falls into the blocks, which is multivariate hypergeometric.

    Counting distinct random places by block gives just that, at a cost that follows the sample and not the blocks.
    """
    blocks = members.field("block").to_numpy()
    ends = np.cumsum(members.field("weight").to_numpy())
    one_sample = partial(
        _create_rng(seed).choice, ends[-1], size, replace=False, shuffle=False
    )
    for (some,) in _iter_chunks(len(iterations) * size, iterations):
        hit = np.searchsorted(ends, np.stack([one_sample() for _ in some]), "right")
        cells, draws = np.unique(some[:, None] * len(blocks) + hit, return_counts=True)
        yield blocks[cells % len(blocks)], cells // len(blocks), draws


def multinomial_split(
    members: pa.StructArray, iterations: list[int], size: int, seed: int
) -> Iterator[Columns]:
    """How a sample that is drawn with replacement falls into the blocks."""
    blocks = members.field("block").to_numpy()
    weights = members.field("weight").to_numpy()
    random = _create_rng(seed)
    for (some,) in _iter_chunks(len(iterations) * len(blocks), iterations):
        draws = random.multinomial(size, weights / weights.sum(), len(some))
        rows, hit = draws.nonzero()
        yield blocks[hit], some[rows], draws[rows, hit]


def subsample_moments(
    members: pa.DoubleArray, iterations: list[int], draws: list[int], seed: int
) -> Iterator[Columns]:
    """For each iteration, the partial moments of so many distinct users of this block."""
    values = members.to_numpy()
    one_sample = partial(
        _create_rng(seed).choice, len(values), replace=False, shuffle=False
    )
    for some, n in _iter_chunks(sum(draws), iterations, draws):
        sample = values[np.concatenate([one_sample(size) for size in n.tolist()])]
        starts = np.cumsum(n) - n
        total = np.add.reduceat(sample, starts)
        squares = np.add.reduceat((sample - np.repeat(total / n, n)) ** 2, starts)
        yield some, n, total, squares, np.minimum.reduceat(
            sample, starts
        ), np.maximum.reduceat(sample, starts)


def resampled_totals(
    members: pa.StructArray, iterations: list[int], draws: list[int], seed: int
) -> Iterator[Columns]:
    """For each iteration, the likes and views of so many users of this block, drawn with replacement."""
    likes, views, users = (
        members.field(name).to_numpy() for name in ("likes", "views", "users")
    )
    random = _create_rng(seed)
    for some, n in _iter_chunks(len(iterations) * len(users), iterations, draws):
        drawn = random.multinomial(n, users / users.sum())
        yield some, drawn @ likes, drawn @ views


def draw(
    tasks: DataFrame, kernel: Kernel, returns: str, keep: Sequence[str]
) -> DataFrame:
    """Call ``kernel`` with the columns of each row that it names. Its rows carry the task's columns in ``keep``."""
    _, *parameters = inspect.signature(kernel).parameters
    schema = StructType(
        [*(tasks.schema[name] for name in keep), *StructType.fromDDL(returns)]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, arguments in enumerate(batch.select(parameters).to_pylist()):
                chunks = kernel(batch["members"][row].values, **arguments)
                results = [np.concatenate(column) for column in zip(*chunks)]
                kept = batch.select(keep).take(np.full(len(results[0]), row))
                yield pa.record_batch([*kept.columns, *results], names=schema.names)

    run.__name__ = kernel.__name__
    return tasks.select(*dict.fromkeys([*keep, "members", *parameters])).mapInArrow(
        run, schema
    )
