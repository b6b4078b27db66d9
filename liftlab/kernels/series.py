"""Columns of daily series, ``array<struct<day, value>>``, as flat NumPy arrays."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

# Series are worked on a few at a time, so that their grids stay in the processor's cache.
_DAYS_PER_BATCH = 4000
# A batch of results costs as much as a small fit, so they go back to Spark about so many numbers at a time.
_RESULTS_PER_BATCH = 8000


class Series(NamedTuple):
    """Many series laid end to end, each in order of its days."""

    day: np.ndarray
    value: np.ndarray
    length: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.ListArray) -> Series:
        """Days become numbers, and null values NaN."""
        day, value = column.flatten().flatten()[:2]
        days = day.cast(pa.int32()).to_numpy().astype(float)
        return cls(
            days,
            value.to_numpy(zero_copy_only=False),
            column.value_lengths().to_numpy(),
        )

    @property
    def first(self) -> np.ndarray:
        """Where each series starts."""
        return np.cumsum(self.length) - self.length

    @property
    def last(self) -> np.ndarray:
        """Where each series has its last day."""
        return np.cumsum(self.length) - 1

    @property
    def owner(self) -> np.ndarray:
        """For each day, the number of its series."""
        return np.repeat(np.arange(len(self.length)), self.length)

    def standardised(self) -> tuple[Series, np.ndarray, np.ndarray]:
        """The series in standard units, and their means and sample deviations."""
        mean = np.add.reduceat(self.value, self.first) / self.length
        centred = self.value - mean[self.owner]
        deviation = np.sqrt(np.add.reduceat(centred**2, self.first) / (self.length - 1))
        return self._replace(value=centred / deviation[self.owner]), mean, deviation

    def running_sums(self, terms: np.ndarray) -> np.ndarray:
        """For each day, the sum of whole-number ``terms`` from the start of its series."""
        sums = np.cumsum(terms)
        return sums - (sums - terms)[self.first][self.owner]

    def per_day(self, **fields: np.ndarray) -> pa.ListArray:
        """Figures for each day as one array of structs per series."""
        return pa.ListArray.from_arrays(
            np.append(0, self.last + 1).astype(np.int32), to_struct_array(**fields)
        )


def to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    """A struct column in which NaN is null."""
    return pa.StructArray.from_arrays(
        [pa.array(field, from_pandas=True) for field in fields.values()], list(fields)
    )


def make_series_udf(
    kernel: Callable[..., pa.Array], returns: str, **options: object
) -> Callable[..., Column]:
    """Make a kernel over :class:`Series` a Spark function. A row with a null or empty argument gives null."""

    def on_rows(columns: tuple[pa.Array, ...], rows: np.ndarray) -> pa.Array:
        # A series whose figures overflow turns into NaN, and so into nulls, without disturbing the others.
        with np.errstate(all="ignore"):
            return kernel(
                *(Series.from_arrow(column.take(rows)) for column in columns), **options
            )

    def run(*columns: pa.Array) -> pa.Array:
        lengths = np.array([column.value_lengths().fill_null(0) for column in columns])
        usable = lengths.all(axis=0)
        if not usable.any():
            return pa.nulls(len(usable))
        chunks = np.array_split(
            np.flatnonzero(usable),
            min(usable.sum(), 1 + lengths.sum() // _DAYS_PER_BATCH),
        )
        results = pa.concat_arrays([on_rows(columns, rows) for rows in chunks])
        return results.take(pa.array(np.cumsum(usable) - 1, mask=~usable))

    run.__name__ = kernel.__name__
    return arrow_udf(run, returns)


def apply_row_kernel(
    tasks: DataFrame, kernel: Callable[..., Iterator], returns: str, keep: Sequence[str]
) -> DataFrame:
    """Call ``kernel`` with the numbers and flat arrays of each row that it names. Its rows carry those in ``keep``."""
    parameters = list(inspect.signature(kernel).parameters)
    schema = StructType(
        [*(tasks.schema[name] for name in keep), *StructType.fromDDL(returns)]
    )

    def argument(value: pa.Scalar) -> object:
        return (
            value.values.to_numpy(zero_copy_only=False)
            if isinstance(value, pa.ListScalar)
            else value.as_py()
        )

    def column(values: np.ndarray) -> pa.Array:
        flat = pa.array(values.ravel(), from_pandas=True)
        ends = np.arange(len(values) + 1, dtype=np.int32)
        return (
            flat
            if values.ndim == 1
            else pa.ListArray.from_arrays(ends * values.shape[1], flat)
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A series whose figures overflow turns into NaN, and so into nulls, without disturbing the others.
        with np.errstate(all="ignore"):
            for batch, row in (
                (batch, row) for batch in batches for row in range(len(batch))
            ):
                for results in kernel(
                    *(argument(batch[name][row]) for name in parameters)
                ):
                    kept = batch.select(keep).take(np.full(len(results[0]), row))
                    yield pa.record_batch(
                        [*kept.columns, *map(column, results)], names=schema.names
                    )

    run.__name__ = kernel.__name__
    return tasks.select(*dict.fromkeys([*keep, *parameters])).mapInArrow(run, schema)


def _to_kernel_arguments(column: pa.Array) -> list:
    """A column's numbers, or its arrays as NumPy's."""
    if not isinstance(column, pa.ListArray):
        return column.to_pylist()
    values = column.values.to_numpy(zero_copy_only=False)
    return [values[first:end] for first, end in pairwise(column.offsets.to_pylist())]


def _as_column(parts: Sequence[np.ndarray]) -> pa.Array:
    """Vectors end to end as a column of numbers, or the rows of matrices as one of arrays. NaN is null."""
    flat = pa.array(np.concatenate(parts, axis=None), from_pandas=True)
    if parts[0].ndim == 1:
        return flat
    counts, widths = zip(*(part.shape for part in parts))
    return pa.ListArray.from_arrays(
        np.append(0, np.repeat(widths, counts).cumsum()).astype(np.int32), flat
    )


def _batch_results(
    results: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[tuple[np.ndarray, ...]]]:
    portion, size = [], 0
    for columns in results:
        portion.append(columns)
        size += sum(column.size for column in columns)
        if size >= _RESULTS_PER_BATCH:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def apply_batch_kernel(
    tasks: DataFrame,
    kernel: Callable[..., Iterator],
    arguments: Sequence[str],
    returns: str,
    keep: Sequence[str],
    **options: object,
) -> DataFrame:
    """:func:`row_by_row` for a kernel that takes lists of ``arguments``, and whose first column numbers their rows."""
    schema = StructType(
        [*(tasks.schema[name] for name in keep), *StructType.fromDDL(returns)]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(all="ignore"):
            for batch in batches:
                for portion in _batch_results(
                    kernel(
                        *(_to_kernel_arguments(batch[name]) for name in arguments),
                        **options,
                    )
                ):
                    rows, *columns = map(_as_column, zip(*portion))
                    yield pa.record_batch(
                        [*batch.select(keep).take(rows).columns, *columns],
                        names=schema.names,
                    )

    run.__name__ = kernel.__name__
    return tasks.select(*dict.fromkeys([*keep, *arguments])).mapInArrow(run, schema)
