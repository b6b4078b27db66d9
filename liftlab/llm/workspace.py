"""Materialize intermediate results as Parquet tables in the shared scratch folder, so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from liftlab.scratch import get_scratch_folder
from liftlab.sources.files import Location, ManagedFolder

Materializer = Callable[[DataFrame], DataFrame]

_WRITE_CONF = {
    # Shuffle files are not needed once the table is written, but Spark would keep them until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python tasks process a few megabytes at a time, so larger batches would only waste off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_conf_lock = Lock()


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create a new folder in the shared scratch space."""
    return Location(spark, get_scratch_folder(spark)).new_child(prefix)


@contextmanager
def _override_write_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``_WRITE_CONF``.

    Each writer restores only the settings it changed, so concurrent writers leave the original configuration intact.
    """
    with _conf_lock:
        original_conf = {
            key: original
            for key, value in _WRITE_CONF.items()
            if (original := spark.conf.get(key)) != value
        }
        for key in original_conf:
            spark.conf.set(key, _WRITE_CONF[key])
    try:
        yield
    finally:
        with _conf_lock:
            for key, original in original_conf.items():
                spark.conf.set(key, original)


def written(
    rows: DataFrame, path: Location, folders_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet, partitioned by ``folders_by``, and read them back. ``path`` must not already exist."""
    with _override_write_conf(rows.sparkSession):
        rows.write.partitionBy(*folders_by).parquet(str(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` into a Parquet table that persists for the lifetime of the scratch folder."""
    return written(rows, create_scratch_folder(rows.sparkSession, "table") / "rows")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    folder = create_scratch_folder(spark, "work")
    try:
        yield lambda rows: written(rows, folder.new_child("table") / "rows")
    finally:
        folder.remove()
