"""Readers for the feed tables. A job's ``data`` argument, passed here as ``source``, may be any of:

* a directory containing each table as ``NAME.parquet``, either a single file or a directory of files;
* the name of the event log in the Spark catalog, such as ``feed.events``, with the other tables in the same database;
* the name of a catalog database containing every table under its default name;
* the JDBC URL of a remote database containing every table under its default name.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from liftlab.functions.expressions import quote_identifier
from liftlab.sources.catalog import CatalogTable
from liftlab.sources.event_log import event_log
from liftlab.sources.files import Location
from liftlab.sources.remote import JdbcTable
from liftlab.sources.schemas import TABLE_COLUMNS, to_ddl, validate_schema

EVENT_LOG_TABLE = "feed_actions"


def _is_jdbc_url(source: str) -> bool:
    return source.startswith("jdbc:")


def _is_folder(spark: SparkSession, source: str) -> bool:
    return not _is_jdbc_url(source) and (
        "/" in source or Location(spark, source).exists()
    )


def _resolve_catalog_table(
    spark: SparkSession, source: str, name: str
) -> CatalogTable | None:
    """Resolve a feed table in the catalog, or return ``None`` if ``source`` is a directory or a JDBC URL."""
    if _is_jdbc_url(source) or _is_folder(spark, source):
        return None
    events_table = CatalogTable(spark, source)
    if events_table.exists():
        return events_table if name == EVENT_LOG_TABLE else events_table.beside(name)
    if not spark.catalog.databaseExists(quote_identifier(source)):
        raise ValueError(f"there is no table, database or folder {source}")
    return CatalogTable(spark, f"{source}.{name}")


def _read_raw_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    if _is_jdbc_url(source):
        # Partition by date first: jobs filter by date, so the database has nothing to read for the other partitions.
        partition_columns = sorted(
            TABLE_COLUMNS[name], key=lambda column: column not in ("time", "day")
        )
        return JdbcTable(spark, source, name).read(
            TABLE_COLUMNS[name], partition_columns
        )
    table = _resolve_catalog_table(spark, source, name)
    return table.read() if table else spark.read.parquet(f"{source}/{name}.parquet")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a feed table, raising ``SchemaError`` if a column is missing or has the wrong type."""
    return validate_schema(
        _read_raw_table(spark, source, name), TABLE_COLUMNS[name], name
    )


def read_events(spark: SparkSession, source: str) -> DataFrame:
    """Read the event log for a job that needs only its five event columns."""
    return event_log(_read_raw_table(spark, source, EVENT_LOG_TABLE))


def read_raw_events(spark: SparkSession, source: str) -> DataFrame:
    """Read the event log with its columns unchanged, applying the same validation as :func:`read_events`."""
    raw_events = _read_raw_table(spark, source, EVENT_LOG_TABLE)
    event_log(raw_events)
    return raw_events


def compute_per_user(
    spark: SparkSession, source: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which must process each user independently, to the event log.

    If the log is bucketed by user, only the partial results of skewed users are shuffled.
    """
    table = _resolve_catalog_table(spark, source, EVENT_LOG_TABLE)
    event_dfs = map(event_log, table.parts()) if table else [read_events(spark, source)]
    return reduce(DataFrame.unionByName, map(transform, event_dfs))


def _validate_existing_files(spark: SparkSession, base_dir: str, name: str) -> None:
    """Validate the schema of any existing files. An empty directory is allowed.

    With an explicit read schema, a missing column would otherwise be silently read as nulls.
    """
    try:
        read_table(spark, base_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise


def get_stream_source_id(spark: SparkSession, source: str, name: str) -> list[str]:
    """Return the source ID that a stream's checkpoint is tied to: a catalog table's directory name, otherwise empty.

    Republishing a catalog table writes all its rows to new files.
    """
    table = _resolve_catalog_table(spark, source, name)
    return [table.files().name] if table else []


def stream_table(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream with its declared schema, oldest files first, picking up new files as they arrive."""
    if _is_jdbc_url(source):
        raise ValueError(
            "a stream follows the files of a folder or a catalog table, not a remote database"
        )
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    if table := _resolve_catalog_table(spark, source, name):
        validate_schema(table.read(), TABLE_COLUMNS[name], name)
        return table.stream(reader).select(*TABLE_COLUMNS[name])
    _validate_existing_files(spark, source, name)
    path = f"{source}/{name}.parquet"
    if Location(spark, path).is_file():
        # The streaming file source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{source}/{{{name}}}.parquet"
    return reader.schema(to_ddl(TABLE_COLUMNS[name])).parquet(path)
