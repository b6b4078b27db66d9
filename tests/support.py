"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from liftlab.sources.files import Location
from liftlab.sources.schemas import TABLE_COLUMNS

# Low thresholds force tiny tables onto the large-scale code paths: no broadcasts, salted joins and many blocks.
LARGE_SCALE_SETTINGS = {
    "spark.liftlab.broadcastBytes": "0",
    "spark.liftlab.rowsPerTask": "5",
    "spark.liftlab.blockRows": "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ISO_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def plan_of(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_of_checkpoints_and_writes() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame checkpointed or written to Parquet within the context."""
    plans = []

    def with_plan_capture(method, get_df):
        def wrapper(self, *args):
            plans.append(plan_of(get_df(self)))
            return method(self, *args)

        return wrapper

    with (
        patch.object(
            ClassicFrame,
            "checkpoint",
            with_plan_capture(ClassicFrame.checkpoint, lambda df: df),
        ),
        patch.object(
            DataFrameWriter,
            "parquet",
            with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
        ),
    ):
        yield plans


def run_with_injected_failures(
    job: Callable[[], DataFrame], stops: int = 8
) -> DataFrame:
    """Retry a job until it succeeds, failing each of its first ``stops`` writes once, just before the commit marker."""
    original_touch = Location.touch
    failed_steps = set()

    def fail_once(marker: Location) -> None:
        step = re.sub("[0-9a-f]{32}", "", str(marker))
        if (
            step not in failed_steps
            and marker.name != "created"
            and len(failed_steps) < stops
        ):
            failed_steps.add(step)
            raise InterruptedError("stopped by the test")
        original_touch(marker)

    with patch.object(Location, "touch", fail_once):
        while True:
            try:
                result = job()
            except Exception as error:
                if "stopped by the test" not in str(error):
                    raise
            else:
                assert failed_steps
                return result


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with a feed table's schema. Accepts ISO date/time strings; omitted trailing fields are null."""
    column_types = TABLE_COLUMNS[table_name]

    def parse_value(value: object, dtype: str) -> object:
        return (
            _ISO_PARSERS[dtype](value)
            if isinstance(value, str) and dtype in _ISO_PARSERS
            else value
        )

    records = [
        {
            column: parse_value(value, column_types[column])
            for column, value in zip(column_types, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
        ),
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with a feed table's schema. See :func:`make_arrow_table` for the row format."""
    schema = ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_COLUMNS[table_name].items()
    )
    return spark.createDataFrame(make_arrow_table(table_name, rows), schema)


def make_user_metric_df(
    spark: SparkSession, values_by_group: Mapping[int, Iterable[float]]
) -> DataFrame:
    """Build a DataFrame with one row per group and user, storing the given values in metric column ``x``."""
    rows = [
        (group, user_id, float(value))
        for group, values in values_by_group.items()
        for user_id, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, "exp_group int, user_id bigint, x double")


def make_readings(
    app_id: int, first_day: str, values: Iterable[float | None], metric: str = "visits"
) -> list[tuple]:
    """Build metric readings for consecutive days, each reported the next day. A ``None`` value skips that day."""
    start = datetime.fromisoformat(first_day)
    return [
        (
            app_id,
            metric,
            (start + timedelta(offset)).date(),
            float(value),
            start + timedelta(offset + 1),
        )
        for offset, value in enumerate(values)
        if value is not None
    ]


def add_file(data_dir: Path | str, table_name: str, rows: pa.Table) -> None:
    """Append a Parquet part file to a table in a data directory."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def write_data_folder(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Append the given rows to each named table as a new part file and return the data directory's path."""
    for table_name, rows in tables.items():
        add_file(data_dir, table_name, make_arrow_table(table_name, rows))
    return str(data_dir)


def list_data_files(output_dir: Path) -> set[Path]:
    """List the tables' data files in an output directory. Spark gives every file it writes a unique name."""
    return {
        path.relative_to(output_dir) for path in output_dir.glob("[!_]*/**/*.parquet")
    }


def read_arrow(data_dir: Path | str, table_name: str) -> pa.Table:
    """Read a table with Arrow, selecting only the columns that the jobs use."""
    return pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(TABLE_COLUMNS[table_name])
    )


def run_duckdb_sql(data_dir: Path | str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table_name in TABLE_COLUMNS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(query))


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorting by floating-point columns last so rounding errors do not affect the order."""
    table = _to_arrow(result)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def index_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, (float, int)):
        return (
            math.isclose(found, expected, rel_tol=1e-8, abs_tol=1e-9)
            or math.isnan(found)
            and math.isnan(expected)
        )
    return found == expected


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result contains exactly the expected rows, given in :func:`collect_sorted_rows` order."""
    actual = collect_sorted_rows(result)
    expected = list(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    actual, expected = _to_arrow(result), _to_arrow(expected)
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} instead of {schemas[1]}"
    assert_rows(actual, collect_sorted_rows(expected))
