"""Spark session and dataset fixtures. ``TEST_DATA_DIR`` must hold the sample data, one directory per scale factor."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from liftlab.session import build_session
from liftlab.sources.schemas import TABLE_COLUMNS
from tests.support import add_file, make_arrow_table, read_arrow, make_readings

NON_NULLABLE_COLUMNS = {
    "feed_actions": {"loaded_at"},
    "action_lines": {"line_id", "file_name", "received_at"},
    "feed_users": {"user_id"},
    "experiments": {"experiment_id", "first_day"},
    "assignments": {"experiment_id", "user_id", "assigned_at"},
    "study_periods": {"period", "first_day"},
    "metric_readings": {"app_id", "metric", "day", "reported_at"},
    "impact_requests": {"request_id", "app_id"},
    "impact_controls": {"request_id"},
}
TABLES_WITHOUT_KEY = {
    "feed_actions",
    "assignments",
    "metric_readings",
    "impact_controls",
}

# Synthetic rows: extreme ids, timestamps with large clock skew or in a daylight saving gap, and degenerate series.
EDGE_CASE_ROWS = {
    "feed_actions": [
        (
            -(2**63),
            2**63 - 1,
            "view",
            "2023-12-28 23:59:59.999999",
            2,
            "2023-12-29 00:05",
        ),
        (2**63 - 1, -1, "like", "2023-12-22 00:00", 3, "2023-12-22 00:05"),
        (0, 0, "view", "2023-12-23 10:00", -7, "2023-12-23 10:05"),
        (0, 0, "view", "2023-12-23 10:00", 2, "2023-12-23 10:05"),
        (0, 7, "view", "1969-12-31 23:59:59.5", 2, "2024-01-20 00:00"),
        (0, 8, "view", "2024-03-10 02:30", 3, "2024-01-02 00:00"),
        (0, 8, "like", "2099-01-01 00:00", 3, "2023-12-09 00:00"),
    ],
    "metric_readings": [
        *make_readings(-1, "2023-12-29", [float("nan"), float("inf"), float("-inf")]),
        *make_readings(-2, "2023-12-29", [0.1] * 30),
        *make_readings(-2, "2023-12-29", range(30), metric="Visits"),
        *make_readings(-3, "2023-12-29", [1, 3, 2]),
        *make_readings(-4, "2024-01-09", [-1, -3, -2, -9]),
        *make_readings(-5, "2020-01-01", [5]),
    ],
    "study_periods": [
        ("always", "0001-01-01", "9999-12-31"),
        ("never", "2030-01-01", "2030-01-02"),
    ],
    "experiments": [(-1, "2023-12-20", "2023-12-10", float("nan"))],
}


def _make_dirty_table(
    table_name: str, table: pa.Table, rng: np.random.Generator
) -> pa.Table:
    """Shuffle rows and inject nulls (where allowed) and edge cases; keyless tables also get duplicates and a hot row."""
    indices = np.arange(len(table))
    if table_name in TABLES_WITHOUT_KEY:
        indices = np.concatenate(
            [
                indices,
                rng.choice(indices, len(indices) // 10),
                [len(indices) // 2] * (len(indices) // 2),
            ]
        )
    table = table.take(rng.permutation(indices))
    for i, column in enumerate(table.column_names):
        if column not in NON_NULLABLE_COLUMNS[table_name]:
            table = table.set_column(
                i,
                column,
                pc.if_else(rng.random(len(table)) < 0.03, None, table[column]),
            )
    edge_cases = make_arrow_table(table_name, EDGE_CASE_ROWS.get(table_name, []))
    return pa.concat_tables([table.cast(edge_cases.schema), edge_cases])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "liftlab tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            # Thousands of tiny jobs spend much of their time in codegen, so cache and share the generated code.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def damaged_data(tiny_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("damaged")
    rng = np.random.default_rng(7)
    for table_name in TABLE_COLUMNS:
        table = _make_dirty_table(table_name, read_arrow(tiny_data, table_name), rng)
        for indices in np.array_split(np.arange(len(table)), 3):
            add_file(data_dir, table_name, table.take(indices))
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLE_COLUMNS:
        add_file(data_dir, table_name, make_arrow_table(table_name, []))
    return str(data_dir)


@pytest.fixture(params=["sample_data", "damaged_data"], scope="session")
def data(request) -> str:
    return request.getfixturevalue(request.param)
