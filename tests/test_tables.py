"""Tests for output tables and the shared scratch directory."""

import shutil
from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from liftlab.plans.output import resolve_output_folder
from liftlab.scratch import checkpoint, get_scratch_folder
from liftlab.sources.tables import KeyedTable, Table, publish
from tests.support import assert_rows, run_with_injected_failures

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path), "counts", {"day": "date", "n": "bigint"}, ["day"]
    )


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "day date, n bigint")


def doubled(stored):
    return stored.selectExpr("day", "2 * n AS n")


def test_table_is_empty_before_first_write(table):
    assert table.read().dtypes == [("day", "date"), ("n", "bigint")]
    assert table.read().isEmpty() and table.read([MONDAY]).isEmpty()


def test_apply_is_idempotent_and_rewrites_only_affected_partitions(
    table, rows, tmp_path
):
    table.overwrite(rows((MONDAY, 1), (TUESDAY, 1), (None, 1)))
    tuesday_files = sorted((tmp_path / "counts" / f"day={TUESDAY}").iterdir())
    for _ in range(2):
        table.apply(
            "loads 1/2: [a]", doubled, table.partitions_of(rows((MONDAY, 0), (None, 0)))
        )
    assert_rows(table.read(), [(MONDAY, 2), (TUESDAY, 1), (None, 2)])
    assert sorted((tmp_path / "counts" / f"day={TUESDAY}").iterdir()) == tuesday_files
    assert "loads 1/2: [a]" in table.applied_batches()
    assert not any((tmp_path / "_journal" / "counts" / "staged").iterdir())


def test_batch_is_applied_exactly_once_despite_failure_at_any_step(table, rows):
    table.overwrite(rows((MONDAY, 1), (TUESDAY, 3)))
    run_with_injected_failures(lambda: table.apply("first", doubled))
    assert_rows(table.read(), [(MONDAY, 2), (TUESDAY, 6)])


def test_partially_published_batch_is_recovered_before_next_batch(
    table, rows, monkeypatch
):
    table.overwrite(rows((MONDAY, 1), (TUESDAY, 3)))

    def publish_monday_then_fail(self, staged_df, *_):
        staged_df.filter(f"day = '{MONDAY}'").write.partitionBy("day").mode(
            "overwrite"
        ).parquet(str(self.location))
        raise InterruptedError

    with monkeypatch.context() as patches, pytest.raises(InterruptedError):
        patches.setattr(Table, "_replace", publish_monday_then_fail)
        table.apply("first", doubled)
    table.apply("second", doubled)
    assert_rows(table.read(), [(MONDAY, 4), (TUESDAY, 12)])


def test_only_missing_rows_are_appended(table, rows):
    table.append_missing(rows((MONDAY, 1), (None, None)), ["day", "n"])
    table.append_missing(rows((MONDAY, 1), (MONDAY, None), (None, None)), ["day", "n"])
    assert_rows(table.read(), [(MONDAY, 1), (MONDAY, None), (None, None)])


def test_orphaned_files_from_aborted_append_are_not_published(table, rows, tmp_path):
    table.append(rows((MONDAY, 1)))
    committed_task_dir = (
        tmp_path / "counts" / "_temporary" / "0" / "task_20240101_0001_m_000000"
    )
    shutil.copytree(
        tmp_path / "counts" / f"day={MONDAY}", committed_task_dir / f"day={TUESDAY}"
    )
    table.append_missing(rows((TUESDAY, 1)), ["day"])
    assert_rows(table.read(), [(MONDAY, 1), (TUESDAY, 1)])


def test_publish_does_not_overwrite_unmanaged_directory(rows, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "keep.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        publish(str(tmp_path), {"notes": rows((MONDAY, 1))})
    assert (tmp_path / "notes" / "keep.txt").read_text() == "mine"


def test_keyed_table_compacts_versions_and_upserts_idempotently(spark, rows, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "latest",
        {"day": "date", "n": "bigint"},
        ["day"],
        fold_every=3,
    )
    batches = [[(MONDAY, 0), (TUESDAY, 0)], [(TUESDAY, None)], [], [(MONDAY, 3)]]
    for version, changes in enumerate(batches):
        run_with_injected_failures(lambda: table.upsert(rows(*changes), version))
    assert_rows(table.read(), [(MONDAY, 3), (TUESDAY, None)])
    assert sorted(path.name for path in (tmp_path / "latest").glob("version=*")) == [
        "version=2",
        "version=3",
    ]


def test_scratch_directory_uses_session_config(spark, tmp_path):
    configured_dir = spark.conf.get("spark.checkpoint.dir")
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    checkpointed_df = checkpoint(spark.range(3))
    assert list(Path(configured_dir).glob("*/rdd-*/part-*")) and not list(
        tmp_path.glob("*/rdd-*")
    )
    assert (
        configured_dir in resolve_output_folder(spark, None, "job")
        and checkpoint(checkpointed_df) is checkpointed_df
    )


def test_cluster_requires_checkpoint_directory():
    cluster_session = MagicMock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(cluster_session)
