"""Shared scratch space for checkpoints and other intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from functools import cache
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from liftlab.session import is_local
from liftlab.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoints: WeakSet[DataFrame] = WeakSet()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary directory for local mode. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="liftlab-", ignore_cleanup_errors=True)


def get_scratch_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; on a cluster there is no safe place to guess.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (
            current_dir
            and current_dir.startswith(
                f"{Location(spark, configured_dir).qualified()}/"
            )
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(_get_local_temp_dir().name)
    return sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared scratch folder, so that downstream reads do not recompute it.

    Operators can call this on any input they read twice: a DataFrame that it already checkpointed is returned as is.
    """
    if rows not in _checkpoints:
        get_scratch_folder(rows.sparkSession)
        rows = rows.checkpoint()
        _checkpoints.add(rows)
    return rows
