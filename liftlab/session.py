"""SparkSession setup with the recommended settings for these jobs. The operators also work with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets Spark delete checkpoints that no DataFrame references any more. Long-running streams rely on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keeps per-user and per-post streaming state on disk instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    name: str = "liftlab", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Spark properties in ``settings`` override the recommended ones."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(name).config(map=conf).getOrCreate()
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, get_parallelism(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode, which excludes ``local-cluster``."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces the small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get(_SHUFFLE_PARTITIONS))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores.

    A cluster may still be scaling up, so outside local mode the shuffle partition count is a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, get_shuffle_partitions(spark))
