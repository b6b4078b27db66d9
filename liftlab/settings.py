"""Tuning limits for the package. Each is a Spark property and can be set with ``--conf NAME=VALUE``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer Spark property and its default value."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum measured size of a lookup table to broadcast.
BROADCAST_BYTES = Setting("spark.liftlab.broadcastBytes", 32 * 1024 * 1024)

# Maximum size of a broadcast Bloom filter. The default fits 130 million keys at the target false positive rate.
FILTER_BYTES = Setting("spark.liftlab.filterBytes", 256 * 1024 * 1024)

# Maximum rows of a single join key per task in a shuffle join. Keys with more rows are salted.
ROWS_PER_TASK = Setting("spark.liftlab.rowsPerTask", 200_000)

# Approximate number of rows of one population that a task holds in memory while sampling.
BLOCK_ROWS = Setting("spark.liftlab.blockRows", 200_000)

# Maximum control series per request that a task filters or reduces at once. Does not affect results.
CONTROLS_PER_TASK = Setting("spark.liftlab.controlsPerTask", 1024)

# Approximate number of counterfactual paths sampled per task; series are never split. Does not affect results.
PATHS_PER_TASK = Setting("spark.liftlab.pathsPerTask", 1_000_000)

# Maximum rows fetched per query from a remote table, and maximum number of tasks that read it concurrently.
REMOTE_SLICE_ROWS = Setting("spark.liftlab.remoteSliceRows", 2_000_000)
REMOTE_CONNECTIONS = Setting("spark.liftlab.remoteConnections", 32)
