"""Streaming ingestion of export files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlab.stores.lines import DeliveredFiles
from liftlab.streaming.runner import Pace, run_streams


def load_deliveries(
    lines: DataFrame, folder: str, trigger_config: Pace = Pace()
) -> DataFrame:
    """Load the first delivery of each file, skip redeliveries, and return each file's line counts by outcome."""
    delivered_files = DeliveredFiles(lines.sparkSession, folder)
    run_streams(
        folder,
        {"deliveries": lines.writeStream.foreachBatch(delivered_files.load)},
        trigger_config,
    )
    return delivered_files.read()
