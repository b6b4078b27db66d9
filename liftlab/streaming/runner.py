"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter

_POLL_SECONDS = 10


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming job.

    By default the job processes all available data and stops, then resumes from its checkpoint on the next run. With
    an ``every`` interval, such as ``5 minutes``, it runs until stopped. ``files_per_batch`` limits micro-batch size.
    """

    every: str | None = None
    files_per_batch: int | None = None


def run_streams(
    folder: str, writers: Mapping[str, DataStreamWriter], trigger_config: Pace = Pace()
) -> None:
    """Run the named queries until they terminate. If one fails, the others are stopped.

    Checkpoints are stored next to the tables, under ``<folder>/_streams``, so that both are deleted together.
    """
    trigger_kwargs = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    active_queries = {}
    try:
        for name, writer in writers.items():
            active_queries[name] = (
                writer.option("checkpointLocation", f"{folder}/_streams/{name}")
                .trigger(**trigger_kwargs)
                .start()
            )
        while active_queries:
            active_queries = {
                name: query
                for name, query in active_queries.items()
                if not query.awaitTermination(_POLL_SECONDS)
            }
    finally:
        for query in active_queries.values():
            query.stop()
