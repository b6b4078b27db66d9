"""Alerts for series that deviate from their baseline, raised and cleared as readings arrive or are revised."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlab.functions.expressions import literal
from liftlab.operators.impact.alerts import detect_zscore_anomalies
from liftlab.periods import Period
from liftlab.sources.readings import SERIES_KEYS
from liftlab.sources.tables import Table
from liftlab.stores.series import SeriesValues
from liftlab.streaming.runner import Pace, run_streams

_BUCKET_PATH_PREFIX = "/bucket="


def maintain_series_alerts(
    readings: DataFrame,
    baseline: Period,
    folder: str,
    trigger_config: Pace = Pace(),
    threshold: float = 3.0,
    buckets: int = 4,
) -> DataFrame:
    """Maintain ``open_alerts``: the days after ``baseline`` when a series is ``threshold`` standard deviations off.

    Values and alerts are partitioned by day and into ``buckets`` buckets of series. A batch rescores the partitions it
    touches, and rescores a bucket's other days only if it revises a baseline value in that bucket.
    """
    keys = [*SERIES_KEYS, "bucket"]
    series = SeriesValues(readings.sparkSession, folder, buckets)
    baseline_days = {str(day) for day in baseline.dates()}
    columns = dict(
        detect_zscore_anomalies(series.read([]), keys, baseline, threshold).dtypes
    )
    table = Table(
        readings.sparkSession, folder, "open_alerts", columns, ["day", "bucket"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected = {
            tuple(partition.split(_BUCKET_PATH_PREFIX))
            for partition in series.upsert(f"batch-{batch_id}", batch_df)
        }
        revised_buckets = {bucket for day, bucket in affected if day in baseline_days}
        affected |= {
            (day, bucket) for day in series.days() for bucket in revised_buckets
        }
        baseline_partitions = {
            (day, bucket) for day in baseline_days for _, bucket in affected
        }
        to_read, to_replace = (
            list(map(_BUCKET_PATH_PREFIX.join, partitions))
            for partitions in (
                affected | baseline_partitions,
                affected - baseline_partitions,
            )
        )
        table.replace_partitions(
            detect_zscore_anomalies(series.read(to_read), keys, baseline, threshold),
            to_replace,
        )

    relevant_readings = readings.filter(f"day >= {literal(baseline.first)}")
    run_streams(
        folder,
        {"open_alerts": relevant_readings.writeStream.foreachBatch(process_batch)},
        trigger_config,
    )
    return table.read().drop("bucket")
