"""A skew-resistant as-of join for data in which a single key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlab.functions.dates import to_epoch_hour
from liftlab.functions.expressions import exprs, aliased_columns, over_clause
from liftlab.operators.skew import prefilter_by_keys
from liftlab.scratch import checkpoint

_BUCKET_AGGS = {"is_point": "bool_or(is_point)", "mark": "max(mark)"}


def with_as_of_time(
    points: DataFrame, reference: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Return each distinct key and ``time`` in ``points`` with the key's latest ``reference`` time at or before it.

    Rows are sorted within hourly buckets, never across a whole key. Only the last reference time in each hour is
    carried forward, and only for keys with a point that has no match in its own hour. Keys and times must not be null.
    The matched time is returned in column ``name``, which is null if the point precedes all of its key's reference rows.
    """
    combined = points.select(
        *keys, "time", *aliased_columns(is_point="true")
    ).unionByName(
        reference.select(
            *keys, "time", *aliased_columns(is_point="false", mark="time")
        ),
        allowMissingColumns=True,
    )
    hour_column = exprs(hour=to_epoch_hour("time"))
    bucket_keys = [*keys, "hour"]
    timeline = (
        combined.groupBy(*keys, "time")
        .agg(*aliased_columns(**_BUCKET_AGGS))
        .withColumns(hour_column)
    )
    running_window = over_clause(bucket_keys, "time", "ROWS UNBOUNDED PRECEDING")
    window_columns = exprs(
        mark=f"max(mark) {running_window}",
        is_last=f"lead(time) {over_clause(bucket_keys, 'time')} IS NULL",
    )
    timeline = checkpoint(
        timeline.withColumns(window_columns).filter("is_point OR is_last").drop("hour")
    ).withColumns(hour_column)

    matched = timeline.filter("is_point AND mark IS NOT NULL").select(
        *keys, "time", *aliased_columns(**{name: "mark"})
    )
    unmatched = checkpoint(
        timeline.filter("mark IS NULL").select(*bucket_keys, "time", "is_point")
    )
    latest_per_hour = prefilter_by_keys(
        timeline.filter("is_last AND mark IS NOT NULL"), unmatched, keys
    ).select(*bucket_keys, "mark")
    buckets = (
        unmatched.unionByName(latest_per_hour, allowMissingColumns=True)
        .groupBy(*bucket_keys)
        .agg(*aliased_columns(**_BUCKET_AGGS))
    )
    preceding_window = over_clause(
        keys, "hour", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    forward_filled = buckets.select(
        *bucket_keys,
        "is_point",
        *aliased_columns(earlier=f"max(mark) {preceding_window}"),
    )
    forward_filled = forward_filled.filter("is_point AND earlier IS NOT NULL").select(
        *bucket_keys, "earlier"
    )
    return matched.union(
        unmatched.join(forward_filled, bucket_keys, "left").select(
            *keys, "time", "earlier"
        )
    )
