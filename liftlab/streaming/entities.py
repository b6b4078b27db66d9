"""Stateful streaming aggregations per user and per post. The rows that change in each micro-batch are upserted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlab.functions.actions import CTR, LIKE_VIEW_COUNTS
from liftlab.functions.expressions import aliased_columns
from liftlab.sources.event_log import event_log, filter_by_groups, filter_post_events
from liftlab.sources.tables import KeyedTable
from liftlab.streaming.runner import Pace, run_streams


def _upsert_stream(
    updates: DataFrame,
    keys: Sequence[str],
    folder: str,
    table_name: str,
    trigger_config: Pace,
) -> DataFrame:
    table = KeyedTable(
        updates.sparkSession, folder, table_name, dict(updates.dtypes), keys
    )
    run_streams(
        folder,
        {
            table_name: updates.writeStream.outputMode("update").foreachBatch(
                table.upsert
            )
        },
        trigger_config,
    )
    return table.read()


def maintain_user_ctr(
    events: DataFrame, folder: str, trigger_config: Pace = Pace()
) -> DataFrame:
    """Maintain ``user_ctr``: all-time likes, views, CTR and latest event time per group and user."""
    keys = ["exp_group", "user_id"]
    by_user = (
        filter_by_groups(event_log(events)).filter("user_id IS NOT NULL").groupBy(*keys)
    )
    totals = by_user.agg(*aliased_columns(**LIKE_VIEW_COUNTS, last_time="max(time)"))
    updates = totals.select(
        *keys, "likes", "views", *aliased_columns(ctr=CTR), "last_time"
    )
    return _upsert_stream(updates, keys, folder, "user_ctr", trigger_config)


def maintain_post_first_seen(
    events: DataFrame, folder: str, trigger_config: Pace = Pace()
) -> DataFrame:
    """Maintain ``post_first_seen``. A post is ``corrected`` if its earliest event was not in its first load."""
    first_seen_aggs = aliased_columns(
        first_time="min(time)", first_load="min(struct(loaded_at, time))"
    )
    posts = filter_post_events(events).groupBy("post_id").agg(*first_seen_aggs)
    updates = posts.selectExpr(
        "post_id",
        "first_time",
        "date(first_time) AS first_day",
        "first_load.loaded_at AS first_loaded_at",
        "first_load.time != first_time AS corrected",
    )
    return _upsert_stream(
        updates, ["post_id"], folder, "post_first_seen", trigger_config
    )
