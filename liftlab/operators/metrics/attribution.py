"""Like-to-view attribution. Likes with a missing view event are what push a click-through rate above 1.

Events are deduplicated on user, post, action and time. Rows with a null in any of these columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlab.functions.actions import IS_LIKE, IS_VIEW
from liftlab.functions.dates import seconds_between
from liftlab.functions.expressions import exprs, aliased_columns, sum_columns
from liftlab.functions.ratios import ratio
from liftlab.operators.as_of import with_as_of_time
from liftlab.operators.ordered import compute_medians
from liftlab.operators.skew import prefilter_by_keys
from liftlab.scratch import checkpoint
from liftlab.sources.event_log import filter_post_events, filter_user_events

_USER_POST_KEY = ["user_id", "post_id"]


def _select_action_times(events: DataFrame, action_filter: str) -> DataFrame:
    return (
        filter_post_events(filter_user_events(events))
        .filter(action_filter)
        .select(*_USER_POST_KEY, "time")
    )


def attributed_likes(events: DataFrame) -> DataFrame:
    """As-of join each like to the user's latest view of the post (``view_time``), flagging unmatched ones as ``orphan``.

    Most views are of posts the user never liked, so those are filtered out before the shuffle.
    """
    likes = checkpoint(_select_action_times(events, IS_LIKE))
    views = prefilter_by_keys(
        _select_action_times(events, IS_VIEW), likes, _USER_POST_KEY
    )
    return with_as_of_time(likes, views, _USER_POST_KEY, "view_time").withColumns(
        exprs(orphan="view_time IS NULL")
    )


def compute_daily_conversion(events: DataFrame, likes: DataFrame) -> DataFrame:
    """Compute daily views, likes, orphan likes, liked views, conversion rate and median seconds from view to like.

    ``likes`` is the output of :func:`attributed_likes` for ``events``, and is read twice.
    """
    liked_views = (
        likes.filter("NOT orphan")
        .groupBy(*_USER_POST_KEY, "view_time")
        .agg(*aliased_columns(liked_at="min(time)"))
    )
    liked_views = liked_views.select(
        *aliased_columns(
            day="date(view_time)", delay=seconds_between("view_time", "liked_at")
        )
    )
    combined = (
        _select_action_times(events, IS_VIEW)
        .distinct()
        .select(*aliased_columns(day="date(time)", views="1"))
        .unionByName(
            likes.select(
                *aliased_columns(
                    day="date(time)", likes="1", orphan_likes="int(orphan)"
                )
            ),
            True,
        )
        .unionByName(
            compute_medians(liked_views, "delay", ["day"], size="liked_views"), True
        )
    )
    conversion_aggs = aliased_columns(
        conversion=ratio("sum(nvl(liked_views, 0))", "sum(views)"),
        median_delay="max(median_delay)",
    )
    return combined.groupBy("day").agg(
        *sum_columns("views", "likes", "orphan_likes", "liked_views"), *conversion_aggs
    )
