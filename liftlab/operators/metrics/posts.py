"""Post metrics: first-seen dates, new post counts and the most viewed posts per day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlab.functions.actions import CTR, LIKE_VIEW_COUNTS
from liftlab.functions.expressions import exprs, aliased_columns, over_clause
from liftlab.functions.ratios import percentage
from liftlab.operators.skew import prefilter_by_keys
from liftlab.periods import Period
from liftlab.scratch import checkpoint
from liftlab.sources.event_log import filter_post_events


def get_post_first_seen(events: DataFrame) -> DataFrame:
    """Return the timestamp and date of each post's earliest event, across all action types.

    Pass the full history: if the log is filtered by date, older posts are misclassified as new.
    """
    first_seen = (
        filter_post_events(events)
        .groupBy("post_id")
        .agg(*aliased_columns(first_time="min(time)"))
    )
    return first_seen.withColumns(exprs(first_day="date(first_time)"))


def get_new_posts(events: DataFrame) -> DataFrame:
    """Return one row per post with its first-seen ``day`` and ``new_posts`` = 1, for summing with other metrics."""
    return get_post_first_seen(events).selectExpr("first_day AS day", "1 AS new_posts")


def get_top_posts(events: DataFrame, period: Period, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most viewed posts per day, with their share of daily views and their age."""
    # Grouping sets add the daily total as an extra row that ranks first. Each task shuffles only its top-ranked rows.
    grouped = filter_post_events(events, period).groupingSets(
        [["day", "post_id"], ["day"]], "day", "post_id"
    )
    ranked = (
        grouped.agg(*aliased_columns(**LIKE_VIEW_COUNTS))
        .filter("views > 0")
        .withColumns(
            exprs(
                rank=f"row_number() {over_clause(['day'], 'views DESC, post_id NULLS FIRST')}"
            )
        )
        .filter(f"rank <= {top_n + 1}")
        .withColumns(exprs(day_views=f"max(views) {over_clause(['day'])}"))
    )
    top_posts = checkpoint(ranked.filter("post_id IS NOT NULL"))
    return top_posts.join(
        get_post_first_seen(prefilter_by_keys(events, top_posts, ["post_id"])),
        "post_id",
    ).selectExpr(
        "day",
        "rank - 1 AS position",
        "post_id",
        "likes",
        "views",
        f"{CTR} AS ctr",
        f"{percentage('views', 'day_views')} AS view_share_pct",
        "datediff(day, first_day) AS age_days",
    )
