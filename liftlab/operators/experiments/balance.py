"""Balance checks for group sizes, segment distributions and users who appear in multiple groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlab.functions.distributions import chi_square_p_value
from liftlab.functions.expressions import (
    exprs,
    literal,
    aliased_columns,
    explode_rows,
    over_clause,
    add_placeholder_rows,
)
from liftlab.functions.ratios import percentage, ratio
from liftlab.operators.experiments.welch import (
    TEST_COLUMNS,
    moment_aggs,
    map_suffixes_to_groups,
    with_welch_test,
)
from liftlab.operators.metrics.users import PROFILE_ATTRIBUTES, with_profile
from liftlab.operators.skew import join_lookup
from liftlab.scratch import checkpoint
from liftlab.sources.event_log import filter_by_groups, filter_user_events


def group_balance(values: DataFrame) -> DataFrame:
    """Return each group's user count and its percentage of the total."""
    group_sizes = values.groupBy("exp_group").agg(*aliased_columns(users="count(*)"))
    return group_sizes.withColumns(
        exprs(share_pct=percentage("users", f"sum(users) {over_clause()}"))
    )


def group_size_aggs(groups: Sequence[int]) -> dict[str, str]:
    """Return aggregate expressions for ``users_a``, ``users_b`` and ``share_a_pct`` over a ``values`` DataFrame."""
    count_a, count_b = (
        f"count_if(exp_group = {literal(group)})"
        for group in map_suffixes_to_groups(groups).values()
    )
    return {
        "users_a": count_a,
        "users_b": count_b,
        "share_a_pct": percentage(count_a, f"{count_a} + {count_b}"),
    }


def compare_sizes_and_means(
    values: DataFrame, value_column: str, groups: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return two groups' sizes, including users with a null value, and Welch's t-test of their means."""
    size_aggs = group_size_aggs(groups)
    moments = values.groupBy(*by).agg(
        *aliased_columns(
            **size_aggs,
            **moment_aggs(value_column, "exp_group", map_suffixes_to_groups(groups)),
        )
    )
    return with_welch_test(moments).select(
        *by, *size_aggs, "mean_a", "mean_b", *TEST_COLUMNS
    )


def check_segment_balance(
    values: DataFrame,
    profiles: DataFrame,
    groups: Sequence[int],
    attributes: Sequence[str] = PROFILE_ATTRIBUTES,
) -> DataFrame:
    """Compare two groups on each attribute with Pearson's chi-square test and the largest gap in segment share."""
    size_aggs = group_size_aggs(groups)
    segments = explode_rows(
        {"attribute": literal(name), "segment": name} for name in attributes
    )
    user_segments = with_profile(
        filter_by_groups(values, groups), profiles, attributes
    ).select("exp_group", segments)
    segment_counts = checkpoint(
        user_segments.groupBy("attribute", "segment").agg(
            *aliased_columns(a=size_aggs["users_a"], b=size_aggs["users_b"])
        )
    )
    [(total_a, total_b)] = (
        segment_counts.filter(f"attribute = {literal(attributes[0])}")
        .selectExpr("sum(a)", "sum(b)")
        .collect()
    )

    # Free-text attributes have unbounded cardinality, so express the statistic as a single sum over segments.
    share_diff = f"({ratio('a', literal(total_a))} - {ratio('b', literal(total_b))})"
    chi2 = f"double({literal(total_a)}) * {literal(total_b)} * sum(pow({share_diff}, 2) / (a + b))"
    test_aggs = {
        "chi2": chi2,
        "df": "count(segment) - 1",
        "max_gap_pct": f"100 * max(abs({share_diff}))",
    }
    guarded_aggs = {
        name: f"if(count({share_diff}) > 1, {agg_expr}, NULL)"
        for name, agg_expr in test_aggs.items()
    }
    padded_counts = add_placeholder_rows(segment_counts, "attribute", attributes)
    tests = padded_counts.groupBy("attribute").agg(
        *aliased_columns(categories="count(segment)", **guarded_aggs)
    )
    p_value = aliased_columns(p_value=chi_square_p_value("chi2", "df"))
    return tests.select(
        "attribute", "categories", "chi2", "df", *p_value, "max_gap_pct"
    )


def _merge_event_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive runs of a user's events, counting a switch wherever the group changes at a run boundary."""
    window = over_clause(keys, "start, first_group")
    boundary_columns = exprs(
        at_seam=f"first_group != lag(last_group) {window}",
        place=f"row_number() {window}",
    )
    merge_aggs = aliased_columns(
        start="min(start)",
        first_group="min_by(first_group, place)",
        last_group="max_by(last_group, place)",
        switches="sum(switches) + count_if(at_seam)",
        first_switch_at="min(if(at_seam, start, first_switch_at))",
    )
    return runs.withColumns(boundary_columns).groupBy(*keys).agg(*merge_aggs)


def find_multi_group_users(events: DataFrame) -> DataFrame:
    """Return users logged in multiple groups, with their main group and counts of events outside it and of switches.

    Switches are counted within each minute and then across minutes, so no task sorts all of a heavy user's events.
    """
    user_events = filter_by_groups(filter_user_events(events)).select(
        "user_id", "time", "exp_group"
    )
    user_aggs = aliased_columns(
        group_count="count(*)",
        main_group="min(struct(-count, exp_group)).exp_group",
        stray_events="sum(count) - max(count)",
    )
    event_counts = user_events.groupBy("user_id", "exp_group").count()
    multi_group_users = checkpoint(
        event_counts.groupBy("user_id").agg(*user_aggs).filter("group_count > 1")
    )

    multi_group_events = join_lookup(
        user_events, multi_group_users.select("user_id"), ["user_id"], "semi"
    )
    initial_runs = multi_group_events.distinct().selectExpr(
        "user_id",
        "date(time) AS day",
        "hour(time) * 60 + minute(time) AS minute",
        "time AS start",
        "exp_group AS first_group",
        "exp_group AS last_group",
        "0 AS switches",
        "CAST(NULL AS timestamp_ntz) AS first_switch_at",
    )
    switch_stats = _merge_event_runs(
        _merge_event_runs(initial_runs, ["user_id", "day", "minute"]), ["user_id"]
    )
    return multi_group_users.join(
        switch_stats.select("user_id", "switches", "first_switch_at"), "user_id"
    )
