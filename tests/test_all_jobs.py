"""Run every job on sample, malformed and empty tables, and compare results with reference SQL where available."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from liftlab.cli import JOBS
from liftlab.plans import (
    experiments,
    experiments_sql,
    impact,
    impact_sql,
    loads,
    loads_sql,
    metrics,
    metrics_sql,
    shared_sql,
    splits,
    splits_sql,
    streams,
    streams_sql,
)
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_table,
    plan_of,
    plans_of_checkpoints_and_writes,
    run_duckdb_sql,
    settings,
)

REFERENCE_SQL = {
    metrics.daily_metrics: metrics_sql.DAILY_METRICS,
    metrics.first_days: metrics_sql.FIRST_DAYS,
    metrics.daily_metrics_by_group: metrics_sql.DAILY_METRICS_BY_GROUP,
    metrics.daily_metrics_by_segment: metrics_sql.DAILY_METRICS_BY_SEGMENT,
    metrics.period_metrics: metrics_sql.PERIOD_METRICS,
    metrics.pre_post_series: metrics_sql.PRE_POST_SERIES,
    metrics.pre_post_change: metrics_sql.PRE_POST_CHANGE,
    metrics.metric_correlations: metrics_sql.METRIC_CORRELATIONS,
    metrics.app_metric_correlations: metrics_sql.APP_METRIC_CORRELATIONS,
    metrics.post_first_seen: metrics_sql.POST_FIRST_SEEN,
    metrics.campaign_top_posts: metrics_sql.CAMPAIGN_TOP_POSTS,
    metrics.new_and_returning_users: metrics_sql.NEW_AND_RETURNING_USERS,
    metrics.cohort_retention: metrics_sql.COHORT_RETENTION,
    metrics.dau_drop_breakdown: metrics_sql.DAU_DROP_BREAKDOWN,
    metrics.user_campaign_response: metrics_sql.USER_CAMPAIGN_RESPONSE,
    metrics.event_log_audit: metrics_sql.EVENT_LOG_AUDIT,
    metrics.session_metrics: metrics_sql.DAILY_SESSIONS,
    metrics.like_attribution: metrics_sql.DAILY_CONVERSION,
    metrics.sql_report: metrics_sql.ACTIONS_BY_GROUP,
    streams.stream_daily_metrics: metrics_sql.ALL_DAILY_METRICS,
    splits.user_ctr: splits_sql.USER_CTR,
    splits.group_balance: splits_sql.GROUP_BALANCE,
    splits.segment_balance: splits_sql.SEGMENT_BALANCE,
    splits.users_in_several_groups: splits_sql.USERS_IN_SEVERAL_GROUPS,
    splits.ctr_histogram: splits_sql.CTR_HISTOGRAM,
    splits.ctr_distribution_gap: splits_sql.CTR_DISTRIBUTION_GAP,
    splits.welch_ctr_test: splits_sql.WELCH_CTR_TEST,
    splits.rank_ctr_test: splits_sql.RANK_CTR_TEST,
    splits.weekly_group_tests: splits_sql.WEEKLY_GROUP_TESTS,
    experiments.experiment_balance: experiments_sql.EXPERIMENT_BALANCE,
    experiments.experiment_overlap: experiments_sql.EXPERIMENT_OVERLAP,
    experiments.experiment_user_metrics: experiments_sql.EXPERIMENT_USER_METRICS,
    experiments.experiment_scorecard: experiments_sql.EXPERIMENT_SCORECARD,
    experiments.experiment_pooled_ctr: experiments_sql.EXPERIMENT_POOLED_CTR,
    experiments.experiment_segment_effects: experiments_sql.EXPERIMENT_SEGMENT_EFFECTS,
    experiments.experiment_novelty_check: experiments_sql.EXPERIMENT_NOVELTY_CHECK,
    experiments.experiment_interactions: experiments_sql.EXPERIMENT_INTERACTIONS,
    experiments.experiment_daily_progress: experiments_sql.EXPERIMENT_DAILY_PROGRESS,
    experiments.experiment_sequential_test: experiments_sql.EXPERIMENT_SEQUENTIAL_TEST,
    experiments.experiment_detectable_lift: experiments_sql.EXPERIMENT_DETECTABLE_LIFT,
    experiments.pre_period_adjusted_test: experiments_sql.PRE_PERIOD_ADJUSTED_TEST,
    impact.series_level_filter: impact_sql.SERIES_LEVEL_FILTER,
    loads.event_log_extract: loads_sql.EVENT_LOG_EXTRACT,
    loads.catalog_event_log: loads_sql.USER_HISTORY,
    loads.catalog_feed_tables: loads_sql.TABLE_SIZES,
    loads.catalog_feed_upsert: loads_sql.LOADS_BY_DAY,
    loads.load_action_lines: loads_sql.PARSED_LINES,
    loads.merge_action_lines: loads_sql.MERGED_LOG_DAYS,
    loads.daily_metrics_backfill: loads_sql.DAILY_HISTORY,
    loads.daily_metrics_upsert: loads_sql.RESTATED_DAILY_METRICS,
    loads.user_day_upsert: loads_sql.USER_DAYS,
    loads.metric_series_upsert: shared_sql.SERIES_VALUES,
    streams.stream_user_ctr: streams_sql.RUNNING_USER_CTR,
    streams.stream_post_first_seen: streams_sql.REGISTERED_POSTS,
    streams.stream_split_monitor: streams_sql.DAILY_SPLIT_CHECKS,
    streams.stream_hourly_activity: streams_sql.HOURLY_ACTIVITY,
    streams.stream_load_action_lines: streams_sql.DELIVERED_FILES,
    streams.stream_series_alerts: streams_sql.OPEN_ALERTS,
}

# Jobs without reference SQL that return a fixed number of rows, even on empty tables.
FIXED_ROW_COUNTS = {
    "aa_split_check": 1,
    "pvalue_histogram": 20,
    "significant_share_by_metric": 9,
    "resampled_power_curve": 5,
    "campaign_impact_study": 6,
    "impact_report": 6,
    "impact_trend_adjusted": 6,
}

# The malformed dataset also exercises the large-scale execution paths and a time zone with daylight saving time.
SESSION_SETTINGS = {
    "sample_data": {},
    "damaged_data": {
        **LARGE_SCALE_SETTINGS,
        "spark.sql.session.timeZone": "America/Los_Angeles",
    },
    "empty_data": {},
}


class JobRun(NamedTuple):
    folder: str
    results: dict[str, Future]
    plans: list[str]


@pytest.fixture(scope="module", params=SESSION_SETTINGS)
def run(request, spark) -> JobRun:
    """Run the selected jobs on one dataset. Small jobs spend most of their time waiting, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_result
    }

    def run_job(job_name: str) -> pa.Table:
        result_df = JOBS[job_name](spark, data_dir)
        plans.append(plan_of(result_df))
        return result_df.toArrow()

    with settings(
        spark, SESSION_SETTINGS[request.param]
    ), plans_of_checkpoints_and_writes() as plans:
        with ThreadPoolExecutor(6) as pool:
            return JobRun(
                data_dir,
                {
                    name: pool.submit(run_job, name)
                    for name in sorted(selected_jobs or JOBS)
                },
                plans,
            )


@pytest.mark.parametrize("name", JOBS)
def test_result(run, empty_data, name):
    result = run.results[name].result()
    reference_sql = REFERENCE_SQL.get(JOBS[name])
    if reference_sql:
        assert_same_table(result, run_duckdb_sql(run.folder, reference_sql))
    elif name in FIXED_ROW_COUNTS:
        assert len(result) == FIXED_ROW_COUNTS[name]
    else:
        assert (len(result) == 0) == (run.folder == empty_data)


def test_plans_have_no_cross_joins_or_row_at_a_time_udfs(run):
    assert not [
        plan
        for plan in run.plans
        if re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    ]


def test_plans_have_no_duplicate_arrow_udf_calls(run):
    for plan in run.plans:
        udf_names = re.findall(r"(?:ArrowEvalPython \[|MapInArrow )(\w+)", plan)
        assert len(udf_names) == len(set(udf_names)), plan
