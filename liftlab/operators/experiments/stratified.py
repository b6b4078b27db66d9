"""Stratified random assignment of all users to two arms of exactly equal size within each stratum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlab.functions.actions import like_view_counts_where
from liftlab.functions.expressions import exprs, aliased_columns
from liftlab.operators.experiments.register import ARMS
from liftlab.operators.experiments.resampling import (
    ResamplingConfig,
    aa_tests,
    summarise_aa_tests_with_uniformity,
)
from liftlab.operators.metrics.users import with_ctr, with_profile
from liftlab.operators.ordered import number_rows_by_hash
from liftlab.periods import Period
from liftlab.scratch import checkpoint
from liftlab.sources.event_log import event_log

DEFAULT_STRATA = ("platform", "channel")

_ARM_EXPR = """CASE
    WHEN position <= positions DIV 2 THEN 'test'
    WHEN position <= positions DIV 2 * 2 THEN 'control'
    ELSE 'holdout' END"""


def split_users(
    events: DataFrame,
    profiles: DataFrame,
    period: Period,
    strata: Sequence[str] = DEFAULT_STRATA,
    seed: int = 42,
) -> DataFrame:
    """Return each user in the log with ``strata``, ``stratum_users``, ``position``, ``arm`` and ``ctr`` over ``period``.

    Users are ranked within each stratum by a seeded hash of their id, with the ranking distributed across tasks. The
    first half is assigned to ``test``, the second to ``control``, and any remaining user to ``holdout``.
    """
    count_aggs = aliased_columns(**like_view_counts_where(period.covers()))
    users = with_ctr(
        event_log(events)
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*count_aggs)
    )
    users = checkpoint(with_profile(users.select("user_id", "ctr"), profiles, strata))
    ranked = number_rows_by_hash(
        users.withColumns(exprs(ticket=f"xxhash64({seed}L, user_id)")),
        "user_id",
        strata,
    )
    return ranked.select(
        "user_id",
        *strata,
        *aliased_columns(stratum_users="positions", position="position", arm=_ARM_EXPR),
        "ctr",
    )


def check_split(
    assignments: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Run a click-through rate A/A check on :func:`split_users` output, with control as ``a`` and test as ``b``."""
    tests = aa_tests(
        assignments.withColumnRenamed("arm", "exp_group"), "ctr", config, ARMS
    )
    return summarise_aa_tests_with_uniformity(tests, config)
