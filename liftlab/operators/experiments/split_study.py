"""The whole check of a split, from the raw event log to a verdict."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlab.concurrency import run_concurrently
from liftlab.functions.expressions import literal, aliased_columns
from liftlab.operators.experiments.balance import group_balance, group_size_aggs
from liftlab.operators.experiments.resampling import (
    ResamplingConfig,
    aa_tests,
    flatten_aa_tests,
    summarise_aa_tests_with_uniformity,
)
from liftlab.operators.metrics.histograms import Bins, compute_histogram
from liftlab.operators.metrics.users import user_ctr
from liftlab.periods import Period
from liftlab.scratch import checkpoint


def ctr_histogram(users: DataFrame) -> DataFrame:
    """Each group's ``users`` by click-through rate, on shared bins chosen from the data."""
    return compute_histogram(users, "ctr", ["exp_group"]).withColumnRenamed(
        "count", "users"
    )


def pvalue_histogram(tests: DataFrame, bins: int = 20) -> DataFrame:
    """The number of ``tests`` by p-value. A fair split fills all bins about equally."""
    return compute_histogram(
        tests, "p_value", bins=Bins(0.0, 1.0, bins)
    ).withColumnRenamed("count", "tests")


def run_split_study(
    events: DataFrame,
    period: Period,
    groups: Sequence[int],
    design: ResamplingConfig = ResamplingConfig(),
) -> dict[str, DataFrame]:
    """Everything that is reported on the split of two groups, by table name. The log is read once."""
    sizes = group_size_aggs(groups)
    users = checkpoint(user_ctr(events, period, groups))
    tests, rates, [balance] = run_concurrently(
        events.sparkSession,
        lambda: checkpoint(aa_tests(users, "ctr", design, groups)),
        lambda: ctr_histogram(users),
        users.agg(*aliased_columns(**sizes)).collect,
    )
    kinds = {"users_a": "bigint", "users_b": "bigint", "share_a_pct": "double"}
    verdict = summarise_aa_tests_with_uniformity(tests, design).select(
        *aliased_columns(
            **{
                name: f"{kind}({literal(balance[name])})"
                for name, kind in kinds.items()
            }
        ),
        *(
            "mean_a",
            "mean_b",
            "sample_size",
            "significant_pct",
            "split_ok",
            "uniform_gap",
        ),
    )
    return {
        "user_ctr": users,
        "group_balance": group_balance(users),
        "ctr_histogram": rates,
        "aa_tests": flatten_aa_tests(tests),
        "pvalue_histogram": pvalue_histogram(tests),
        "verdict": verdict,
    }
