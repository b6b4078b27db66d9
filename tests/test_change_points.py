"""Test change point detection against a reference implementation that uses exact rational arithmetic."""

import math
from fractions import Fraction
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
from pytest import approx

from liftlab.operators.impact.change_points import detect_level_segments
from liftlab.plans import impact
from tests.brute_force import read_all_series
from tests.support import plan_of
from tests.test_local_level import make_histories


def optimal_segment_sizes(
    values: list[float], min_size: int = 3, penalty: float = 3
) -> list[int]:
    """Return the minimum-cost segment sizes. Tuple comparison breaks ties in favor of the earliest change points."""
    exact_values = list(map(Fraction, values))
    n = len(values)
    noise_variance = sum((b - a) ** 2 for a, b in pairwise(exact_values)) / (
        2 * (n - 1)
    )
    prefix_sums, prefix_squares = (
        [0, *accumulate(x**power for x in exact_values)] for power in (1, 2)
    )

    @cache
    def find_best_segmentation(start: int) -> tuple:
        candidates = [(Fraction(0), ())] if start == n else []
        for end in (
            end for end in range(start + min_size, n + 1) if not 0 < n - end < min_size
        ):
            segment_cost = (
                prefix_squares[end]
                - prefix_squares[start]
                - (prefix_sums[end] - prefix_sums[start]) ** 2 / (end - start)
            ) / noise_variance
            suffix_cost, suffix_sizes = find_best_segmentation(end)
            candidates.append(
                (
                    segment_cost + Fraction(penalty * math.log(n)) + suffix_cost,
                    (end - start, *suffix_sizes),
                )
            )
        return min(candidates)

    return list(find_best_segmentation(0)[1])


def collect_segment_sizes(segments_df) -> dict:
    return (
        segments_df.toPandas()
        .sort_values("segment")
        .groupby("metric")
        .days.apply(list)
        .to_dict()
    )


def test_finds_optimal_segmentation_for_every_series(spark, damaged_data):
    expected = []
    for key, points in sorted(read_all_series(damaged_data).items()):
        days, values = list(points), list(points.values())
        if len(values) >= 3 and len(set(values)) > 1:
            for segment_number, (start, end) in enumerate(
                pairwise([0, *accumulate(optimal_segment_sizes(values))]), 1
            ):
                level = approx(np.mean(values[start:end]))
                expected.append(
                    (
                        *key,
                        segment_number,
                        days[start],
                        days[end - 1],
                        end - start,
                        level,
                    )
                )
    result_df = impact.series_change_points(spark, damaged_data)
    assert [dtype for _, dtype in result_df.dtypes[2:]] == [
        "int",
        "date",
        "date",
        "bigint",
        "double",
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_handles_ties_gaps_rescaling_and_degenerate_series(spark):
    step_with_midpoint = np.array([0] * 6 + [5] + [10] * 6)
    series = {
        "halfway": step_with_midpoint,
        "rescaled": 1e-3 * step_with_midpoint + 0.7,
        "huge": 1e307 * (3 * step_with_midpoint - 15),
        "gaps": [1, None, 1, 1, None, None, 9, 9, 9, 9, 1, 1, 1, 1, 1, 1],
        "three": [1, 5, 9],
        "two": [1, 2],
        "constant": [4] * 9,
    }
    actual = collect_segment_sizes(detect_level_segments(make_histories(spark, series)))
    assert actual == {
        "halfway": [6, 7],
        "rescaled": [6, 7],
        "huge": [6, 7],
        "gaps": [3, 4, 6],
        "three": [3],
    }


def test_breaks_ties_with_custom_min_size_and_penalty(spark):
    series = {
        str(n): [0, 1, *values]
        for n, values in enumerate(np.random.default_rng(0).integers(0, 3, (150, 12)))
    }
    expected = {
        name: optimal_segment_sizes([int(value) for value in values], 2, 0.25)
        for name, values in series.items()
    }
    assert (
        collect_segment_sizes(
            detect_level_segments(make_histories(spark, series), 2, 0.25)
        )
        == expected
    )


def test_handles_variable_length_series_in_one_batch(spark):
    rng = np.random.default_rng(1)
    series = {
        str(n): [0, 1, *(rng.integers(0, 3, n) + 4 * (np.arange(n) // 11 % 2))]
        for n in range(1, 70)
    }
    expected = {
        name: optimal_segment_sizes([int(value) for value in values])
        for name, values in series.items()
    }
    assert (
        collect_segment_sizes(
            detect_level_segments(make_histories(spark, series).coalesce(1))
        )
        == expected
    )


def test_empty_and_underflowing_series_have_no_segments(spark):
    series_df = make_histories(
        spark,
        {
            "blank": [None] * 4,
            "vanishing": [0, 5e-324, 0, 0],
            "plain": [1, 1, 1, 9, 9, 9],
        },
    )
    assert collect_segment_sizes(detect_level_segments(series_df.coalesce(1))) == {
        "plain": [3, 3]
    }
    assert detect_level_segments(series_df.where("metric = 'blank'")).collect() == []


def test_detection_runs_as_a_single_vectorized_udf(spark):
    plan = plan_of(
        detect_level_segments(make_histories(spark, {"plain": [1, 1, 1, 9, 9, 9]}))
    )
    assert plan.count("ArrowEvalPython") == 1
