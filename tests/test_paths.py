"""Tests for the posterior fit's query plan, joint sample paths and bands, using dense Gaussian conditioning as a reference."""

import numpy as np
import pyarrow.parquet as pq
from pytest import approx
from liftlab.plans import impact
from tests.brute_force import (
    DenseLocalLevel,
    read_all_series,
    slice_period,
    compute_simultaneous_band,
)
from tests.support import plan_of
from tests.test_local_level import POST, PRE


def test_fit_avoids_python_udfs_and_shuffles_only_to_group_series(spark, tiny_data):
    plan = plan_of(impact.impact_fit(spark, tiny_data))
    assert "Python" not in plan and "Arrow" not in plan and plan.count("Exchange") == 2


def test_bands_match_reference_sample_paths(spark, damaged_data, tmp_path):
    daily_pdf = (
        impact.impact_path_band(spark, damaged_data, output=str(tmp_path))
        .toPandas()
        .sort_values("day")
    )
    cumulative_pdf = (
        impact.impact_cumulative_band(spark, damaged_data).toPandas().sort_values("day")
    )
    assert spark.read.parquet(str(tmp_path / "paths")).count() == 500 * len(daily_pdf)
    assert len(daily_pdf) == impact.impact_forecast(spark, damaged_data).count()

    series, errors = read_all_series(damaged_data), []
    for key, daily_rows in daily_pdf.groupby(["app_id", "metric"]):
        cumulative_rows = cumulative_pdf.groupby(["app_id", "metric"]).get_group(key)
        post = slice_period(series[key], POST)
        paths = DenseLocalLevel(slice_period(series[key], PRE)).paths(
            POST.dates(), 40_000
        )
        assert list(daily_rows.actual.dropna()) == list(post.values())
        assert list(cumulative_rows.cum_actual) == approx(
            np.cumsum(list(post.values()))
        )
        for rows, reference_paths in (
            (daily_rows, paths),
            (cumulative_rows, paths[:, daily_rows.actual.notna()].cumsum(axis=1)),
        ):
            (lower, upper), actual = (
                compute_simultaneous_band(reference_paths),
                rows.iloc[:, 3],
            )
            errors += [
                *np.maximum(abs(rows.band_lower - lower), abs(rows.band_upper - upper))
                / (upper - lower)
            ]
            outside = ((actual < rows.band_lower) | (actual > rows.band_upper))[
                actual.notna()
            ]
            assert list(rows.outside.dropna()) == list(outside) and set(
                rows.left_band
            ) == {outside.any()}
    assert max(errors) < 0.1 and np.mean(errors) < 0.03


def test_written_paths_are_compact_and_match_band_coverage(spark, tiny_data, tmp_path):
    band_df = impact.impact_path_band(spark, tiny_data, output=str(tmp_path))
    joined_df = spark.read.parquet(str(tmp_path / "paths")).join(
        band_df, ["app_id", "metric", "day"]
    )
    out_of_band_df = (
        joined_df.where("value NOT BETWEEN band_lower AND band_upper")
        .select("app_id", "metric", "draw")
        .distinct()
    )
    assert (
        out_of_band_df.groupBy("app_id", "metric").count().toPandas()["count"].median()
        == 25
    )
    file_metadata = [
        pq.read_metadata(path) for path in (tmp_path / "paths").glob("*.parquet")
    ]
    value_chunks = [
        metadata.row_group(0).column(4)
        for metadata in file_metadata
        if metadata.num_rows
    ]
    assert value_chunks and all(
        chunk.total_compressed_size < 7.8 * chunk.num_values for chunk in value_chunks
    )
