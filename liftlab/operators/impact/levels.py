"""Local level model over full histories: Kalman level estimates and variance fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from liftlab.functions.arrays import array_has_variation
from liftlab.functions.expressions import aliased_columns
from liftlab.kernels.kalman import likeliest_variances, track_level
from liftlab.kernels.series import make_series_udf


def _keys(series: DataFrame) -> list[str]:
    return [column for column in series.columns if column != "history"]


def estimate_local_levels(series: DataFrame, step_ratio: float = 0.25) -> DataFrame:
    """Return the ``forecast``, ``filtered`` and ``smoothed`` level estimates for each day of each history.

    ``step_ratio`` is the daily process variance over the observation noise variance. Process variance also
    accumulates over missing days.
    """
    if step_ratio < 0:
        raise ValueError(f"a ratio of variances cannot be {step_ratio}")
    return_type = "array<struct<forecast: double, filtered: double, smoothed: double>>"
    with_levels = series.withColumn(
        "level",
        make_series_udf(track_level, return_type, step_ratio=step_ratio)("history"),
    )
    exploded = with_levels.select(
        *_keys(series), expr("inline(arrays_zip(history, level))")
    )
    return exploded.select(*_keys(series), "history.*", "level.*")


def fit_variances(series: DataFrame) -> DataFrame:
    """Fit ``step_var`` and ``noise_var`` by maximum likelihood for each non-constant history of at least three values."""
    fit_udf = make_series_udf(
        likeliest_variances,
        "struct<step_var: double, noise_var: double, log_likelihood: double>",
    )
    valid_series = series.filter(
        f"size(history) >= 3 AND {array_has_variation('history.value')}"
    )
    fitted = valid_series.withColumn("fit", fit_udf("history"))
    return fitted.select(
        *_keys(series), *aliased_columns(days="bigint(size(history))"), "fit.*"
    )
