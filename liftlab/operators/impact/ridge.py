"""Effect estimation using ridge regression on control series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from liftlab.functions.arrays import array_mean
from liftlab.functions.expressions import aliased_columns
from liftlab.kernels.regression import ridge_shift
from liftlab.operators.impact.controls import (
    ControlledStudies,
    compress_controls,
    with_controls,
    filter_complete_controls,
)


def estimate_ridge_effects(prepared: ControlledStudies) -> DataFrame:
    """Compare each valid request's post-period total with a ridge regression prediction from its controls.

    Only controls with no missing values are used. If there are none, the prediction falls back to the pre-period mean.
    """
    prepared = filter_complete_controls(prepared)
    shift = arrow_udf(ridge_shift, "double")("pre.value", "controls.vector")
    studies = with_controls(
        prepared, compress_controls(prepared.controls), ["vector"]
    ).withColumn("shift", shift)
    predicted = f"(post_days * {array_mean('pre.value')} + shift)"
    result_columns = aliased_columns(
        controls_used="offered",
        actual="actual",
        predicted=predicted,
        effect=f"actual - {predicted}",
    )
    return studies.select("request_id", *result_columns)
