"""Effect estimation using a Bayesian structural model with a stochastic trend, weekly seasonality and controls."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from liftlab.functions.arrays import array_sum
from liftlab.functions.expressions import exprs, aliased_columns, struct
from liftlab.kernels.series import apply_batch_kernel
from liftlab.kernels.structural import Study, predict_targets
from liftlab.operators.impact import selection
from liftlab.operators.impact.controls import ControlledStudies
from liftlab.operators.impact.studies import (
    EFFECT_EXPRS,
    IS_OK,
    PREDICTION,
    explode_daily_effects,
)


@dataclass(frozen=True)
class StructuralConfig:
    """Settings for the structural model. Intervals have a credible level of ``1 - alpha``.

    ``models`` and ``candidates`` limit how many models and candidate controls approximate the posterior. They only
    affect accuracy: every control is considered, however many there are. The defaults are exact for up to five controls.
    """

    models: int = 3200
    alpha: float = 0.05
    candidates: int = 256

    def __post_init__(self):
        if not (self.models > 0 and self.candidates > 0 and 0 < self.alpha < 1):
            raise ValueError(
                f"{self} needs positive numbers of models and candidates, and an alpha between 0 and 1"
            )


def _build_fit_tasks(
    studies: DataFrame, controls: DataFrame, config: StructuralConfig
) -> DataFrame:
    """Build one row per standardised study with all the inputs needed to fit it."""
    candidates = selection.select_candidate_controls(
        studies, controls, config.candidates, config.models
    )
    return selection.with_priors(studies, candidates, config.models)


def _predict_counterfactuals(
    tasks: DataFrame, targets: str, alpha: float, *extra_columns: str
) -> DataFrame:
    """Return one row per study with control inclusion probabilities and a prediction per target in ``totals``.

    ``targets`` indexes into the post-period's daily values followed by its cumulative sums, and must end with the
    post-period total. ``tail`` is the tail probability for that last target.
    """
    observed = array_sum("post", "(x.value - mean) / deviation")
    tasks = tasks.withColumns(exprs(targets=targets, observed=observed))
    output_schema = f"{selection.INCLUSION_SCHEMA}, centre array<double>, lower array<double>, upper array<double>, tail double"
    passthrough_columns = [
        "request_id",
        "post_days",
        "mean",
        "deviation",
        "targets",
        *extra_columns,
    ]
    unstandardise = (
        "mean * greatest(target - post_days + 1, 1) + deviation * {}[at]".format
    )
    total = struct(
        mean=unstandardise("centre"),
        lower=unstandardise("lower"),
        upper=unstandardise("upper"),
    )
    totals = exprs(totals=f"transform(targets, (target, at) -> {total})")
    input_columns = ["targets", "observed", *Study._fields]
    return apply_batch_kernel(
        tasks,
        predict_targets,
        input_columns,
        output_schema,
        passthrough_columns,
        alpha=alpha,
    ).withColumns(totals)


def estimate_structural_effects(
    prepared: ControlledStudies, config: StructuralConfig = StructuralConfig()
) -> DataFrame:
    """Return one row per request with its status and, if valid, its effect, interval and control selection summary.

    ``controls_selected`` counts the controls with an inclusion probability above 0.5. ``top_control`` is the control
    with the highest inclusion probability, and ``top_inclusion`` is that probability.
    """
    studies = selection.standardise_studies(prepared)
    fits = _predict_counterfactuals(
        _build_fit_tasks(studies, prepared.controls, config),
        "array(2 * post_days - 1)",
        config.alpha,
        "apps",
    )
    # Round first so that floating-point error does not break ties between controls with probabilities close to 1.
    sort_key = struct(
        rounded="round(one.inclusion, 9)", app_id="one.apps", inclusion="one.inclusion"
    )
    selection_columns = aliased_columns(
        selected="bigint(size(filter(inclusion, one -> one > 0.5)))",
        top=f"array_max(transform({selection.INCLUDED_CONTROLS_EXPR}, one -> {sort_key}))",
    )
    fits = fits.select(
        "request_id", "tail", *aliased_columns(total="totals[0]"), *selection_columns
    )
    result_columns = aliased_columns(
        controls_offered="offered",
        controls_selected="coalesce(selected, 0)",
        top_control="top.app_id",
        top_inclusion="top.inclusion",
        actual="actual",
        **PREDICTION,
        **EFFECT_EXPRS,
        p_value="tail",
    )
    estimates = studies.join(fits.hint("merge"), "request_id", "left")
    estimates = estimates.select(
        "request_id", "status", "pre_days", "post_days", *result_columns
    )
    invalid_studies = prepared.studies.filter(f"NOT {IS_OK}").select(
        "request_id", "status"
    )
    return estimates.unionByName(invalid_studies, allowMissingColumns=True)


def estimate_structural_daily_effects(
    prepared: ControlledStudies, config: StructuralConfig = StructuralConfig()
) -> DataFrame:
    """Return the prediction, effect and cumulative effect for each valid request and observed post-period day."""
    tasks = _build_fit_tasks(
        selection.standardise_studies(prepared), prepared.controls, config
    )
    daily_and_cumulative = exprs(
        total="slice(totals, 1, size(post))",
        so_far="slice(totals, size(post) + 1, size(post))",
    )
    predictions = _predict_counterfactuals(
        tasks, "sequence(0, 2 * post_days - 1)", config.alpha, "post"
    ).withColumns(daily_and_cumulative)
    return explode_daily_effects(predictions, ["request_id"]).drop(
        "predicted_lower", "predicted_upper"
    )


def compute_inclusion_probabilities(
    prepared: ControlledStudies, config: StructuralConfig = StructuralConfig()
) -> DataFrame:
    """Return the posterior inclusion probability for each request and valid control."""
    all_controls = prepared.controls.select("request_id", "app_id")
    included = selection.inclusion(
        _build_fit_tasks(
            selection.standardise_studies(prepared), prepared.controls, config
        )
    ).drop("slope")
    probabilities = all_controls.join(
        included.hint("merge"), ["request_id", "app_id"], "left"
    )
    return probabilities.withColumns(exprs(inclusion="coalesce(inclusion, 0)"))
