"""Control selection for the structural model: candidate sampling and posterior inclusion probabilities.

1. If a study has too many controls to combine in one task, each control is filtered alongside the study's series, in
   blocks distributed across any number of tasks. Spark aggregates the resulting products (one row per control and grid
   cell) into an evidence score per control.
2. Candidates are sampled by that score. Each sampled control's prior odds are divided by its sampling probability,
   which keeps every model's mass unbiased (priority sampling: Duffield, Lund and Thorup, 2007). For short control
   lists, every sampling probability is 1.
3. Each candidate in turn branches the models into those that include it and those that do not. A study's thousands of
   models are weighted in the task that generated them, and only the per-control sums are emitted as rows.

A control may only be predictive in combination with another, so long lists are rescored against the residuals of trial
fits. The number of Spark jobs is therefore the same for a thousand controls as for a million.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftlab.functions.arrays import array_stddev, array_mean
from liftlab.functions.chance import uniform
from liftlab.functions.expressions import (
    columns_without_inlining,
    exprs,
    is_finite,
    literal,
    aliased_columns,
    over_clause,
    struct,
)
from liftlab.kernels.series import apply_batch_kernel, apply_row_kernel
from liftlab.kernels.structural import (
    NOISE_SCALE,
    NOISE_SHAPE,
    SLAB_SCALES,
    Study,
    single_products,
    weigh_controls,
)
from liftlab.operators.blocks import with_block
from liftlab.operators.impact.controls import ControlledStudies
from liftlab.operators.impact.studies import IS_OK
from liftlab.operators.skew import join_lookup, spread
from liftlab.scratch import checkpoint
from liftlab.settings import CONTROLS_PER_TASK

# A study's standardised pre-period values, zero-padded over the post-period, followed by the values of its `controls`.
SERIES_EXPR = (
    "concat(own, array_repeat(0D, int(post_days)), flatten(controls.standard))"
)
# Schema of the fit results for a study's candidate `apps`, and a filter for the candidates used by at least one model.
INCLUSION_SCHEMA = "inclusion array<double>, slope array<double>"
INCLUDED_CONTROLS_EXPR = (
    "filter(arrays_zip(apps, inclusion, slope), one -> one.inclusion > 0)"
)

# Prior expected number of relevant controls. The prior odds cap it at half of the available controls.
_EXPECTED_CONTROLS = 3
_PRIOR_LOG_ODDS = f"ln({_EXPECTED_CONTROLS} / greatest(offered - {_EXPECTED_CONTROLS}, {_EXPECTED_CONTROLS}))"
_TRIAL_FITS = 2
_CONTROL_KEY = ["request_id", "app_id"]
_REQUEST_WINDOW = over_clause(["request_id"])


def _log_likelihood_expr(sum_of_squares: str) -> str:
    return f"-shape * ln({literal(NOISE_SCALE)} + ({sum_of_squares}) / 2)"


def standardise_studies(prepared: ControlledStudies) -> DataFrame:
    """Return valid studies with ``days``, standardised pre-period values (``own``) and a control count (``offered``).

    ``own`` is null if the values are too large or too small to standardise.
    """
    control_counts = prepared.controls.groupBy("request_id").count()
    derived_columns = exprs(
        offered="coalesce(count, 0)",
        days="transform(concat(pre.day, post.day), day -> double(unix_date(day)))",
        own=f"if({is_finite('deviation')} AND deviation > 0, transform(pre, x -> (x.value - mean) / deviation), NULL)",
        shape=f"{literal(NOISE_SHAPE)} + (pre_days - 1) / 2",
    )
    return checkpoint(
        prepared.studies.filter(IS_OK)
        .join(control_counts, "request_id", "left")
        .select("*", columns_without_inlining(mean=array_mean("pre.value")))
        .select(
            "*", columns_without_inlining(deviation=array_stddev("pre.value", "mean"))
        )
        .withColumns(derived_columns)
    )


def _score_controls(studies: DataFrame, controls: DataFrame) -> DataFrame:
    """Score each control by its approximate posterior log odds of inclusion (``appeal``), given no other controls."""
    block_key = ["request_id", "block"]
    block_size = CONTROLS_PER_TASK.of(controls.sparkSession)
    blocks = with_block(controls, "request_id", ["app_id"], block_size)
    blocks = (
        spread(blocks, *block_key)
        .groupBy(*block_key)
        .agg(*aliased_columns(controls="collect_list(struct(app_id, standard))"))
    )
    replicated_studies = studies.withColumns(
        exprs(block=f"explode(sequence(0, (offered - 1) DIV {block_size}))")
    )
    tasks = blocks.join(replicated_studies.hint("merge"), block_key).withColumns(
        exprs(series=SERIES_EXPR, apps="controls.app_id")
    )
    output_schema = "app_id bigint, log_determinant double, own_squares double, squares double, shared double"
    products = apply_row_kernel(
        tasks, single_products, output_schema, keep=["request_id", "shape", "offered"]
    )

    def log_evidence_expr(slab: str) -> str:
        residual_squares = f"own_squares - shared * shared / (squares + 1 / {slab})"
        return (
            f"{_log_likelihood_expr(residual_squares)} - ln(1 + {slab} * squares) / 2"
        )

    max_log_evidence = f"max(greatest({', '.join(log_evidence_expr(literal(slab)) for slab in SLAB_SCALES)}) - log_determinant / 2)"
    score = f"{_PRIOR_LOG_ODDS} + {max_log_evidence} - max({_log_likelihood_expr('own_squares')} - log_determinant / 2)"
    return (
        products.groupBy(*_CONTROL_KEY, "offered")
        .agg(*aliased_columns(appeal=score))
        .drop("offered")
    )


def _sample_controls(
    scores: DataFrame, controls: DataFrame, sample_size: int
) -> DataFrame:
    """Priority-sample ``sample_size`` controls per request, adding ``boost``, the log inverse sampling probability.

    ``remoteness`` is overwritten with the negated score, which is the more informative ranking.
    """
    priority_window = over_clause(["request_id"], "priority DESC, app_id")
    threshold = f"max(if(place > {sample_size}, priority, NULL)) {_REQUEST_WINDOW}"
    return (
        scores.withColumns(exprs(priority=f"appeal - ln({uniform('app_id')})"))
        .withColumns(exprs(place=f"row_number() {priority_window}"))
        .filter(f"place <= {sample_size + 1}")
        .withColumns(exprs(boost=f"greatest({threshold} - appeal, 0)"))
        .filter(f"place <= {sample_size}")
        .select(*_CONTROL_KEY, "boost", *aliased_columns(remoteness="-appeal"))
        .join(controls.drop("remoteness"), _CONTROL_KEY)
    )


def _rank_candidates(candidates: DataFrame) -> DataFrame:
    """Rank each request's candidates, best first. The rank (``number``) sets the order in which models branch."""
    rank_column = aliased_columns(
        number=f"row_number() {over_clause(['request_id'], 'remoteness, app_id')}"
    )
    return checkpoint(
        candidates.select(*_CONTROL_KEY, *rank_column, "boost", "standard")
    )


def with_candidates(studies: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add each study's candidates from :func:`select_candidate_controls` as a ``controls`` array, plus ``series``."""
    controls_agg = aliased_columns(
        controls=f"sort_array(collect_list({struct('number', 'app_id', 'boost', 'standard')}))"
    )
    candidate_lists = (
        spread(candidates, "request_id").groupBy("request_id").agg(*controls_agg)
    )
    joined = spread(studies.filter("own IS NOT NULL"), "request_id").join(
        candidate_lists.hint("merge"), "request_id", "left"
    )
    return joined.withColumns(
        exprs(controls="coalesce(controls, array())")
    ).withColumns(exprs(series=SERIES_EXPR))


def with_priors(
    studies: DataFrame, candidates: DataFrame, max_models: int
) -> DataFrame:
    """Extend :func:`with_candidates` with candidate ``apps``, their prior ``log_odds`` and the model limit ``room``."""
    log_odds = f"transform(controls.boost, boost -> {_PRIOR_LOG_ODDS} + boost)"
    kernel_inputs = exprs(
        apps="controls.app_id", log_odds=log_odds, room=f"{max_models}L"
    )
    return with_candidates(studies, candidates).withColumns(kernel_inputs)


def inclusion(tasks: DataFrame) -> DataFrame:
    """Return the ``inclusion`` probability and mean ``slope`` of each candidate used by at least one model.

    ``tasks`` is the output of :func:`with_priors`.
    """
    fits = apply_batch_kernel(
        tasks,
        weigh_controls,
        Study._fields,
        INCLUSION_SCHEMA,
        keep=["request_id", "apps"],
    )
    return fits.selectExpr(
        "request_id", f"inline({INCLUDED_CONTROLS_EXPR}) AS (app_id, inclusion, slope)"
    )


def _residualise_studies(studies: DataFrame, included_controls: DataFrame) -> DataFrame:
    """Subtract the fitted contribution of ``included_controls`` from each study's ``own`` values."""
    contributions = included_controls.selectExpr(
        "request_id", "slope", "posexplode(standard)"
    ).groupBy("request_id", "pos")
    contributions = contributions.agg(
        *aliased_columns(part="coalesce(sum(slope * col), 0)")
    )
    explained = contributions.groupBy("request_id").agg(
        *aliased_columns(explained="map_from_entries(collect_list(struct(pos, part)))")
    )
    return studies.join(explained, "request_id").withColumns(
        exprs(own="transform(own, (x, at) -> x - explained[at])")
    )


def select_candidate_controls(
    studies: DataFrame, controls: DataFrame, max_candidates: int, max_models: int
) -> DataFrame:
    """Select up to ``max_candidates`` controls per study from which to build its models."""
    large_studies, zero_boost = studies.filter(f"offered > {max_candidates}"), exprs(
        boost="0D"
    )
    if large_studies.isEmpty():
        return _rank_candidates(controls.withColumns(zero_boost))
    to_sample, to_keep = (
        join_lookup(controls, large_studies.select("request_id"), ["request_id"], how)
        for how in ("semi", "anti")
    )
    large_studies = large_studies.filter("own IS NOT NULL")
    scores = checkpoint(_score_controls(large_studies, to_sample))
    for _ in range(_TRIAL_FITS):
        trial_candidates = _rank_candidates(
            _sample_controls(scores, to_sample, max_candidates)
        )
        included = checkpoint(
            inclusion(with_priors(large_studies, trial_candidates, max_models)).join(
                trial_candidates, _CONTROL_KEY
            )
        )
        trial_scores = included.select(
            *_CONTROL_KEY,
            *aliased_columns(appeal="ln(inclusion / (1.001 - inclusion))"),
        )
        all_scores = scores.union(trial_scores).union(
            _score_controls(_residualise_studies(large_studies, included), to_sample)
        )
        scores = checkpoint(
            all_scores.groupBy(*_CONTROL_KEY).agg(
                *aliased_columns(appeal="max(appeal)")
            )
        )
    return _rank_candidates(
        _sample_controls(scores, to_sample, max_candidates).unionByName(
            to_keep.withColumns(zero_boost)
        )
    )
