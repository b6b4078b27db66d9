"""Whether behaviour gives a user's group away. Under a fair split, a classifier finds nothing to learn.

Every other group, as the ``rival``, is set against a base group in a ridge-penalised logistic regression. Users with
equal behaviour become one weighted row, and one aggregation per Newton step serves all the rivals' models.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from liftlab.functions.actions import CTR
from liftlab.functions.expressions import exprs, literal, aliased_columns, sum_columns
from liftlab.functions.moments import has_variation
from liftlab.operators.metrics.daily import user_days
from liftlab.operators.newton import ObjectiveEvaluation, maximise
from liftlab.operators.skew import join_lookup
from liftlab.periods import Period
from liftlab.scratch import checkpoint
from liftlab.sources.event_log import filter_by_groups, filter_user_events

_FEATURES = {"ctr": CTR, "views": "ln(views)", "days": "double(days)"}
# The intercept comes first, and is the one term without a penalty.
_TERMS = ("1", *_FEATURES)
_PENALTY_MASK = np.array([term in _FEATURES for term in _TERMS], dtype=float)
_RESULT_SCHEMA = "exp_group int, users bigint, w_ctr double, w_views double, w_days double, deviance_gain double"


def _count_users_by_features(events: DataFrame, period: Period) -> DataFrame:
    """How many viewing ``users`` of each group show each combination of the features."""
    days = user_days(
        filter_by_groups(filter_user_events(events, period)), by=["exp_group"]
    )
    users = days.groupBy("exp_group", "user_id").agg(
        *sum_columns("likes", "views"), *aliased_columns(days="count(*)")
    )
    kinds = (
        users.filter("views > 0")
        .groupBy("exp_group", "likes", "views", "days")
        .agg(*aliased_columns(users="count(*)"))
    )
    return kinds.select("exp_group", "users", *aliased_columns(**_FEATURES))


def _build_training_examples(
    behaviours: DataFrame, base_group: int, rivals: Sequence[int]
) -> DataFrame:
    """Each rival's training rows, its own with ``label`` 1 and the base group's with 0, standardised over both."""
    trains = (
        f"explode(if(exp_group = {base_group}, {literal(rivals)}, array(exp_group)))"
    )
    rows = behaviours.withColumns(
        exprs(rival=trains, label=f"int(exp_group != {base_group})")
    )

    scales = {}
    for name in _FEATURES:
        mean = f"sum(users * {name}) / sum(users)"
        variance = f"(sum(users * {name} * {name}) - sum(users) * pow({mean}, 2)) / (sum(users) - 1)"
        scales |= {
            f"mean_{name}": mean,
            f"sd_{name}": f"if({has_variation(name)}, sqrt({variance}), NULL)",
        }
    scaled = join_lookup(
        rows, rows.groupBy("rival").agg(*aliased_columns(**scales)), ["rival"]
    )
    standard = {
        name: f"coalesce(try_divide({name} - mean_{name}, sd_{name}), 0)"
        for name in _FEATURES
    }
    return scaled.select("rival", "users", "label", *aliased_columns(**standard))


def _group_lookup_expr(rivals: Sequence[int], figures: np.ndarray) -> str:
    """The entry of ``figures`` that belongs to a row's rival."""
    return f"map_from_arrays({literal(rivals)}, {literal(figures)})[rival]"


def _l2_penalty(weights: np.ndarray) -> np.ndarray:
    return weights**2 @ _PENALTY_MASK / 2


def _penalised_log_likelihood(
    examples: DataFrame, rivals: Sequence[int], weights: np.ndarray
) -> ObjectiveEvaluation:
    def summed(terms: Sequence[str]) -> str:
        return "array(" + ", ".join(f"sum(users * {term})" for term in terms) + ")"

    totals = aliased_columns(
        value="sum(users * (label * score - greatest(score, 0) - log1p(exp(-abs(score)))))",
        gradient=summed([f"(label - chance) * {term}" for term in _TERMS]),
        hessian=summed(
            [
                f"chance * (chance - 1) * {row} * {column}"
                for row in _TERMS
                for column in _TERMS
            ]
        ),
    )
    models = (
        examples.withColumns(exprs(weights=_group_lookup_expr(rivals, weights)))
        .withColumns(
            exprs(
                score=" + ".join(
                    f"weights[{place}] * {term}" for place, term in enumerate(_TERMS)
                )
            )
        )
        .withColumns(exprs(chance="1 / (1 + exp(-score))"))
        .groupBy("rival")
        .agg(*totals)
    )
    _, value, gradient, hessian = map(np.array, zip(*sorted(models.collect())))
    return ObjectiveEvaluation(
        value - _l2_penalty(weights),
        gradient - _PENALTY_MASK * weights,
        hessian.reshape(len(rivals), len(_TERMS), len(_TERMS)) - np.diag(_PENALTY_MASK),
    )


def compute_group_predictability(
    events: DataFrame, period: Period, base_group: int
) -> DataFrame:
    """Per other group: the weights of standardised rate, log views and active days, and the deviance they gain.

    Under a fair split the gain is about chi-square distributed with three degrees of freedom, so rarely above 8.
    """
    behaviours = checkpoint(_count_users_by_features(events, period))
    groups = sorted(
        group for (group,) in behaviours.select("exp_group").distinct().collect()
    )
    rivals = [group for group in groups if group != base_group]
    if base_group not in groups or not rivals:
        return events.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    examples = checkpoint(_build_training_examples(behaviours, base_group, rivals))
    weights, values = maximise(
        partial(_penalised_log_likelihood, examples, rivals),
        np.zeros((len(rivals), len(_TERMS))),
    )

    sizes = examples.groupBy("rival").agg(
        *sum_columns("users"), *aliased_columns(own="sum(users * label)")
    )
    by_size_alone = "(own * ln(own / users) + (users - own) * ln(1 - own / users))"
    fitted = {
        f"w_{name}": _group_lookup_expr(rivals, weights[:, _TERMS.index(name)])
        for name in _FEATURES
    }
    gain = f"2 * ({_group_lookup_expr(rivals, values + _l2_penalty(weights))} - {by_size_alone})"
    return sizes.select(
        *aliased_columns(exp_group="rival", users="users", **fitted, deviance_gain=gain)
    )
