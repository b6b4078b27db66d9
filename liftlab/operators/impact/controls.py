"""Control series for impact requests: the same metric in the comparison apps that each request lists.

Controls are looked up per request, aligned to the study's days, filtered and standardised in Spark. One app can be a
control for many requests and one request can list many apps, so joins are salted to handle skew, and long control
lists are compressed in parallel before being collected into one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode

from liftlab.functions.arrays import (
    array_stddev,
    array_mean,
    array_sum,
    array_has_variation,
)
from liftlab.functions.expressions import (
    columns_without_inlining,
    exprs,
    is_finite,
    aliased_columns,
    struct,
)
from liftlab.kernels.regression import equivalent_controls
from liftlab.operators.impact.studies import (
    IS_OK,
    build_request_studies,
    collect_series_histories,
)
from liftlab.operators.skew import join_lookup, salted_join, spread
from liftlab.scratch import checkpoint
from liftlab.settings import CONTROLS_PER_TASK
from liftlab.sources.readings import SERIES_KEYS


class ControlledStudies(NamedTuple):
    """One study per request, and one row per valid control of each valid study.

    ``standard`` holds a control's values for the study's ``pre_days`` followed by its post-period days, standardised
    on the pre-period and null where missing. ``remoteness`` is a distance score: the more strongly the control's
    daily differences correlate with the study's, the lower it is.
    """

    studies: DataFrame
    controls: DataFrame


def _changes(array_expr: str) -> str:
    """Return a SQL expression for an array's first differences, with 0 where either value is missing."""
    return f"zip_with({array_expr}, slice({array_expr}, 2, size({array_expr})), (one, next) -> coalesce(next - one, 0))"


def _align_controls(candidates: DataFrame) -> DataFrame:
    """Align each ``history`` to the study's ``days``, then filter, standardise and score it against ``own`` (the target)."""
    lookup_expr = "transform(days, day -> try_element_at(known, day))"
    aligned_values = (
        f"transform(array(map_from_entries(history)), known -> {lookup_expr})[0]"
    )
    period_slices = {
        "early": "slice(values, 1, size(own))",
        "late": "slice(values, size(own) + 1, size(days))",
    }
    dot_product = array_sum(
        f"zip_with(changes, {_changes('own')}, (change, other) -> change * other)"
    )
    output_cols = aliased_columns(
        pre_days="size(own)",
        standard="transform(values, x -> (x - mean) / deviation)",
        remoteness=f"coalesce(try_divide(-abs({dot_product}), sqrt({array_sum('changes', 'x * x')})), 0)",
    )
    return (
        candidates.select("*", columns_without_inlining(values=aligned_values))
        .withColumns(
            exprs(
                **{
                    name: f"array_compact({slice_expr})"
                    for name, slice_expr in period_slices.items()
                }
            )
        )
        .filter(
            f"2 * size(early) >= size(own) AND 2 * size(late) >= size(days) - size(own) AND {array_has_variation('early')}"
        )
        .withColumns(
            exprs(mean=array_mean("early"), changes=_changes(period_slices["early"]))
        )
        .select(
            "*",
            columns_without_inlining(
                deviation=f"nullif({array_stddev('early', 'mean')}, 0)"
            ),
        )
        .filter(is_finite("deviation"))
        .select("request_id", "app_id", *output_cols)
    )


def filter_complete_controls(prepared: ControlledStudies) -> ControlledStudies:
    """Keep controls with no missing days, each as a ``vector`` of its pre-period values followed by its post-period sum."""
    post_sum = array_sum("slice(standard, pre_days + 1, size(standard))")
    complete_controls = prepared.controls.filter("forall(standard, x -> x IS NOT NULL)")
    vector_cols = aliased_columns(
        vector=f"array_append(slice(standard, 1, pre_days), {post_sum})"
    )
    return prepared._replace(
        controls=complete_controls.select("request_id", "app_id", *vector_cols)
    )


def prepare_controlled_studies(
    requests: DataFrame, listed_controls: DataFrame, readings: DataFrame
) -> ControlledStudies:
    """Build each request's study and its aligned controls.

    A valid control is a different app that varies before the launch and covers at least half the study's days in each period.
    """
    targets = requests.selectExpr("request_id", "app_id AS own_app", "metric")
    control_keys = salted_join(
        listed_controls.select("request_id", "app_id"), targets, ["request_id"]
    )
    control_keys = checkpoint(
        spread(
            control_keys.filter("app_id != own_app")
            .select("request_id", *SERIES_KEYS)
            .distinct()
        )
    )
    series = checkpoint(
        collect_series_histories(
            readings,
            requests.select(*SERIES_KEYS).union(control_keys.select(*SERIES_KEYS)),
        )
    )
    studies = checkpoint(build_request_studies(requests, series).drop(*SERIES_KEYS))

    target_series = studies.filter(IS_OK).selectExpr(
        "request_id", "concat(pre.day, post.day) AS days", "pre.value AS own"
    )
    candidates = salted_join(
        salted_join(control_keys, series, SERIES_KEYS), target_series, ["request_id"]
    )
    return ControlledStudies(studies, checkpoint(_align_controls(candidates)))


def compress_controls(controls: DataFrame) -> DataFrame:
    """Compress oversized control lists, block by block, into fewer ``vector`` rows that give the same regression fit.

    Each pass reduces a long list to about a quarter of its size, so a million controls take about seven passes.
    """
    block_size = f"greatest({CONTROLS_PER_TASK.of(controls.sparkSession)}, 4 * max(size(vector)))"
    compress_udf = arrow_udf(equivalent_controls, "array<array<double>>")
    controls = controls.selectExpr("request_id", "app_id AS tag", "vector")
    while True:
        oversized = (
            controls.groupBy("request_id")
            .agg(*aliased_columns(blocks=f"ceil(count(*) / {block_size})"))
            .filter("blocks > 1")
        )
        if oversized.isEmpty():
            return controls.drop("tag")
        with_block_counts = join_lookup(controls, oversized, ["request_id"], "left")
        blocks = with_block_counts.filter("blocks > 1").groupBy(
            "request_id", *aliased_columns(block="pmod(xxhash64(tag), blocks)")
        )
        compressed = blocks.agg(
            *aliased_columns(vectors="collect_list(vector)")
        ).select("*", posexplode(compress_udf("vectors")))
        compressed = compressed.selectExpr(
            "request_id", "xxhash64(block, pos) AS tag", "col AS vector"
        )
        controls = checkpoint(
            with_block_counts.filter("blocks IS NULL")
            .drop("blocks")
            .unionByName(compressed)
        )


def with_controls(
    prepared: ControlledStudies, reduced_controls: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the valid studies with their ``reduced_controls`` and the control count before reduction as ``offered``.

    The reduced rows are collected into ``controls``, a sorted array of structs of ``fields``, or null if there are none.
    """
    collect_aggs = aliased_columns(
        controls=f"sort_array(collect_list({struct(*fields)}))"
    )
    control_lists = (
        spread(reduced_controls, "request_id").groupBy("request_id").agg(*collect_aggs)
    )
    studies = spread(prepared.studies.filter(IS_OK), "request_id").join(
        control_lists, "request_id", "left"
    )
    with_counts = studies.join(
        prepared.controls.groupBy("request_id").count(), "request_id", "left"
    )
    return with_counts.select(
        *studies.columns, *aliased_columns(offered="coalesce(count, 0)")
    )
