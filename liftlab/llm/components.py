"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is one aggregation and one join. The edge count never grows, and a chain converges in logarithmically many
steps. The edges of a large component concentrate on a few nodes, so joins are salted once a node's degree is too high
for one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from liftlab.functions.expressions import aliased_columns, explode_rows
from liftlab.operators.skew import salted_join
from liftlab.scratch import checkpoint
from liftlab.settings import ROWS_PER_TASK

_Join = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def _plain_join(
    links: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    return links.join(lookup, keys, how)


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(*aliased_columns(lowest="min(parent)"))


def _large_star(links: DataFrame, join_fn: _Join) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents_df = _get_min_parents(links).withColumnRenamed("node", "parent")
    return join_fn(links, grandparents_df, ["parent"], "left").select(
        "node", *aliased_columns(parent="coalesce(lowest, parent)")
    )


def _small_star(links: DataFrame, join_fn: _Join) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    relinked_cols = aliased_columns(
        node="if(parent = lowest, node, parent)", parent="lowest"
    )
    return (
        join_fn(links, _get_min_parents(links), ["node"], "inner")
        .select(*relinked_cols)
        .distinct()
    )


def _get_graph_stats(links: DataFrame) -> tuple[bool, int]:
    """Return whether the graph has converged to stars, and the maximum node degree.

    The graph has converged when no node has two parents, or both a parent and a child.
    """
    endpoints_df = links.select(
        explode_rows(
            [{"end": "node", "below": "true"}, {"end": "parent", "below": "false"}]
        )
    )
    node_stats_df = endpoints_df.groupBy("end").agg(
        *aliased_columns(
            ties="count_if(below) + int(bool_or(NOT below))", degree="count(*)"
        )
    )
    [(has_converged, max_degree)] = node_stats_df.selectExpr(
        "count_if(ties > 1) = 0", "coalesce(max(degree), 0)"
    ).collect()
    return has_converged, max_degree


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given edges between ``a`` and ``b``.

    Roots do not get a row of their own.
    """
    links = checkpoint(
        edges_df.filter("a != b")
        .select(*aliased_columns(node="greatest(a, b)", parent="least(a, b)"))
        .distinct()
    )
    while True:
        has_converged, max_degree = _get_graph_stats(links)
        if has_converged:
            return links.withColumnRenamed("parent", "root")
        join_fn = (
            salted_join
            if max_degree > ROWS_PER_TASK.of(links.sparkSession)
            else _plain_join
        )
        links = checkpoint(_small_star(_large_star(links, join_fn), join_fn))
