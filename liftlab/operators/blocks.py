"""Split populations of any size into blocks that fit in a single task, for repeated sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlab.functions.expressions import exprs, aliased_columns
from liftlab.kernels.draws import DRAW_ALLOCATION_SCHEMA, Kernel, draw
from liftlab.operators.skew import join_lookup, spread
from liftlab.settings import BLOCK_ROWS

_BLOCK_KEY = ["population", "block"]
_WORK_ORDER_KEY = ["population", "seed"]


def _crowded(df: DataFrame, key: str, block_size: int) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(*aliased_columns(blocks=f"ceil(count(*) / {block_size})"))
        .filter("blocks > 1")
    )


def with_block(
    df: DataFrame, key: str, id_columns: Sequence[str], block_size: int
) -> DataFrame:
    """Add ``block``, which hashes each key's rows into ``blocks`` buckets of about ``block_size``, safe to collect.

    ``id_columns`` uniquely identify a row within a key. A key with at most ``block_size`` rows is not split.
    """
    with_block_counts = join_lookup(
        df, _crowded(df, key, block_size), [key], "left"
    ).withColumns(exprs(blocks="coalesce(blocks, 1)"))
    return with_block_counts.withColumns(
        exprs(block=f"pmod(xxhash64({', '.join(id_columns)}), blocks)")
    )


def batch_iterations(
    work_orders: DataFrame,
    iterations: int,
    batch_size: str,
    seed: int,
    seed_columns: Sequence[str],
) -> DataFrame:
    """Split each work order's iterations into batches, each with an ``iterations`` array and its own ``seed``.

    The batch seed is derived from the order's ``seed_columns``, so draws are reproducible on any cluster.
    """
    batches = work_orders.withColumns(
        exprs(first=f"explode(sequence(1L, {iterations}L, bigint({batch_size})))")
    )
    iteration_range = f"sequence(first, least(first + {batch_size} - 1, {iterations}))"
    return batches.withColumns(
        exprs(
            iterations=iteration_range,
            seed=f"xxhash64({seed}, {', '.join(seed_columns)}, first)",
        )
    )


def _build_single_block_tasks(
    df: DataFrame, work_orders: DataFrame, member_expr: str
) -> DataFrame:
    member_arrays = df.groupBy("population").agg(
        *aliased_columns(members=f"sort_array(collect_list({member_expr}))")
    )
    return spread(work_orders.join(member_arrays, "population")).withColumns(
        exprs(draws="array_repeat(size, size(iterations))")
    )


def _allocate_draws_to_blocks(
    df: DataFrame, work_orders: DataFrame, split_kernel: Kernel, weight: str
) -> DataFrame:
    """Return one row per work order and sampled block, listing only the ``iterations`` that draw from that block."""
    block_weights = df.groupBy(*_BLOCK_KEY).agg(
        *aliased_columns(weight=f"sum({weight})")
    )
    layouts = block_weights.groupBy("population").agg(
        *aliased_columns(members="sort_array(collect_list(struct(block, weight)))")
    )
    allocations = draw(
        spread(work_orders.join(layouts, "population")),
        split_kernel,
        DRAW_ALLOCATION_SCHEMA,
        keep=_WORK_ORDER_KEY,
    )
    block_draws = allocations.groupBy(*_WORK_ORDER_KEY, "block").agg(
        *aliased_columns(shares="sort_array(collect_list(struct(iteration, draws)))")
    )
    task_columns = exprs(
        iterations="shares.iteration",
        draws="shares.draws",
        seed="xxhash64(seed, block)",
    )
    return (
        block_draws.join(work_orders.drop("iterations"), _WORK_ORDER_KEY)
        .withColumns(task_columns)
        .drop("shares")
    )


def build_block_tasks(
    df: DataFrame,
    work_orders: DataFrame,
    id_columns: Sequence[str],
    member_expr: str,
    split_kernel: Kernel,
    weight: str = "1",
) -> DataFrame:
    """Build one task row per work order and block that it samples from.

    Both inputs need a ``population`` column. ``work_orders`` comes from :func:`batch_iterations` and also needs the
    sample ``size``. ``df``, whose rows are identified by ``id_columns``, is read more than once. If a population spans
    several blocks, ``split_kernel`` allocates each sample across them once, based on their total ``weight``, so adding
    blocks never increases the number of draws.

    The result has the work order's columns, a per-task ``seed``, the number of ``draws`` in each of its ``iterations``,
    and ``members``: an array of ``member_expr`` over the block's rows, sorted to be independent of input order.
    """
    block_size = BLOCK_ROWS.of(df.sparkSession)
    if _crowded(df, "population", block_size).isEmpty():
        return _build_single_block_tasks(df, work_orders, member_expr)
    df = with_block(df, "population", id_columns, block_size)
    multi_block_df = df.filter("blocks > 1")
    member_arrays = multi_block_df.groupBy(*_BLOCK_KEY).agg(
        *aliased_columns(members=f"sort_array(collect_list({member_expr}))")
    )
    single_block_tasks = _build_single_block_tasks(
        df.filter("blocks = 1"), work_orders, member_expr
    )
    return single_block_tasks.unionByName(
        _allocate_draws_to_blocks(multi_block_df, work_orders, split_kernel, weight)
        .join(member_arrays, _BLOCK_KEY)
        .drop("block")
    )
