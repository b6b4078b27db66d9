"""Exact-size random sampling of users from each group."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftlab.functions.expressions import exprs, is_in, literal
from liftlab.operators.ordered import number_rows_by_hash
from liftlab.scratch import checkpoint

DEFAULT_SAMPLE_SIZE = 500


def sample_users(
    df: DataFrame, groups: Sequence[object], size: int | None = None, seed: int = 42
) -> DataFrame:
    """Sample ``size`` distinct users per group, adding their rank as ``position`` and the group size as ``group_users``.

    ``size`` defaults to 500, capped at half the smallest group. A size larger than any one group raises
    ``ValueError``. Users are ranked by a seeded hash of their id, so the result does not depend on input order.
    Ranking is distributed across tasks, so a sample can be as large as its group.
    """
    df = checkpoint(df.filter(is_in("exp_group", groups)))
    group_sizes = dict.fromkeys(groups, 0) | dict(
        df.groupBy("exp_group").count().collect()
    )
    smallest_group = min(group_sizes, key=group_sizes.get)
    if size is None:
        size = min(DEFAULT_SAMPLE_SIZE, group_sizes[smallest_group] // 2)
    if not 0 <= size <= group_sizes[smallest_group]:
        raise ValueError(
            f"cannot draw {size} users from group {smallest_group}, which has {group_sizes[smallest_group]}"
        )

    sampling_cols = exprs(
        ticket=f"xxhash64(user_id, exp_group, {seed})",
        group_users=f"bigint(map_from_arrays({literal(group_sizes)}, {literal(group_sizes.values())})[exp_group])",
    )
    # Sort only the lowest hashes. With this margin, the probability of keeping fewer than `size` rows is below 1e-30.
    oversample_size = size + 12 * math.sqrt(size) + 150
    candidates = df.withColumns(sampling_cols).filter(
        f"(ticket / pow(2, 64) + 0.5) * group_users <= {oversample_size}"
    )
    ranked = (
        number_rows_by_hash(candidates, "user_id", ["exp_group"])
        .filter(f"position <= {size}")
        .drop("positions")
    )
    sample = checkpoint(
        ranked.withColumns(
            exprs(position="int(position)" if size < 2**31 else "position")
        )
    )
    if sample.count() < size * len(group_sizes):
        raise ArithmeticError(
            f"seed {seed} shortlists fewer than {size} users of a group; choose another"
        )
    return sample
