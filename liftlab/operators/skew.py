"""Skew-resistant joins for data with hot keys, such as the shared guest account.

A DataFrame is broadcast only if its size has been measured or has a fixed upper bound.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from liftlab.functions.expressions import exprs, aliased_columns, struct
from liftlab.scratch import checkpoint
from liftlab.session import get_shuffle_partitions, get_parallelism
from liftlab.settings import BROADCAST_BYTES, FILTER_BYTES, ROWS_PER_TASK

log = logging.getLogger(__name__)

_WORD_BYTES = 8
# Hot keys are hashed into this many slots to bound the broadcast size. Colliding keys share a salt count.
_SALT_SLOTS = 1 << 20
# The Bloom filter is split into pages of 64 words of 64 bits. Each key sets a few bits within a single word.
_BITS_PER_PAGE = 64 * 64
_BITS_PER_KEY = 16
_MAX_PROBES = 5


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to full parallelism ahead of work that is compute-heavy relative to its input size.

    Adaptive query execution sizes partitions by bytes and would otherwise run such work in very few tasks.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold. ``df`` is read once."""
    variable_width_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    variable_width_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, variable_width_types)
    ]
    row_size_expr = str(_WORD_BYTES * (len(df.columns) + 1))
    if variable_width_cols:
        row_size_expr += f" + octet_length(to_json({struct(*variable_width_cols)}))"
    [(size_bytes,)] = df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").collect()
    return size_bytes <= BROADCAST_BYTES.of(df.sparkSession)


def _key_hash_expr(keys: Sequence[str], reference_df: DataFrame) -> str:
    """Return SQL that hashes the keys, cast to their types in ``reference_df`` so that hashes match across tables."""
    dtypes = dict(reference_df.dtypes)
    return (
        "xxhash64(" + ", ".join(f"CAST({key} AS {dtypes[key]})" for key in keys) + ")"
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large fact table that may have hot keys to a lookup table with a few rows per key.

    The lookup is checkpointed and measured. A small one is broadcast, which avoids shuffling the facts;
    a larger one falls back to :func:`salted_join`.
    """
    lookup = checkpoint(lookup)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how)


def join_selective_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join like :func:`join_lookup`, optimized for a lookup that matches few fact rows.

    The facts are read once regardless of the lookup's size. Only rows that pass its key filter are checkpointed
    and shuffled.
    """
    lookup = checkpoint(lookup)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys))
    return salted_join(checkpoint(prefilter_by_keys(facts, lookup, keys)), lookup, keys)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: str | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting the hot keys of ``facts`` to split them across tasks.

    Only lookup rows for hot keys are replicated. A fact row's salt is a hash of its columns and its input partition
    ID, which also separates exact duplicates and is deterministic across task retries. The facts are read an extra
    time to count rows per key, unless ``sizes``, a SQL expression over the lookup, provides those counts.
    """
    spark, keys = facts.sparkSession, list(keys)
    rows_per_task = ROWS_PER_TASK.of(spark)
    slot_expr = f"pmod({_key_hash_expr(keys, facts)}, {_SALT_SLOTS})"
    key_counts = (
        lookup.select(*keys, *aliased_columns(count=sizes))
        if sizes
        else facts.groupBy(*keys).count()
    )
    salt_count_agg = aliased_columns(
        salts=f"int(least(ceil(max(count) / {rows_per_task}), {get_shuffle_partitions(spark)}))"
    )
    hot_slots = checkpoint(
        key_counts.filter(f"count > {rows_per_task}")
        .groupBy(*aliased_columns(salt_slot=slot_expr))
        .agg(*salt_count_agg)
    )
    if hot_slots.isEmpty():
        return facts.join(lookup, keys, how)

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(broadcast(hot_slots), expr(f"{slot_expr} = salt_slot"), "left")
        return joined.withColumns(exprs(salt=salt_expr)).drop("salt_slot", "salts")

    log.info("salting the hot values of %s", ", ".join(keys))
    hashable_cols = ", ".join(
        name for name, dtype in facts.dtypes if "map<" not in dtype
    )
    facts_with_partition_id = facts.withColumn("task", spark_partition_id())
    salted_facts = with_salt(
        facts_with_partition_id,
        f"if(salts IS NULL, 0, pmod(hash(task, {hashable_cols}), salts))",
    ).drop("task")
    replicated_lookup = with_salt(
        lookup, "explode(sequence(0, coalesce(salts, 1) - 1))"
    )
    return salted_facts.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def _bloom_position_exprs(num_pages: int, num_probes: int) -> tuple[str, str, str]:
    """Return SQL for the page index, word index within the page, and bit mask of ``key_hash``."""
    page = f"shiftrightunsigned(key_hash, 36) % {num_pages}"
    word = "int(shiftright(key_hash, 30) & 63)"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(key_hash, {6 * probe}) & 63))"
        for probe in range(num_probes)
    )
    return page, word, mask


def build_bloom_filter(key_hashes: DataFrame) -> tuple[DataFrame, int, int]:
    """Build a Bloom filter on ``key_hash`` and return its non-empty pages, total page count and probes per key."""
    [(num_keys,)] = key_hashes.selectExpr(
        "approx_count_distinct(key_hash) + 1"
    ).collect()
    num_pages = max(
        min(num_keys * _BITS_PER_KEY, 8 * FILTER_BYTES.of(key_hashes.sparkSession))
        // _BITS_PER_PAGE,
        1,
    )
    num_probes = min(
        max(round(math.log(2) * num_pages * _BITS_PER_PAGE / num_keys), 1), _MAX_PROBES
    )
    page, word, mask = _bloom_position_exprs(num_pages, num_probes)

    words = key_hashes.groupBy(*aliased_columns(wanted_page=page, word=word)).agg(
        *aliased_columns(bits=f"bit_or({mask})")
    )
    sparse_pages = words.groupBy("wanted_page").agg(
        *aliased_columns(words="map_from_entries(collect_list(struct(word, bits)))")
    )
    bitmap = sparse_pages.select(
        "wanted_page",
        *aliased_columns(
            wanted_bits="transform(sequence(0, 63), at -> nvl(words[at], 0L))"
        ),
    )
    return bitmap, num_pages, num_probes


def prefilter_with_bloom(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose keys are not in ``keys_df`` with a broadcast Bloom filter, to reduce a later shuffle.

    This is an optimization, not an exact filter. All matching rows are kept (null matches null), with a false positive
    rate under 1%. The filter uses two bytes per key up to its size limit, beyond which the false positive rate rises.
    ``keys_df`` is read twice.
    """
    hash_column = exprs(key_hash=_key_hash_expr(keys, df))
    bitmap, num_pages, num_probes = build_bloom_filter(
        keys_df.select(*keys).withColumns(hash_column)
    )
    page, word, mask = _bloom_position_exprs(num_pages, num_probes)
    might_contain = expr(
        f"{page} = wanted_page AND (~wanted_bits[{word}] & ({mask})) = 0"
    )
    return (
        df.withColumns(hash_column)
        .join(broadcast(bitmap), might_contain)
        .drop("key_hash", *bitmap.columns)
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter with a broadcast semi join on key hashes, or :func:`prefilter_with_bloom` if too large to broadcast."""
    hash_expr = _key_hash_expr(keys, df)
    key_hashes = keys_df.select(*aliased_columns(wanted_fingerprint=hash_expr))
    if not fits_broadcast(key_hashes):
        return prefilter_with_bloom(df, keys_df, keys)
    return df.join(
        broadcast(key_hashes), expr(f"{hash_expr} = wanted_fingerprint"), "semi"
    )
