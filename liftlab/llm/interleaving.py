"""Shard a corpus with proportional stratified interleaving, so each shard preserves the overall source mixture.

Each source is shuffled by a seeded hash (the ``ticket`` column). The row at rank ``r`` of a source's ``n`` rows gets
the fractional rank ``r / n``, so sorting by it spreads each source evenly across the global order. Any contiguous range
then has the same mixture as the corpus, whether it is a shard or the next thousand rows a trainer reads.

The hashes are ranked first, without the texts. This maps each source's hash ranges to range partitions of the global
order (the ``stretch`` column), with one task per partition. The texts are therefore shuffled only once, directly to the
task that writes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from liftlab.functions.expressions import (
    exprs,
    aliased_columns,
    over_clause,
    sum_columns,
)
from liftlab.llm.documents import TEXT_OR_EMPTY
from liftlab.llm.workspace import create_scratch_folder, materialize, workspace, written
from liftlab.operators.ordered import hash_band_expr, with_running_totals_by_hash
from liftlab.operators.skew import join_lookup
from liftlab.session import get_shuffle_partitions
from liftlab.sources.files import Location

# Give each stratum its own offset. Otherwise all single-row strata would land in the same shard.
_STRATUM_POSITION = (
    "(rank + shiftrightunsigned(stratum, 44) / pow(2, 20)) / stratum_rows"
)


@dataclass(frozen=True)
class InterleaveConfig:
    """The number of shards, the columns to stratify by, and the shuffle seed."""

    shards: int = 16
    strata: Sequence[str] = ("source",)
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shards < 1:
            raise ValueError("shards must be positive")

    @property
    def lottery(self) -> dict[str, str]:
        """SQL for a row's ``stratum`` and ``ticket`` hashes. ``xxhash64`` skips nulls, so null flags are hashed too."""
        hash_inputs = [f"`{name}`, `{name}` IS NULL" for name in self.strata]
        return {
            "stratum": f"xxhash64({', '.join([f'{self.seed}L', *hash_inputs])})",
            "ticket": f"xxhash64({self.seed}L, doc_id, doc_id IS NULL, {TEXT_OR_EMPTY})",
        }


def _build_routing_table(
    docs: DataFrame, config: InterleaveConfig, num_partitions: int
) -> DataFrame:
    """Return the hash range (``low`` to ``high``) and ``first_rank`` for each stratum and partition (``stretch``).

    ``rows_before`` is the partition's offset in the global order, and ``all_rows`` is the total row count.
    """
    with workspace(docs.sparkSession) as store:
        hash_counts = store(
            docs.groupBy(*aliased_columns(**config.lottery)).agg(
                *aliased_columns(rows="count(*)")
            )
        )
        rank_cols = exprs(rank="rows_upto - rows", stratum_rows="rows_total")
        ranked = with_running_totals_by_hash(
            hash_counts, "rows", ["stratum"]
        ).withColumns(rank_cols)
        partition_cols = aliased_columns(
            stretch=f"int(least(floor({_STRATUM_POSITION} * {num_partitions}), {num_partitions - 1}))"
        )
        bounds = aliased_columns(
            low="min(ticket)", high="max(ticket)", first_rank="min(rank)"
        )
        routes = store(
            ranked.groupBy("stratum", "stratum_rows", *partition_cols).agg(
                *bounds, *sum_columns("rows")
            )
        )

        # This unpartitioned window is cheap: it sees only one aggregated row per range partition.
        offset_cols = aliased_columns(
            rows_before=f"sum(rows) {over_clause(order='stretch')} - rows",
            all_rows=f"sum(rows) {over_clause()}",
        )
        offsets = (
            routes.groupBy("stretch")
            .agg(*sum_columns("rows"))
            .select("stretch", *offset_cols)
        )
        return materialize(routes.drop("rows").join(offsets, "stretch"))


def interleave_docs(
    docs: DataFrame, config: InterleaveConfig = InterleaveConfig()
) -> DataFrame:
    """Assign each row of ``docs`` a ``shard`` and a ``slot``, its zero-based, gapless position within that shard.

    Shard sizes differ by at most one row. The result depends only on the rows and the seed, not on input order or the
    cluster. A null source forms its own stratum. Null ids and null, empty or very long texts get no special treatment.
    Rows with the same source, id and text are all kept, in neighbouring slots. Other columns are passed through, except
    that existing ``shard`` and ``slot`` columns are replaced. With fewer rows than shards, some shards stay empty.
    ``docs`` is read twice.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    bands = f"explode(sequence({hash_band_expr('low', num_partitions)}, {hash_band_expr('high', num_partitions)}))"
    routes = _build_routing_table(docs, config, num_partitions).withColumns(
        exprs(band=bands)
    )
    hashed = docs.select(*aliased_columns(**config.lottery, row="struct(*)"))
    sharded = (
        join_lookup(
            hashed.withColumns(exprs(band=hash_band_expr("ticket", num_partitions))),
            routes,
            ["stratum", "band"],
        )
        .filter("ticket BETWEEN low AND high")
        .repartitionById(num_partitions, "stretch")
        .withColumns(
            exprs(
                rank=f"first_rank + rank() {over_clause(['stretch', 'stratum'], 'ticket')} - 1"
            )
        )
        .withColumns(exprs(fraction=_STRATUM_POSITION))
        .withColumns(
            exprs(
                place=f"rows_before + row_number() {over_clause(['stretch'], 'fraction, stratum')} - 1"
            )
        )
        .withColumns(exprs(shard=f"int(place * {config.shards} DIV all_rows)"))
        .withColumns(
            exprs(
                slot=f"place - (shard * all_rows + {config.shards - 1}) DIV {config.shards}"
            )
        )
    )
    passthrough_cols = [
        sharded["row"][name].alias(name) for name in docs.drop("shard", "slot").columns
    ]
    return sharded.select(*passthrough_cols, "shard", "slot")


def write_shards(
    docs: DataFrame,
    folder: str | None = None,
    config: InterleaveConfig = InterleaveConfig(),
) -> DataFrame:
    """Write the output of :func:`interleave_docs` under an empty ``folder`` or a new scratch folder, and read it back.

    Each shard consists of the Parquet files in ``shards/shard=N``; reading them in file name order yields its rows in
    slot order. Multiple tasks write each shard, so the shard count does not limit parallelism. Empty input produces no
    shards.
    """
    output_dir = (
        Location(docs.sparkSession, folder)
        if folder
        else create_scratch_folder(docs.sparkSession, "shards")
    )
    if output_dir.has_content():
        raise FileExistsError(
            f"{output_dir} is not empty; choose a new folder for the shards"
        )
    return written(
        interleave_docs(docs, config).sortWithinPartitions("shard", "slot"),
        output_dir / "shards",
        ["shard"],
    )
