"""Sample a training mix with target token shares by source, language and topic, using only Spark SQL.

Documents with the same value in every margin form a *cell*. Iterative proportional fitting (raking) scales the cell
weights to each margin's targets in turn until they converge, and a cell's weight is its documents' sampling
probability. The corpus is aggregated to cells before any shuffle, and the cells stay in Spark however many there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from liftlab.functions.expressions import exprs, literal, aliased_columns, struct
from liftlab.llm.documents import (
    DOC_KEY,
    TEXT_OR_EMPTY,
    select_keyed_docs,
    select_keyed_rows,
)
from liftlab.llm.topics import TopicConfig, learn_topics
from liftlab.operators.skew import (
    fits_broadcast,
    join_lookup,
    prefilter_with_bloom,
    salted_join,
)
from liftlab.scratch import checkpoint
from liftlab.settings import ROWS_PER_TASK

WORD_COUNT = rf"regexp_count({TEXT_OR_EMPTY}, '\\S+')"

# Cap the weights, which would otherwise grow without bound for a value that cannot reach its target.
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class Margin:
    """A stratification of the corpus by a column, SQL expression or learned topics, with a target share per value.

    ``shares`` gives the targets in any unit, and unlisted values get zero. If it is omitted, a value's share is
    proportional to its token count raised to ``exponent``: 1 preserves the corpus distribution, and 0 makes it uniform.
    """

    name: str
    formula: str | TopicConfig | None = None
    shares: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if self.shares is not None and (
            not any(self.shares.values()) or min(self.shares.values()) < 0
        ):
            raise ValueError(
                f"the shares of {self.name} must not be negative, and one must be positive"
            )

    def appeal(self, value_expr: str, tokens_expr: str) -> str:
        """Return a SQL expression for the value's unnormalised target share, which is zero if it has no tokens."""
        if self.shares is None:
            return f"if({tokens_expr} > 0, pow({tokens_expr}, {literal(float(self.exponent))}), 0)"
        cases = (
            f"WHEN {value_expr} <=> {literal(key)} THEN {literal(float(share))}"
            for key, share in self.shares.items()
        )
        return f"CASE WHEN {tokens_expr} = 0 THEN 0 {' '.join(cases)} ELSE 0 END"


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings: the margins, the fraction of the corpus's tokens to sample (``part``), and the sampling seed.

    ``tokens`` is a SQL expression: use a token count column if the table has one, or the default word count otherwise.
    Fitting converges when a sweep over the margins changes less than ``tolerance`` of the mix, and stops after at most
    ``sweeps`` iterations.
    """

    margins: Sequence[Margin] = (
        Margin("topic", TopicConfig(), exponent=0.9),
        Margin("source", exponent=0.5),
        Margin("lang", exponent=0.7),
    )
    part: float = 0.5
    tokens: str = WORD_COUNT
    seed: int = 0
    tolerance: float = 1e-3
    sweeps: int = 50

    def __post_init__(self) -> None:
        if not (self.margins and 0 < self.part <= 1 and self.sweeps > 0):
            raise ValueError(
                "a mix needs a margin, a sweep, and a part above 0 and at most 1"
            )

    @property
    def stated(self) -> str:
        """SQL expression for the array of a row's margin values, with nulls for learned margins."""
        values = (
            (
                "NULL"
                if isinstance(margin.formula, TopicConfig)
                else margin.formula or f"`{margin.name}`"
            )
            for margin in self.margins
        )
        return f"array({', '.join(f'string({value})' for value in values)})"

    @property
    def draw(self) -> str:
        """SQL expression for a row's uniform random number, which depends only on the seed, id and text."""
        return f"shiftrightunsigned(xxhash64({self.seed}L, bigint(doc_id), {TEXT_OR_EMPTY}), 11) / {literal(2.0**53)}"

    @property
    def token_count(self) -> str:
        """SQL expression for ``tokens``, with null and negative counts treated as zero."""
        return f"greatest(bigint({self.tokens}), 0L)"


def _count_doc_tokens(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's id, ``DOC_KEY``, ``stated`` values, ``cell``, ``n_tokens`` and ``draw``, without its text."""
    doc_stats = checkpoint(
        select_keyed_docs(
            docs, stated=config.stated, n_tokens=config.token_count, draw=config.draw
        ).drop("text")
    )
    cell_fields = {
        margin.name: f"stated[{i}]" for i, margin in enumerate(config.margins)
    }
    for i, margin in enumerate(config.margins):
        if isinstance(margin.formula, TopicConfig):
            topics = learn_topics(docs, margin.formula).select(
                *DOC_KEY, *aliased_columns(**{f"topic_{i}": "string(topic)"})
            )
            doc_stats, cell_fields[margin.name] = (
                checkpoint(
                    salted_join(doc_stats, topics.hint("merge"), DOC_KEY, "left")
                ),
                f"topic_{i}",
            )
    return doc_stats.withColumns(exprs(cell=struct(**cell_fields)))


def _with_margin_value(cells: DataFrame, margin: Margin) -> DataFrame:
    return cells.withColumns(exprs(value=struct(label=f"cell.`{margin.name}`")))


def _targets(
    cells: DataFrame, margin: Margin, fraction: float, num_partitions: int
) -> DataFrame:
    """Compute the target token count for each ``value`` of the margin."""
    totals = (
        _with_margin_value(cells, margin)
        .coalesce(num_partitions)
        .groupBy("value")
        .agg(*aliased_columns(tokens="sum(tokens)"))
    )
    totals = checkpoint(
        totals.withColumns(exprs(appeal=margin.appeal("value.label", "tokens")))
    )
    [(scale,)] = totals.selectExpr(
        "coalesce(try_divide(double(sum(tokens)), sum(appeal)), 0)"
    ).collect()
    return totals.select(
        "value", *aliased_columns(target=f"appeal * {literal(fraction * scale)}")
    )


def _scale_to_targets(
    cells: DataFrame,
    margin: Margin,
    targets: DataFrame,
    use_broadcast: bool,
    num_partitions: int,
) -> DataFrame:
    """Run one raking step: scale each value's weights by the ratio of its target to its expected token count."""
    cells = _with_margin_value(cells, margin)
    expected_tokens = cells.select(
        "value", *aliased_columns(brings="tokens * least(weight, 1)")
    )
    by_value = (
        expected_tokens.unionByName(targets, allowMissingColumns=True)
        .coalesce(num_partitions)
        .groupBy("value")
    )
    factors = by_value.agg(
        *aliased_columns(factor="coalesce(try_divide(sum(target), sum(brings)), 0)")
    )
    joined = (
        cells.join(broadcast(factors), "value")
        if use_broadcast
        else salted_join(cells, factors, ["value"])
    )
    weight_expr = f"least(weight * factor, {literal(_MAX_WEIGHT)})"
    return checkpoint(
        joined.withColumns(exprs(weight=weight_expr)).drop("value", "factor")
    )


def _rake(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Fit the weights and return each ``cell`` with its ``tokens``, ``probability`` and ``converged`` flag."""
    totals = doc_stats.groupBy("cell").agg(*aliased_columns(tokens="sum(n_tokens)"))
    cells = checkpoint(totals.withColumns(exprs(weight=literal(float(config.part)))))
    # Fitting runs many small steps, so base the partition count on the number of cells rather than the corpus size.
    num_partitions = cells.count() // ROWS_PER_TASK.of(cells.sparkSession) + 1
    cells = cells.coalesce(num_partitions)
    targets = [
        _targets(cells, margin, config.part, num_partitions)
        for margin in config.margins
    ]
    steps = [
        (margin, target, fits_broadcast(target))
        for margin, target in zip(config.margins, targets)
    ]
    for _ in range(config.sweeps):
        cells = cells.withColumns(exprs(before="least(weight, 1)"))
        for step in steps:
            cells = _scale_to_targets(cells, *step, num_partitions)
        change_expr = "try_divide(sum(tokens * abs(least(weight, 1) - before)), sum(tokens * before))"
        [(relative_change,)] = cells.selectExpr(f"coalesce({change_expr}, 0)").collect()
        if relative_change <= config.tolerance:
            break
    result_columns = aliased_columns(
        probability="least(weight, 1)",
        converged=literal(relative_change <= config.tolerance),
    )
    return cells.select("cell", "tokens", *result_columns)


def calibrate(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each ``cell`` of the corpus with its ``tokens`` and the sampling ``probability`` of its documents.

    Sampling is without replacement: a value with fewer tokens than its target is included in full, and the mix falls
    short by the difference. If targets conflict, the last margin takes precedence. Null is treated as a regular value.
    ``converged`` is false in every row if fitting did not converge within the sweep limit.
    """
    return _rake(_count_doc_tokens(docs, config), config)


def _with_sampling_decision(docs: DataFrame, config: MixConfig) -> DataFrame:
    doc_stats = _count_doc_tokens(docs, config)
    with_probability = join_lookup(
        doc_stats, _rake(doc_stats, config).drop("tokens"), ["cell"]
    )
    return with_probability.withColumns(exprs(kept="draw < probability"))


def compute_mixing_decisions(
    docs: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``doc_id``, ``cell``, ``n_tokens``, the cell's ``probability``, ``kept`` and ``converged`` for each row.

    Tokens are counted over the full text. A null or empty text has zero tokens and a null topic, and is sampled like
    the rest of its cell. Rows with the same id and text, including nulls, are each counted and share one random draw.
    Columns that no margin uses are ignored, and empty input returns no rows.
    """
    return _with_sampling_decision(docs, config).select(
        "doc_id", "cell", "n_tokens", "probability", "kept", "converged"
    )


def sample_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the rows of ``docs`` that :func:`compute_mixing_decisions` keeps, with all their columns.

    A Bloom filter drops almost all other rows before the shuffle. Raises ``ArithmeticError`` if fitting did not
    converge.
    """
    sampled_keys = checkpoint(
        _with_sampling_decision(docs, config)
        .filter("kept")
        .select(*DOC_KEY, "stated", "converged")
    )
    if not sampled_keys.filter("NOT converged").isEmpty():
        raise ArithmeticError(
            f"the mix did not settle in {config.sweeps} sweeps; allow more, or ease its targets"
        )
    candidates = prefilter_with_bloom(
        select_keyed_rows(docs, stated=config.stated).drop("text"),
        sampled_keys,
        ["doc"],
    )
    return candidates.join(
        sampled_keys.hint("merge"), [*DOC_KEY, "stated"], "semi"
    ).select("row.*")
