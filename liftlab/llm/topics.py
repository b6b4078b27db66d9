"""Topic clustering over a full corpus in pure Spark SQL, using spherical k-means on hashed terms.

Each document's distinct words are mapped to a low-dimensional vector by signed feature hashing (Weinberger et al.,
2009). Vectors are mean-centred per language; otherwise the clusters would simply reproduce the languages. The texts
are scanned once. Each iteration then aggregates the materialized vectors and collects only the centroids to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from liftlab.functions.arrays import array_sum
from liftlab.functions.expressions import (
    columns_without_inlining,
    exprs,
    literal,
    aliased_columns,
    struct,
)
from liftlab.llm.documents import DOC_KEY, select_keyed_docs
from liftlab.llm.workspace import Materializer, materialize, workspace
from liftlab.operators.skew import join_lookup


@dataclass(frozen=True)
class TopicConfig:
    """Clustering settings: the maximum topic count, feature hashing dimensions, and number of k-means iterations."""

    count: int = 8
    dimensions: int = 64
    passes: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.count, self.dimensions, self.passes) < 1:
            raise ValueError("count, dimensions and passes must be positive")


def _compute_mean_vectors(vectors: DataFrame, key: str) -> DataFrame:
    """Compute the ``mean`` vector per key, rounded so that the result does not depend on summation order."""
    element_means = (
        vectors.selectExpr(key, "posexplode(vector)")
        .groupBy(key, "pos")
        .agg(*aliased_columns(entry="round(avg(col), 10)"))
    )
    return element_means.groupBy(key).agg(
        *aliased_columns(mean="sort_array(collect_list(struct(pos, entry))).entry")
    )


def _vectorize_documents(
    docs: DataFrame, config: TopicConfig, materializer: Materializer
) -> DataFrame:
    """Return an L2-normalized hashed term vector, minus its language mean, per ``DOC_KEY`` with at least one word."""
    words_expr = r"explode(array_distinct(split(lower(text), '\\s+')))"
    terms = select_keyed_docs(docs, language="xxhash64(string(lang))").select(
        *DOC_KEY, "language", *aliased_columns(word=words_expr)
    )
    hash_columns = exprs(
        slot=f"pmod(term, {config.dimensions})", sign="if(term < 0, -1D, 1D)"
    )
    terms = (
        terms.filter("word != ''")
        .withColumns(exprs(term=f"xxhash64({config.seed}, word)"))
        .withColumns(hash_columns)
    )
    slot_sums = ", ".join(
        f"sum(if(slot = {slot}, sign, 0D))" for slot in range(config.dimensions)
    )
    unit_vectors = materializer(
        terms.groupBy(*DOC_KEY)
        .agg(*aliased_columns(language="min(language)", totals=f"array({slot_sums})"))
        .select(
            "*",
            columns_without_inlining(
                length=f"greatest(sqrt({array_sum('totals', 'x * x')}), 1)"
            ),
        )
        .select(
            *DOC_KEY,
            "language",
            *aliased_columns(vector="transform(totals, x -> float(x / length))"),
        )
    )
    with_language_mean = join_lookup(
        unit_vectors, _compute_mean_vectors(unit_vectors, "language"), ["language"]
    )
    return materializer(
        with_language_mean.select(
            *DOC_KEY,
            *aliased_columns(
                vector="zip_with(vector, mean, (x, usual) -> float(x - usual))"
            ),
        )
    )


def _assign_nearest_centroid(
    vectors: DataFrame, centroids: dict[int, list[float]]
) -> DataFrame:
    """Assign each ``DOC_KEY`` the ``topic`` of the nearest centroid by cosine similarity. Ties go to the highest id."""
    scores = []
    for topic, centroid in sorted(centroids.items()):
        norm = math.hypot(*centroid) or 1
        scores.append(
            struct(
                score=f"sum(col * {literal(value / norm for value in centroid)}[pos])",
                topic=str(topic),
            )
        )
    nearest_topic = (
        f"array_max(array({', '.join(scores)})).topic" if scores else "int(NULL)"
    )
    return (
        vectors.selectExpr(*DOC_KEY, "posexplode(vector)")
        .groupBy(*DOC_KEY)
        .agg(*aliased_columns(topic=nearest_topic))
    )


def learn_topics(docs: DataFrame, config: TopicConfig = TopicConfig()) -> DataFrame:
    """Return a zero-based ``topic`` id for each ``DOC_KEY`` with at least one word, without sampling or truncation.

    A null ``lang`` is treated as a separate language, and rows with the same id and text are counted once.
    """
    with workspace(docs.sparkSession) as materializer:
        vectors = _vectorize_documents(docs, config, materializer)
        labeled_vectors = vectors.withColumns(
            exprs(topic=f"int(pmod(xxhash64({config.seed}, variant), {config.count}))")
        )
        for _ in range(config.passes):
            assignments = _assign_nearest_centroid(
                vectors, dict(_compute_mean_vectors(labeled_vectors, "topic").collect())
            )
            labeled_vectors = vectors.join(assignments.hint("merge"), DOC_KEY)
        return materialize(assignments)
