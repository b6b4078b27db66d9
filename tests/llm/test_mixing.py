"""Test raked sampling probabilities against target shares, and samples against those probabilities."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pytest import approx
from liftlab.llm.mixing import (
    Margin,
    MixConfig,
    calibrate,
    sample_mix,
    compute_mixing_decisions,
)
from liftlab.llm.topics import learn_topics
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus,
    collect_texts,
    words,
)
from tests.support import LARGE_SCALE_SETTINGS, settings

SHARES = {
    "source": {"web": 5, "books": 3, None: 2},
    "lang": {"en": 6, "fr": 4},
    "topic": {"0": 1, "1": 1},
}
MIX = MixConfig(
    [Margin(name, shares=shares) for name, shares in SHARES.items()],
    part=0.1,
    tokens="size",
    tolerance=1e-4,
)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a corpus skewed towards web documents, with language and topic correlated with source."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "if(id % 7 < if(source = 'web', 6, 3), 'en', 'fr') AS lang",
        "int(id % 11 < if(lang = 'en', 3, 5)) AS topic",
        "id % 13 + if(source = 'books', 20, 1) AS size",
    )


def test_expected_and_sampled_token_counts_match_margin_targets(lopsided):
    decisions = (
        compute_mixing_decisions(lopsided, MIX)
        .select("cell.*", "n_tokens", "probability", "kept")
        .toPandas()
        .fillna("none")
    )
    token_budget = MIX.part * decisions.n_tokens.sum()
    for name, shares in SHARES.items():
        targets = {
            value or "none": token_budget * share / sum(shares.values())
            for value, share in shares.items()
        }
        assert (decisions.n_tokens * decisions.probability).groupby(
            decisions[name]
        ).sum().to_dict() == approx(targets, rel=1e-3)
        assert (decisions.n_tokens * decisions.kept).groupby(
            decisions[name]
        ).sum().to_dict() == approx(targets, rel=0.08)

    # Raking multiplies one factor per margin, so the log probabilities have no interaction terms.
    log_probs = np.log(
        decisions.groupby(list(SHARES)).probability.first().to_numpy().reshape(3, 2, 2)
    )
    assert np.diff(np.diff(log_probs, axis=0), axis=1) == approx(
        np.zeros((2, 1, 2)), abs=1e-9
    )


@pytest.mark.parametrize(
    "session",
    [{}, LARGE_SCALE_SETTINGS],
    ids=["few values", "too many values to broadcast"],
)
def test_scarce_source_is_fully_sampled_and_unlisted_source_is_excluded(spark, session):
    docs = make_corpus(
        spark,
        [
            (1, "a " * 80, None, "web"),
            (2, "a " * 10, None, "books"),
            (3, "a " * 10, None, "spam"),
        ],
    )
    with settings(spark, session):
        cells = calibrate(
            docs,
            MixConfig(
                [Margin("source", shares={"web": 1, "books": 1, "absent": 9})], part=0.4
            ),
        )
        assert to_multiset(cells.select("cell.source", "probability")) == to_multiset(
            [("web", 0.25), ("books", 1), ("spam", 0)]
        )


def test_sample_depends_on_seed_but_not_on_partitioning(lopsided):
    config = replace(MIX, margins=MIX.margins[:1])
    sampled = to_multiset(sample_mix(lopsided, config))
    assert (
        sampled
        == to_multiset(sample_mix(lopsided.repartition(5), config))
        != to_multiset(sample_mix(lopsided, replace(config, seed=1)))
    )


def test_edge_case_rows_get_decisions_that_match_the_sample(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "a b" * (n % 3), "en", f"s{n % 2}") for n in range(40)),
        (50, None, "fr", "silent"),
    ]
    docs = make_corpus(spark, rows)
    config = MixConfig([Margin("source"), Margin("lang")])
    decisions = compute_mixing_decisions(docs, config).collect()
    word_counts = to_multiset(
        (doc_id, len((text or "").encode().split())) for doc_id, text, *_ in rows
    )
    assert to_multiset((row.doc_id, row.n_tokens) for row in decisions) == word_counts
    assert all(
        row.probability == approx(0 if row.doc_id == 50 else 0.5) for row in decisions
    )
    sampled = collect_texts(sample_mix(docs, config), docs)
    assert to_multiset(row[:1] for row in sampled.elements()) == to_multiset(
        row[:1] for row in decisions if row.kept
    )


def test_non_convergence_is_reported_and_sampling_raises(lopsided):
    single_sweep_config = replace(MIX, sweeps=1)
    assert to_multiset(
        compute_mixing_decisions(lopsided, single_sweep_config)
        .select("converged")
        .distinct()
    ) == to_multiset([(False,)])
    with pytest.raises(ArithmeticError, match="did not settle"):
        sample_mix(lopsided, single_sweep_config)


def test_recovers_synthetic_topics_despite_common_words(spark):
    rng = random.Random(3)
    common_words = {language: words(30, language) for language in ("en", None)}
    topic_words = [words(60, topic_id) for topic_id in range(3)]
    rows = [
        (
            n,
            " ".join(
                common_words[language] * 3
                + rng.sample(topic_words[n % 3], 25)
                + words(20, -n - 1)
            ),
            language,
        )
        for n, language in enumerate(list(common_words) * 150)
    ]
    topics = learn_topics(
        make_corpus(spark, [*rows, (999, None), (998, " ")])
    ).toPandas()
    assert sorted(topics.doc) == list(range(300))
    assert (topics.doc % 3).groupby(topics.topic).value_counts().groupby(
        "topic"
    ).max().sum() > 0.97 * 300


def test_empty_input(spark):
    assert compute_mixing_decisions(make_corpus(spark, [])).isEmpty()
