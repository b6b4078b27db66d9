"""Test lattice sums against brute-force enumeration of segmentations, and language identification on held-out texts."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx
from liftlab.llm.kernels.lattice import Lattice, Trie
from liftlab.llm.languages import (
    LanguageModel,
    identify_languages,
    filter_known_languages,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus,
    collect_texts,
    words,
)
from tests.support import index_by_key

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"abab", b" bb"]
# Two synthetic languages with mostly overlapping alphabets.
LETTERS = {"north": "aeiouktkt", "south": "aeioulmkt"}


def enumerate_segmentations(text: bytes) -> Iterator[list[int]]:
    if not text:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(text[len(piece) :])
            )


def forward_sum(word: str, log_probs: dict[bytes, np.ndarray]) -> np.ndarray:
    """Compute a word's log-likelihood under each language with the standard log-space forward algorithm."""
    text = f" {word}".encode()
    max_piece_len = max(map(len, log_probs))
    log_alphas = [0.0]
    for end in range(1, len(text) + 1):
        starts = [
            start
            for start in range(max(end - max_piece_len, 0), end)
            if text[start:end] in log_probs
        ]
        log_alphas.append(
            np.logaddexp.reduce(
                [log_alphas[start] + log_probs[text[start:end]] for start in starts]
            )
        )
    return log_alphas[-1]


def make_language_text(language: str, num_words: int, seed: object) -> str:
    return " ".join(words(num_words, seed, LETTERS[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_language_text(language, 40, n), language)
        for language in LETTERS
        for n in range(20)
    ]
    return train_language_model(
        make_corpus(
            spark,
            [
                *rows,
                (None, None, "silent"),
                (1, " ", "silent"),
                (2, "unlabelled", None),
            ],
        )
    )


def test_forward_backward_matches_brute_force_enumeration():
    probs = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T
    texts = ["abab", "b", "", "bbababa", "aab"]
    lattice = Lattice(pa.array(texts), Trie(PIECES))
    weights = np.arange(1, 6)
    segmentations = [
        list(enumerate_segmentations(f" {text}".rstrip().encode())) for text in texts
    ]
    likelihoods = np.array(
        [sum(probs[path].prod(axis=0) for path in paths) for paths in segmentations]
    )
    assert lattice.log_likelihoods(probs) == approx(np.log(likelihoods).T)

    expected = np.zeros(len(PIECES))
    for paths, weight, likelihood in zip(segmentations, weights, likelihoods[:, 0]):
        for path in paths:
            np.add.at(expected, path, weight * probs[path, 0].prod() / likelihood)
    assert lattice.expected_counts(probs[:, 0], weights) == approx(expected)


def test_scores_very_long_word_without_truncation_or_underflow():
    [[score]] = Lattice(pa.array(["x" * 100_000]), Trie([b" ", b"x"])).log_likelihoods(
        np.full((2, 1), 1e-9)
    )
    assert score == approx(100_001 * math.log(1e-9))


def test_log_likelihoods_match_forward_algorithm_for_any_word_length():
    rng = np.random.default_rng(2)
    probs = rng.dirichlet(np.ones(len(PIECES)), 2).T
    texts = [
        "".join(rng.choice(["a", "b"], size)) for size in (31, 32, 33, 10_000, 2)
    ] + ["ab" * 16]
    lattice = Lattice(pa.array(texts), Trie(PIECES))
    log_probs = dict(zip(PIECES, np.log(probs)))
    assert lattice.log_likelihoods(probs).T == approx(
        np.array([forward_sum(text, log_probs) for text in texts])
    )
    piece_counts = lattice.expected_counts(probs[:, 0], np.ones(len(texts)))
    assert piece_counts @ [len(piece) for piece in PIECES] == approx(
        sum(len(text) + 1 for text in texts)
    )


def test_predictions_match_forward_algorithm(spark, model):
    texts = [
        "kat",
        "ou ia tek",
        "lamt",
        "eto" * 20 + "lim",
        "天气很好" * 9 + " ka",
        "a\tÉ\n🙂",
    ]
    log_probs = dict(zip(model.pieces, np.log(model.probabilities.astype(float))))
    predictions = index_by_key(
        identify_languages(make_corpus(spark, enumerate(texts)), model), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        log_likelihoods = sum(forward_sum(word, log_probs) for word in text.split())
        score = math.exp(log_likelihoods.max() - np.logaddexp.reduce(log_likelihoods))
        assert predictions[doc_id][1:] == (
            model.languages[log_likelihoods.argmax()],
            approx(score, abs=1e-4),
        )


def test_identifies_held_out_texts_regardless_of_label(spark, model):
    assert model.languages == list(LETTERS) and model.probabilities.sum(
        axis=0, dtype=float
    ) == approx(1)
    rows = [
        (n, make_language_text(language, 15, ("new", n)), "north")
        for n, language in enumerate(list(LETTERS) * 20)
    ]
    rows.append(
        (
            40,
            f"{make_language_text('south', 2000, 1)} {make_language_text('north', 30_000, 2)}",
        )
    )
    predictions = index_by_key(
        identify_languages(make_corpus(spark, rows), model), "doc_id"
    )
    assert [predictions[n].lang_pred for n in range(41)] == [
        *list(LETTERS) * 20,
        "north",
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    rows_with_letters = [
        row for row in EDGE_CASE_ROWS if any(map(str.isalpha, row[1] or ""))
    ]
    predictions = identify_languages(docs, model).collect()
    assert to_multiset(
        row[:1] for row in predictions if row.lang_pred != "und"
    ) == to_multiset(row[:1] for row in rows_with_letters)
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )
    assert collect_texts(
        filter_known_languages(docs, model, most_surprise=math.inf), docs
    ) == to_multiset(rows_with_letters)


def test_tie_resolves_to_first_language_and_is_filtered_out(spark, model):
    tied_model = LanguageModel(
        ["a", "b", "c"],
        model.pieces,
        model.probabilities[:, [0, 0, 0]],
        np.full(3, np.inf),
    )
    docs = make_corpus(spark, [(1, "word")])
    assert identify_languages(docs, tied_model).first()[1:] == ("a", approx(1 / 3))
    assert filter_known_languages(docs, tied_model).isEmpty()


def test_empty_input_or_training_set(spark, model):
    assert identify_languages(make_corpus(spark, []), model).isEmpty()
    empty_model = train_language_model(make_corpus(spark, []))
    docs = make_corpus(spark, [(1, "word"), (2, "7")])
    assert to_multiset(identify_languages(docs, empty_model)) == to_multiset(
        [(1, "und", 0), (2, "und", 0)]
    )
    assert collect_texts(
        filter_known_languages(docs, empty_model), docs
    ) == to_multiset([(1, "word")])
