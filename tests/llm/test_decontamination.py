"""Test benchmark decontamination against a brute-force search for every n-gram in every text."""

import re

import pytest
from liftlab.llm.decontamination import (
    detect_contamination,
    without_contaminated,
    remove_contaminated_spans,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    to_multiset,
    make_corpus,
    make_text,
    collect_texts,
    words,
)
from tests.support import LARGE_SCALE_SETTINGS, settings

QUESTION = words(20, "question")
ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[2:])),
    (9, "Two, WORDS"),
    (None, "nameless"),
]
ITEMS += [(3, None), (4, "?!")]
ROWS = [
    (1, "; ".join(QUESTION)),
    (2, " ".join(QUESTION[:12])),
    (3, " ".join(QUESTION[:13] + words(247, "just enough"))),
    (4, " ".join(QUESTION[:13] + words(248, "one too many"))),
    (5, "(two-words) two words, nameless"),
    (5, "(two-words) two words, nameless"),
    (None, "TWO_WORDS"),
    (6, f"{make_text(50_000, 'long')} two words"),
    *EDGE_CASE_ROWS,
]


def make_benchmark(spark, items=ITEMS):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS gram", "2 AS words"
    )


def reference_contamination(text: str | None) -> tuple:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    tokens = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in ITEMS
    ):
        n = min(len(item_tokens), 13)
        ngrams = {
            tuple(item_tokens[i : i + n]) for i in range(len(item_tokens) - n + 1)
        } - {()}
        for start in (
            i for i in range(len(tokens)) if tuple(tokens[i : i + n]) in ngrams
        ):
            hit_positions.update(range(start, start + n))
            item_ids.add(item_id)
    return (
        len(tokens),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
    )


@pytest.mark.parametrize(
    "session",
    [{}, LARGE_SCALE_SETTINGS],
    ids=["broadcast set", "benchmark too large to broadcast"],
)
def test_hit_counts_and_contamination_flags_match_reference(spark, session):
    with settings(spark, session):
        result_df = detect_contamination(
            make_corpus(spark, ROWS), make_benchmark(spark)
        )
        actual = to_multiset(
            result_df.select("doc_id", "n_words", "n_hit", "items", "contaminated")
        )
    assert actual == to_multiset(
        (doc_id, *reference_contamination(text)) for doc_id, text in ROWS
    )
    assert {
        (1, 20, 20, ("10", "9"), True),
        (3, 260, 13, ("10",), True),
        (4, 261, 13, ("10",), False),
    } < set(actual)


@pytest.mark.parametrize(
    "session", [{}, LARGE_SCALE_SETTINGS], ids=["broadcast", "salted"]
)
def test_drops_only_contaminated_documents(spark, session):
    rows = ROWS + [(7, "clean"), (8, "two words")] * 20
    docs = make_corpus(spark, rows)
    clean_rows = [row for row in rows if not reference_contamination(row[1])[-1]]
    with settings(spark, session):
        assert collect_texts(
            without_contaminated(docs, make_benchmark(spark)), docs
        ) == to_multiset(clean_rows)


def test_removes_contaminated_spans(spark):
    docs = make_corpus(
        spark,
        [
            (1, "- Écrit: Two words! Then, NAMELESS."),
            (2, "two words"),
            (3, "Clean."),
            (4, None),
        ],
    )
    expected = [(1, "- Écrit: Then, "), (2, ""), (3, "Clean."), (4, None)]
    assert collect_texts(
        remove_contaminated_spans(docs, make_benchmark(spark)), docs
    ) == to_multiset(expected)


def test_empty_corpus_or_benchmark(spark):
    assert detect_contamination(make_corpus(spark, []), make_benchmark(spark)).isEmpty()
    result_df = detect_contamination(
        make_corpus(spark, ROWS[:2]), make_benchmark(spark, [])
    )
    assert to_multiset(result_df.select("n_words", "contaminated")) == to_multiset(
        [(20, False), (12, False)]
    )
