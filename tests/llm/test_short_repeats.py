"""Test the shared-passage audit against a brute-force index of word n-grams."""

import random
from collections import defaultdict

import pytest
from liftlab.llm.documents import DOC_KEY, select_keyed_docs
from liftlab.llm.repeats import audit_repeats
from liftlab.llm.short_repeats import sharing_a_passage
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    to_multiset,
    make_corpus,
    make_text,
    words,
)
from tests.support import LARGE_SCALE_SETTINGS, settings


def find_rows_sharing_ngrams(rows: list[tuple], ngram_size: int = 51) -> set[tuple]:
    """Return the distinct rows that share ``ngram_size`` consecutive words with another distinct row."""
    ngram_index = defaultdict(set)
    for row_id, (_, text) in enumerate(distinct_rows := list(set(rows))):
        tokens = ascii_lower(text).encode().split()
        for i in range(len(tokens) - ngram_size + 1):
            ngram_index[b" ".join(tokens[i : i + ngram_size])].add(row_id)
    return {
        distinct_rows[row_id]
        for row_ids in ngram_index.values()
        if len(row_ids) > 1
        for row_id in row_ids
    }


def test_shared_passage_of_short_words_is_flagged_but_not_removed(spark):
    rows = []
    for pair_id in range(200):
        passage = words(50 + pair_id % 2, pair_id, "abcdefghijklmnopqrstuvwxyz")
        for doc_id, variant in enumerate(
            (" ".join(passage), "\n".join(passage).upper()), 2 * pair_id
        ):
            prefix = make_text(doc_id % 40, ("before", doc_id))
            suffix = make_text(doc_id % 31, ("after", doc_id))
            rows.append((doc_id, f"{prefix} {variant} {suffix}"))
    expected = find_rows_sharing_ngrams(rows + EDGE_CASE_ROWS)
    assert {doc_id for doc_id, _ in expected} == {
        doc_id for doc_id in range(400) if doc_id % 4 >= 2
    }
    results = audit_repeats(make_corpus(spark, rows + EDGE_CASE_ROWS)).collect()
    assert to_multiset(
        (row.doc_id, row.shares_passage) for row in results
    ) == to_multiset((row[0], row in expected) for row in rows + EDGE_CASE_ROWS)
    assert not any(row.spans for row in results if row.shares_passage)


@pytest.mark.parametrize("length", [1, 16])
def test_small_vocabulary_and_frequent_passage_match_reference(spark, length):
    rng = random.Random(length)
    frequent_passage = make_text(length, "frequent")
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(150)]
    rows += [
        (n, f"{make_text(n % 9, n)} {frequent_passage} {make_text(n % 5, -n)}")
        for n in range(150, 450)
    ]
    rows += [(450, "loop " * 100), (None, frequent_passage)]
    docs = make_corpus(spark, rows)
    with settings(spark, LARGE_SCALE_SETTINGS):
        result_df = (
            select_keyed_docs(docs)
            .join(sharing_a_passage(docs, length), DOC_KEY)
            .select("doc_id", "text")
        )
        assert to_multiset(result_df) == to_multiset(
            find_rows_sharing_ngrams(rows, length)
        )


def test_accepts_empty_input_and_rejects_zero_passage_length(spark):
    assert audit_repeats(make_corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        audit_repeats(make_corpus(spark, []), passage_words=0)
