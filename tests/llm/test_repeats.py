"""Test suffix arrays against naive sorting, and substring deduplication against a brute-force window count."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from liftlab.llm import repeats
from liftlab.llm.kernels.suffixes import build_suffix_array
from liftlab.llm.repeats import SubstringDedupConfig, find_repeats, remove_repeats
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus,
    make_text,
    collect_texts,
)
from tests.support import LARGE_SCALE_SETTINGS, settings


def reference_repeats(rows: list[tuple], length: int = 400) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(text[i : i + length])
        for _, text in texts
        for i in range(len(text) - length + 1)
    )
    results = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for i in (
            i
            for i in range(len(text) - length + 1)
            if window_counts[hash(text[i : i + length])] > 1
        ):
            removal_mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


@given(
    st.lists(st.integers(0, 2), max_size=80)
    | st.lists(st.integers(0, 300), max_size=80),
    st.integers(1, 3),
)
def test_suffix_array_matches_naive_sort(symbols, num_copies):
    symbols *= num_copies
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


def test_400_byte_threshold_and_edge_case_rows(spark):
    at_limit, below_limit = (
        make_text(200, seed).encode("ascii", "ignore").decode()[:size]
        for seed, size in ((1, 400), (2, 399))
    )
    rows = list(
        enumerate(
            [
                f"a{at_limit}b",
                f"c{at_limit}d",
                f"e{below_limit}f",
                f"g{below_limit}h",
                below_limit[:200],
                f"{below_limit[200:]}f",
            ],
            1,
        )
    )
    rows += [(7, f"{make_text(90, 7)}|{make_text(90, 7)}"), *EDGE_CASE_ROWS]
    results = to_multiset(find_repeats(make_corpus(spark, rows)))
    assert (
        results == to_multiset(reference_repeats(rows))
        and (1, 402, ((1, 401),), b"ab") in results
    )


@pytest.mark.parametrize(
    "method",
    [
        SubstringDedupConfig(24, 1000),
        SubstringDedupConfig(43, 2),
        SubstringDedupConfig(2, 1),
    ],
    ids=str,
)
def test_overlapping_fragments_match_reference(spark, method):
    rng = random.Random(method.length)
    base_text = "".join(rng.choices("abé", k=150))
    fragments = [
        base_text[start : start + rng.randint(5, 60)]
        for start in rng.choices(range(150), k=40)
    ]
    texts = (
        "".join(
            rng.choice(fragments) + chr(rng.randint(48, 2000)) for _ in range(n % 5)
        )
        for n in range(90)
    )
    rows = list(enumerate(texts))
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert to_multiset(
            find_repeats(make_corpus(spark, rows), method)
        ) == to_multiset(reference_repeats(rows, method.length))


def test_passage_shared_by_all_documents_matches_reference(spark):
    rows = [
        (n, f"{make_text(40, n)} {make_text(70, 'quoted')} {make_text(40, -n - 1)}")
        for n in range(300)
    ]
    assert to_multiset(find_repeats(make_corpus(spark, rows))) == to_multiset(
        reference_repeats(rows)
    )


def test_digest_collision_raises_instead_of_removing_text(spark, monkeypatch):
    original_pieces = repeats._pieces
    passage = make_text(60, "shared")
    monkeypatch.setattr(
        repeats,
        "_pieces",
        lambda *args: original_pieces(*args).withColumn("shape", lit(b"same")),
    )
    with pytest.raises(ArithmeticError, match="same 128-bit digest"):
        find_repeats(
            make_corpus(
                spark,
                [
                    (n, f"{make_text(90, n)} {passage} {make_text(90, -n)}")
                    for n in range(1, 30)
                ],
            )
        )


def test_removal_leaves_no_partial_utf8_characters(spark):
    docs = make_corpus(
        spark, [(1, "one 0123456789é!"), (2, "two-0123456789è?"), (3, None)]
    )
    assert collect_texts(
        remove_repeats(docs, SubstringDedupConfig(10)), docs
    ) == to_multiset([(1, "one !"), (2, "two-?"), (3, None)])


def test_empty_input(spark):
    assert find_repeats(make_corpus(spark, [])).isEmpty()
