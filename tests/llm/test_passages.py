"""Test compact windows against brute-force MinHash, and passage deduplication on synthetic near and exact duplicates."""

import random
import re
from unittest.mock import patch

import numpy as np
from hypothesis import example, given
from hypothesis import strategies as st

from liftlab.llm import overlaps, passages, workspace
from liftlab.llm.collisions import find_duplicate_hashes
from liftlab.llm.kernels.arrays import sizes_to_offsets
from liftlab.llm.kernels.compact_windows import (
    build_compact_windows,
    permuted,
    compute_run_signatures,
    find_similar_passages,
)
from liftlab.llm.kernels.probes import Tokens, choose_probes, build_sketches
from liftlab.llm.kernels.shingles import Shingles
from liftlab.llm.passages import (
    PassageDedupConfig,
    find_repeated_passages,
    find_passage_matches,
    remove_repeated_passages,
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
from tests.support import LARGE_SCALE_SETTINGS, index_by_key, settings

TOKEN_LISTS = st.lists(st.lists(st.integers(1, 9), max_size=25), max_size=4)


def jaccard(left: bytes, right: bytes) -> float:
    a, b = (
        {*zip(*(text.lower().split()[i:] for i in range(5)))} for text in (left, right)
    )
    return len(a & b) / len(a | b)


def find_verbatim_repeats(
    rows: list[tuple], ngram_size: int = 50
) -> list[tuple[int, int, int]]:
    """Return ``(doc_id, start, end)`` byte spans of the word n-grams that also occur in an earlier document."""
    first_doc_by_ngram, repeats = {}, []
    for doc_id, text in sorted(rows):
        matches = list(re.finditer(rb"\S+", ascii_lower(text).encode()))
        tokens = [match[0] for match in matches]
        for i in range(len(tokens) - ngram_size + 1):
            if (
                first_doc_by_ngram.setdefault(
                    hash(tuple(tokens[i : i + ngram_size])), doc_id
                )
                != doc_id
            ):
                repeats.append(
                    (doc_id, matches[i].start(), matches[i + ngram_size - 1].end())
                )
    return repeats


def edit_passage(
    passage: list[str], positions: tuple[int, ...], suffix: object = "x"
) -> str:
    """Return the passage as text, with ``suffix`` appended to the words at ``positions`` as a synthetic edit."""
    return " ".join(
        word + str(suffix) * (i in positions) for i, word in enumerate(passage)
    )


def compute_signatures(text: str) -> set[int]:
    tokens, _, _, offsets = Shingles.of([text.encode()], 5)
    return {
        signature
        for band in ([0, 1], [2, 3], [4, 5])
        for signature in compute_run_signatures(tokens, offsets, 46, band)[2]
    }


@given(TOKEN_LISTS, st.integers(1, 6))
def test_each_long_enough_passage_is_in_exactly_one_window_centered_on_its_min_hash(
    texts, width
):
    hashes = np.array(sum(texts, []), np.uint32)
    offsets = sizes_to_offsets(list(map(len, texts)))
    windows = list(zip(*build_compact_windows(hashes, offsets, width)))
    for doc_start, doc_end in zip(offsets, offsets[1:]):
        for start, stop in (
            (a, b)
            for a in range(doc_start, doc_end)
            for b in range(a + width, doc_end + 1)
        ):
            matching_centers = [
                center
                for left, center, right in windows
                if left <= start <= center < stop <= right
            ]
            assert matching_centers == [start + hashes[start:stop].argmin()]


@given(TOKEN_LISTS, st.integers(1, 6))
def test_passages_share_a_signature_iff_their_min_hashes_match(texts, width):
    tokens = np.array(sum(texts, []), np.uint64)
    offsets = sizes_to_offsets(list(map(len, texts)))
    runs = zip(*compute_run_signatures(tokens, offsets, width, [2, 3]))
    window_signatures = [
        (start, signature)
        for first, last, signature in runs
        for start in range(first, last + 1)
    ]
    expected_starts = [
        i
        for doc_start, doc_end in zip(offsets, offsets[1:])
        for i in range(doc_start, doc_end - width + 1)
    ]
    assert [start for start, _ in window_signatures] == expected_starts
    pairs = {
        (signature, *(permuted(tokens[i : i + width], n).min() for n in (2, 3)))
        for i, signature in window_signatures
    }
    assert (
        len(pairs)
        == len({pair[0] for pair in pairs})
        == len({pair[1:] for pair in pairs})
    )


def test_minimum_length_passages_at_similarity_threshold_usually_share_a_signature():
    original, replacements = np.random.default_rng(1).integers(
        2**64, size=(2, 2000, 46), dtype=np.uint64
    )
    edited = np.hstack([original[:, :41], replacements[:, 41:]])
    offsets = np.arange(2001) * 46
    bands = [[0, 1], [2, 3], [4, 5]]
    a, b = (
        [compute_run_signatures(tokens.ravel(), offsets, 46, band)[2] for band in bands]
        for tokens in (original, edited)
    )
    assert 0.94 < np.equal(a, b).any(axis=0).mean() < 0.97


def test_similar_windows_are_returned_when_merged_span_is_below_threshold():
    source, duplicate = (
        edit_passage(words(57, "stretch"), positions).encode()
        for positions in ((), (5, 51))
    )
    query_hashes, source_hashes = (
        Shingles.of([text], 5).hashes for text in (duplicate, source)
    )
    assert jaccard(duplicate, source) == 43 / 63
    assert list(find_similar_passages(query_hashes, source_hashes, 46, 0.8)) == [
        (span, span, 41 / 51) for span in (slice(0, 46), slice(7, 53))
    ]


@given(
    *[st.lists(st.integers(1, 12), min_size=6, max_size=40)] * 2,
    st.sampled_from([0.6, 0.8, 1.0]),
)
def test_matches_cover_every_qualifying_window_similar_to_a_source_window(
    query, source, threshold
):
    covered = set()
    for query_span, source_span, score in find_similar_passages(
        np.array(query), np.array(source), 6, threshold
    ):
        a, b = set(query[query_span]), set(source[source_span])
        assert (
            score == len(a & b) / len(a | b) >= threshold
            and len(query[query_span]) >= 6
        )
        covered.update(range(query_span.start, query_span.stop))
    source_windows = [set(source[i : i + 6]) for i in range(len(source) - 5)]
    for i in range(len(query) - 5):
        a, in_source = set(query[i : i + 6]), [
            token in source for token in query[i : i + 6]
        ]
        qualifies = (
            in_source[0]
            and in_source[-1]
            and sum(in_source) >= 12 * threshold / (1 + threshold)
        )
        if qualifies and any(
            len(a & b) / len(a | b) >= threshold for b in source_windows
        ):
            assert covered >= set(range(i, i + 6))


@given(
    st.lists(st.integers(1, 12), min_size=6, max_size=20),
    st.sets(st.integers(1, 12), max_size=4),
    st.data(),
)
def test_source_overlapping_uncovered_tokens_matches_a_probe(
    query, missing_tokens, data
):
    query, source = np.array(query, np.uint64), np.array(
        [token for token in query if token not in missing_tokens], np.uint64
    )
    other_counts, uncovered = np.array(
        data.draw(
            st.tuples(*[st.tuples(st.integers(0, 3), st.booleans())] * len(query))
        )
    ).T
    tokens = Tokens(
        query,
        np.zeros(len(query)),
        np.isin(query, source) + other_counts,
        uncovered > 0,
    )
    sketch = build_sketches(source, np.zeros(len(source), int), 1)
    probe_matched = any(
        (
            np.isin(probe_tokens, source)
            & (
                np.bitwise_count((probe_bits & ~sketch).view(np.uint64)).sum(axis=1)
                <= max_missing
            )
        ).any()
        for _, probe_tokens, probe_bits, max_missing in choose_probes(
            tokens, np.array([0]), np.array([len(query) - 6]), 6, 5
        )
    )
    assert probe_matched or not any(
        uncovered[span].any()
        for span, _, _ in find_similar_passages(query, source, 6, 0.6)
    )


@given(
    st.lists(st.tuples(st.integers(1, 12), st.integers(1, 6)), min_size=6, max_size=14),
    st.sets(st.integers(1, 12), max_size=3),
    st.lists(st.integers(0, 3), min_size=13, max_size=13),
    st.sets(st.integers(0, 83), min_size=1),
    st.sampled_from([(6, 5, 0.6), (6, 5, 0.7), (10, 9, 0.8)]),
)
@example(
    [(1, 1), (2, 1), (3, 6), (4, 1), (3, 6), (5, 1)], {4}, [0] * 13, {8}, (10, 9, 0.8)
)
def test_source_overlapping_uncovered_tokens_of_repetitive_run_matches_a_probe(
    token_runs, missing_tokens, other_counts, uncovered_positions, params
):
    query, (width, _, threshold) = (
        np.repeat(*zip(*token_runs)).astype(np.uint64),
        params,
    )
    source = query[~np.isin(query, [*missing_tokens])]
    uncovered = np.isin(
        range(len(query)), [i % len(query) for i in uncovered_positions]
    )
    if any(
        uncovered[span].any()
        for span, _, _ in find_similar_passages(query, source, width, threshold)
    ):
        tokens = Tokens(
            query,
            np.zeros(len(query)),
            np.isin(query, source) + np.array(other_counts)[query],
            uncovered,
        )
        sketch = build_sketches(source, np.zeros(len(source), int), 1)
        [(_, probe_tokens, probe_bits, max_missing)] = choose_probes(
            tokens, np.array([0]), np.array([len(query) - width]), *params
        )
        num_missing = np.bitwise_count((probe_bits & ~sketch).view(np.uint64)).sum(
            axis=1
        )
        assert (np.isin(probe_tokens, source) & (num_missing <= max_missing)).any()


def test_texts_sharing_only_repeated_words_are_not_candidate_pairs(spark):
    # Synthetic rows of a sparse table. The same two shingles dominate every row, but only rows with equal ids are similar.
    texts = [
        f"{'0 ' * position}id{row}{' -' * (50 - position)}"
        for position in (25, 28)
        for row in range(100)
    ]
    pair_counts = []

    def spy_partners(*args, original=overlaps.partners):
        pairs, pending = original(*args)
        pair_counts.append(pairs.count())
        return pairs, pending

    with patch.object(overlaps, "partners", spy_partners):
        matches = find_passage_matches(make_corpus(spark, enumerate(texts))).collect()
    assert {(match.doc_id, match.source_id) for match in matches} == {
        (100 + row, row) for row in range(100)
    }
    assert sum(pair_counts) <= len(texts)


def test_verified_pair_count_scales_linearly_with_template_variants(spark):
    def count_verified_pairs(num_variants: int) -> int:
        rng = random.Random(4)
        template = words(60, "template")
        pair_counts = []
        texts = [
            edit_passage(template, tuple(rng.sample(range(60), 2)), i)
            for i in range(num_variants)
        ]

        def spy_with_passages(pairs, docs, original=passages._with_passages):
            pair_counts.append(pairs.count())
            return original(pairs, docs)

        with patch.object(passages, "_with_passages", spy_with_passages):
            assert not find_passage_matches(
                make_corpus(spark, enumerate(texts))
            ).isEmpty()
        return sum(pair_counts)

    assert count_verified_pairs(4000) < 6 * count_verified_pairs(1000)


def test_matches_lightly_edited_but_not_heavily_edited_passages(spark):
    rows = []
    for seed in range(100):
        passage = words(110, seed)
        lightly_edited = [
            word + "x" * (i in (30, 80)) for i, word in enumerate(passage)
        ]
        heavily_edited = [word + "x" * (i % 15 == 7) for i, word in enumerate(passage)]
        for doc_id, variant in zip(
            range(seed, 300, 100), (passage, lightly_edited, heavily_edited)
        ):
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [
                            *words(30, ("before", doc_id)),
                            *variant,
                            *words(30, ("after", doc_id)),
                        ]
                    ),
                )
            )
    texts = {doc_id: text.encode() for doc_id, text in rows}
    matches = find_passage_matches(make_corpus(spark, rows)).collect()
    fully_matched_ids = set()
    for match in matches:
        matched_text = texts[match.doc_id][match.start : match.end]
        source_text = texts[match.source_id][match.source_start : match.source_end]
        assert (
            match.source_id == match.doc_id - 100 < 100
            and len(matched_text.split()) >= 50
        )
        assert match.similarity == jaccard(matched_text, source_text) >= 0.8
        fully_matched_ids |= (
            {match.doc_id} if len(matched_text.split()) >= 100 else set()
        )
    assert (
        len({match.doc_id for match in matches}) >= 98 and len(fully_matched_ids) >= 90
    )


def test_finds_exact_duplicates_despite_signature_collisions(spark):
    rng = random.Random(2)
    lines = [make_text(6, seed) for seed in range(12)]
    rows = [(doc_id, "\n".join(rng.choices(lines, k=6))) for doc_id in range(250)]
    with settings(spark, LARGE_SCALE_SETTINGS):
        results = index_by_key(
            find_repeated_passages(
                make_corpus(spark, rows),
                PassageDedupConfig(words=20, bands=1, band_hashes=1),
            ),
            "doc_id",
        )
    repeats = find_verbatim_repeats(rows, 20)
    assert repeats and all(
        any(a <= start and end <= b for a, b in results[doc_id].spans)
        for doc_id, start, end in repeats
    )


def test_finds_near_duplicate_when_older_version_has_same_signatures(spark):
    rows, expected = [], {}
    for base_id in range(0, 180, 3):
        older, source, duplicate = (
            edit_passage(words(50, base_id), positions)
            for positions in ((10, 40), (), (25,))
        )
        if (
            set()
            < compute_signatures(source) & compute_signatures(duplicate)
            <= compute_signatures(older)
        ):
            rows += enumerate((older, source, duplicate), base_id)
            expected[base_id + 2] = ("", [base_id + 1])
    results = (
        find_repeated_passages(make_corpus(spark, rows))
        .filter("size(spans) > 0")
        .collect()
    )
    assert (
        len(expected) > 5
        and {row.doc_id: (row.kept, row.source_ids) for row in results} == expected
    )


def test_finds_true_source_among_hundreds_of_overlap_filter_false_positives(spark):
    # Synthetic variants of one passage. Each half is unedited in many variants, so none of its shingles is rare.
    candidates = (words(50, seed) for seed in range(10))
    passage = next(
        tokens
        for tokens in candidates
        if compute_signatures(edit_passage(tokens, ()))
        & compute_signatures(edit_passage(tokens, (25,)))
    )
    source = edit_passage(passage, ())
    duplicate = edit_passage(passage, (25,))
    shared_signatures = compute_signatures(source) & compute_signatures(duplicate)
    variants = (
        edit_passage(passage, (i,), suffix)
        for i in (*range(4, 21), *range(30, 46))
        for suffix in range(40)
    )
    false_positives = [
        text for text in variants if shared_signatures <= compute_signatures(text)
    ]
    assert len(false_positives) > 200 and all(
        jaccard(text.encode(), duplicate.encode()) < 0.8 for text in false_positives
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        results = index_by_key(
            find_repeated_passages(
                make_corpus(spark, enumerate([*false_positives, source, duplicate]))
            ),
            "doc_id",
        )
    assert (
        results[len(false_positives) + 1].kept,
        results[len(false_positives) + 1].source_ids,
    ) == ("", [len(false_positives)])


def test_keeps_passage_in_first_document_and_leaves_edge_case_rows_unchanged(spark):
    passage = make_text(50, "quoted")
    short_passage = make_text(49, "short")
    unchanged = [
        (1, f"{passage} and {passage}"),
        (2, f"a {short_passage} b"),
        (3, f"c {short_passage} d"),
        *EDGE_CASE_ROWS,
    ]
    duplicate_ids = [*range(10, 700), 10, None]
    reformatted = passage.replace(" ", "\n ").replace("a", "A")
    docs = make_corpus(
        spark, unchanged + [(n, f"é{n} {reformatted} {n}.") for n in duplicate_ids]
    )
    assert collect_texts(remove_repeated_passages(docs), docs) == to_multiset(
        unchanged + [(n, f"é{n}  {n}.") for n in duplicate_ids]
    )


def test_recall_against_brute_force_window_comparison(spark):
    rng, texts = random.Random(6), []
    for doc_id in range(90):
        passage = words(rng.randint(55, 130), doc_id % 30)
        edited = edit_passage(
            passage, tuple(rng.sample(range(len(passage)), 2)), doc_id
        )
        texts.append(
            f"{make_text(20, ('before', doc_id))} {edited} {make_text(20, ('after', doc_id))}".split()
        )
    shingles = [
        np.array([hash(tuple(text[i : i + 5])) for i in range(len(text) - 4)])
        for text in texts
    ]
    results = index_by_key(
        find_repeated_passages(make_corpus(spark, enumerate(map(" ".join, texts)))),
        "doc_id",
    )

    recalled = []
    for doc_id, text in enumerate(texts):
        is_repeated = np.zeros(len(text), bool)
        for earlier_shingles in shingles[:doc_id]:
            prefix_sums = np.pad(
                (shingles[doc_id][:, None] == earlier_shingles)
                .cumsum(axis=0)
                .cumsum(axis=1),
                (1, 0),
            )
            overlap = (
                prefix_sums[46:, 46:]
                - prefix_sums[:-46, 46:]
                - prefix_sums[46:, :-46]
                + prefix_sums[:-46, :-46]
            )
            for start in np.flatnonzero((overlap / (92 - overlap) >= 0.8).any(axis=1)):
                is_repeated[start : start + 50] = True
        word_offsets = sizes_to_offsets([len(word.encode()) + 1 for word in text])[:-1]
        recalled += [
            any(span.start <= offset < span.end for span in results[doc_id].spans)
            for offset in word_offsets[is_repeated]
        ]
    assert len(recalled) > 1500 and np.mean(recalled) >= 0.9


def test_runs_with_unique_signatures_are_not_materialized_as_rows(spark):
    texts = [" ".join(words(2000, f"text{i}x")) for i in range(10)]
    row_counts = []

    def spy_written(df, path, original=workspace.written):
        written_df = original(df, path)
        row_counts.append(written_df.count())
        return written_df

    with patch.object(workspace, "written", spy_written):
        assert find_passage_matches(make_corpus(spark, enumerate(texts))).isEmpty()
    assert max(row_counts) == len(texts) * PassageDedupConfig().bands


def test_finds_duplicate_hashes_within_and_across_rows(spark):
    rng = np.random.default_rng(0)
    hashes = np.append(rng.integers(-(2**63), 2**63 - 1, 3000), [0, -1])
    hash_arrays = [
        *(rng.choice(hashes, size) for size in range(60)),
        np.full(5000, 7),
        np.array([2**63 - 1, -1, 0] * 2),
    ]
    df = spark.createDataFrame(
        [(array.tobytes(),) for array in hash_arrays], "hashes binary"
    )
    values, counts = np.unique(np.concatenate(hash_arrays), return_counts=True)
    assert (
        sorted(
            row.hash for row in find_duplicate_hashes(df, "hashes", "hash").collect()
        )
        == values[counts > 1].tolist()
    )


def test_empty_input(spark):
    assert find_repeated_passages(make_corpus(spark, [])).isEmpty()
