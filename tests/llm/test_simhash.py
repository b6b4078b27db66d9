"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest
from liftlab.llm.components import connected_components
from liftlab.llm.kernels.pivots import choose_pivots, iter_candidate_pairs
from liftlab.llm.simhash import (
    SimHashConfig,
    build_bucket_masks,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
    remove_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    to_multiset,
    make_corpus,
    make_text,
    collect_texts,
)
from tests.support import (
    LARGE_SCALE_SETTINGS,
    plans_of_checkpoints_and_writes,
    settings,
)

ROWS = (
    [(n, f"{make_text(300, n % 5)} {make_text(n % 4, n)}") for n in range(60)]
    + [(70, "One"), (71, "oNE\n")]
    + EDGE_CASE_ROWS
)


def reference_simhash(text: str | None) -> int:
    words = ascii_lower(text).encode().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(
    fingerprints: list[int], max_distance: int = 4
) -> dict[int, frozenset[int]]:
    groups = {value: frozenset([value]) for value in fingerprints}
    for a, b in combinations(groups, 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and b not in groups[a]:
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return groups


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = components([value for _, value in doc_fingerprints])
    return [
        (
            doc_id,
            fingerprint,
            min(
                {
                    other_id
                    for other_id, value in doc_fingerprints
                    if value in groups[fingerprint]
                }
                - {None},
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def flip_random_bits(value: int, num_bits: int, rng: random.Random) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_groups_match_reference_for_near_duplicates_and_edge_case_rows(spark):
    results = find_near_duplicate_groups(make_corpus(spark, ROWS)).collect()
    assert to_multiset(
        (doc_id, value % 2**64, group) for doc_id, value, group in results
    ) == to_multiset(reference_clusters(ROWS))


def test_edges_preserve_connectivity_in_chains_and_tiled_buckets(spark):
    rng = random.Random(3)
    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    fingerprints += [flip_random_bits(0, rng.randint(2, 6), rng) for _ in range(300)]
    for _ in range(150):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([4, 4, 4, 4, 4, 5]), rng)
        )
    signed_fingerprints = (
        np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        edges = find_near_duplicate_edges(
            spark.createDataFrame(zip(signed_fingerprints), "print long"),
            SimHashConfig(bucket_rows=16),
        )
        results = to_multiset(connected_components(edges))
    assert results == to_multiset(
        (value, min(group))
        for value, group in components(signed_fingerprints).items()
        if value != min(group)
    )


@pytest.mark.parametrize("count", [10, 10**7, 10**10, 10**13])
def test_similar_fingerprints_share_a_bucket_at_any_corpus_size(count):
    rng = random.Random(count)
    masks = build_bucket_masks(count, SimHashConfig())
    assert all(
        any(not mask & flipped_bits for mask in masks)
        for flipped_bits in (flip_random_bits(0, 4, rng) for _ in range(3000))
    )


def test_pivots_prune_nearly_all_dissimilar_pairs():
    fingerprints = np.random.default_rng(5).integers(2**64, size=1000, dtype=np.uint64)
    assert (
        sum(
            len(left)
            for left, _ in iter_candidate_pairs(
                fingerprints, np.zeros(1000, int), choose_pivots(32), 4
            )
        )
        < 10
    )


def test_long_shuffled_path_forms_one_component(spark):
    nodes = random.Random(4).sample(range(500), 500)
    edges = spark.createDataFrame(zip(nodes, nodes[1:]), "a long, b long")
    assert to_multiset(connected_components(edges)) == to_multiset(
        (node, 0) for node in range(1, 500)
    )


def test_edges_of_high_degree_node_are_salted_across_partitions(spark):
    edges = spark.range(400).selectExpr("200L AS a", "id AS b")
    with settings(
        spark, LARGE_SCALE_SETTINGS
    ), plans_of_checkpoints_and_writes() as plans:
        assert to_multiset(connected_components(edges)) == to_multiset(
            (node, 0) for node in range(1, 400)
        )
    assert set(re.findall(r"hashpartitioning\((\w+)#\w+, salt#", "".join(plans))) == {
        "node",
        "parent",
    }


def test_deduplication_keeps_one_row_per_group(spark):
    text = make_text(900, "original")
    rows = [
        (5, text),
        (5, text),
        (6, f"{text} more"),
        (None, text),
        (None, "alone"),
        (8, None),
        (9, ""),
        (5, "other"),
    ]
    docs = make_corpus(spark, rows)
    assert collect_texts(remove_near_duplicates(docs), docs) == to_multiset(
        [(5, text), (None, "alone"), (8, None), (5, "other")]
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).isEmpty()
