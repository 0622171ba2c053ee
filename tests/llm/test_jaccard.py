"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from stopclock.llm.jaccard import JaccardJoin, JoinSettings
from stopclock.llm.queries import jaccard_groups
from stopclock.llm.signatures import prefix_signatures
from tests.conftest import large_input_paths
from tests.llm.brute_force import jaccard_components, find_similar_pairs
from tests.llm.corpora import (
    index_by_id,
    documents,
    mutate_text,
    assign_ids,
    prose,
    make_texts_with_duplicates,
    stored,
    write_documents,
)


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "0.9", "1"])
def test_similar_sets_share_signature_with_sufficient_overlap_bound(threshold):
    rng = np.random.default_rng(1)
    threshold = Fraction(threshold)
    for _ in range(1000):
        size = int(2 ** rng.uniform(0, 8))
        tokens = np.sort(rng.integers(0, 2**64, size, np.uint64))
        levels = rng.choice(rng.integers(1, 14, 3), size).astype(np.int8)
        # Worst case: the sets differ in as many leading tokens as the threshold allows.
        diff_indices = levels.argsort(kind="stable")[: int(size * (1 - threshold))]
        is_left = rng.random(len(diff_indices)) < rng.random()
        signature_sets = []
        for dropped in diff_indices[is_left], diff_indices[~is_left]:
            subset = np.delete(tokens, dropped), np.delete(levels, dropped)
            signatures, overlap_bounds = prefix_signatures(*subset, threshold)
            signature_sets.append(
                set(signatures[overlap_bounds >= size - len(diff_indices)].tolist())
            )
        assert signature_sets[0] & signature_sets[1]


def test_single_shared_token_produces_candidate_only_if_rare():
    rng = np.random.default_rng(2)
    token_sets = [
        np.append(np.uint64(0), np.sort(rng.integers(1, 2**64, 5000, np.uint64)))
        for _ in "ab"
    ]
    for level, expected in (1, 1), (7, 0), (12, 0):
        levels = np.full(5001, level, np.int8)
        left, right = (
            prefix_signatures(tokens, levels, Fraction(9, 10))[0]
            for tokens in token_sets
        )
        assert len(np.intersect1d(left, right)) == expected
        assert len(left) < 5000


def test_jaccard_groups_match_brute_force(spark, small_dir, tmp_path):
    sample = stored(small_dir, "documents", "doc_id", "text").values()
    words = [f"w{index}" for index in range(120)]
    chain = [" ".join(words[start : start + 21]) for start in range(60)]
    boundary_cases = [
        " ".join("abcdefghijkl"),
        " ".join("ABCDEFGHIJK"),
        "Two  WORDS",
        "É",
        "é",
    ]
    texts = [*make_texts_with_duplicates(1), *sample, *chain, *boundary_cases]
    random.Random(1).shuffle(texts)
    texts = assign_ids(texts)
    actual = index_by_id(jaccard_groups(spark, write_documents(tmp_path, texts)))
    assert actual == jaccard_components(texts, 3, 0.9)


def test_large_input_paths_find_all_edges_in_skewed_loosely_connected_group(spark):
    rng = random.Random(2)
    original = prose(rng, 120)
    texts = assign_ids(
        make_texts_with_duplicates(2)
        + [mutate_text(rng, original, n % 5) for n in range(120)]
    )
    settings = JoinSettings(
        arity_levels=(2, 5), block_bytes=30_000, postings_per_salt=20
    )
    with large_input_paths(spark):
        join = JaccardJoin(documents(spark, texts), settings)
        groups = index_by_id(join.groups())
        members = index_by_id(join.members())
        edges = join.links().collect()
    assert groups == jaccard_components(texts, 5, 0.8)
    representatives = {representative for _, representative in members.values()}
    expected = [
        (*pair, similarity)
        for pair, similarity in find_similar_pairs(texts, 5, 0.8).items()
    ]
    assert sorted(edges) == [
        edge for edge in expected if set(edge[:2]) <= representatives
    ]


def test_skewed_group_with_two_clusters_verifies_linear_number_of_pairs(
    spark, monkeypatch
):
    words = [f"w{index}" for index in range(300)]
    cluster_centers = [" ".join(words[:260]), " ".join(words[40:])]
    texts = {n: f"{cluster_centers[n % 2]} own{n}" for n in range(300)}
    original_verify = JaccardJoin._measured
    pair_counts = []

    def verify_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_measured", verify_spy)
    join = JaccardJoin(documents(spark, texts), JoinSettings(pairs_per_posting=20))
    assert index_by_id(join.groups()) == {n: (257, n % 2) for n in texts}
    assert len(pair_counts) > 2 and sum(pair_counts) < 5 * len(texts)


def test_handles_long_texts_nulls_and_duplicate_rows(spark):
    long_text = " ".join(map(str, range(200_004)))
    rows = [
        (1, long_text),
        (2, long_text + " more"),
        (3, None),
        (4, None),
        (5, "a"),
        (5, "a"),
        (None, "a"),
    ]
    actual = index_by_id(JaccardJoin(documents(spark, rows)).groups())
    assert actual == {1: (200_000, 1), 2: (200_001, 1), 3: (0, 3), 4: (0, 4), 5: (1, 5)}


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(documents(spark, [])).groups().collect() == []
