"""Tests for the match guarantee and similarity scores of winnowing fingerprints."""

import random

import pytest

from stopclock.llm.fingerprints import (
    GUARANTEE,
    K,
    format_fingerprint,
    find_earlier_matches,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, documents, frame, prose


def random_letters(rng: random.Random, length: int) -> str:
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))


def test_matches_passages_of_guaranteed_length_but_not_shorter_than_k(spark):
    rng = random.Random(1)
    texts = {0: random_letters(rng, 5000)}
    for doc_id in range(1, 81):
        start = rng.randrange(4900)
        length = GUARANTEE if doc_id % 2 else K - 1
        passage = texts[0][start : start + length]
        texts[doc_id] = (
            f"{random_letters(rng, doc_id)}{doc_id}{passage}{doc_id}{random_letters(rng, 80 - doc_id)}"
        )
    matches = (
        find_earlier_matches(documents(spark, texts)).where("source_id = 0").collect()
    )
    assert {match.doc_id for match in matches} == set(range(1, 81, 2))
    for doc_id, position, _, source_position in matches:
        assert texts[doc_id][position:][:K] == texts[0][source_position:][:K]


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(2)
    text = prose(rng, 250_000)
    other_text = prose(rng, 250_000)
    prefix_length = 3 * len(text) // 4
    rows = [
        (1, text, text),
        (2, text, text[:prefix_length] + other_text[: len(text) - prefix_length]),
        (3, random_letters(rng, 900), random_letters(rng, 900)),
        (4, None, ""),
        (5, "", "x"),
    ]
    pairs_df = frame(spark, rows, "id long, a string, b string")
    fingerprints_df = with_fingerprints(pairs_df, {"a": "a", "b": "b"})
    actual = dict(
        fingerprints_df.select("id", fingerprint_similarity("a", "b")).collect()
    )
    assert actual == {1: 1, 2: pytest.approx(0.6, abs=0.05), 3: 0, 4: 1, 5: 0}


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[::-1],
        *("y" * length for length in (1, 2, K - 1, K)),
    ]
    fingerprints_df = with_fingerprints(
        documents(spark, dict(enumerate(texts))), {"hash": "text"}
    )
    actual = index_by_id(
        fingerprints_df.select("doc_id", "text", format_fingerprint("hash"))
    ).values()
    pairs = {(text or "", fingerprint) for text, fingerprint in actual}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert dict(pairs)[""] == ""


def test_preserves_row_count(spark):
    for rows in [], [(None, None), (1, "a"), (1, "a")]:
        fingerprints_df = with_fingerprints(documents(spark, rows), {"marks": "text"})
        assert len(fingerprints_df.collect()) == len(rows)
        assert find_earlier_matches(documents(spark, rows)).count() == 0
