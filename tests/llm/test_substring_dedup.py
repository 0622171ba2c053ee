"""Test seed-and-extend deduplication against a brute-force reference that stores every window."""

import random

import pytest
from pyspark.sql.functions import sha2

from stopclock.llm.queries import substring_dedup
from stopclock.llm.substring_dedup import remove_repeated_passages
from tests.conftest import large_input_paths
from tests.llm.brute_force import word_dedup
from tests.llm.corpora import (
    index_by_id,
    documents,
    assign_ids,
    make_texts_with_duplicates,
    stored,
    write_documents,
)


def test_substring_dedup_matches_brute_force(spark, small_dir, tmp_path):
    sample = stored(small_dir, "documents", "doc_id", "text").values()
    texts = assign_ids([*make_texts_with_duplicates(1), *sample])
    actual = index_by_id(substring_dedup(spark, write_documents(tmp_path, texts)))
    assert actual == word_dedup(texts, 50)


@pytest.mark.parametrize(("min_words", "group_limit"), [(50, 2), (9, 20), (1, 1)])
def test_splitting_skewed_anchor_groups_preserves_matches(
    spark, min_words, group_limit
):
    rng = random.Random(5)
    small_vocab_texts = [
        " ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(30)
    ]
    texts = assign_ids(make_texts_with_duplicates(2) + small_vocab_texts)
    with large_input_paths(spark):
        deduped = remove_repeated_passages(
            documents(spark, texts), min_words, group_limit
        )
        actual = index_by_id(
            deduped.select("doc_id", "n_words", "n_removed", sha2("kept", 256))
        )
    assert actual == word_dedup(texts, min_words)


def test_removes_passages_meeting_min_length_from_later_documents_only(spark):
    words = [f"w{number}" for number in range(200_000)]
    rows = [
        *[(1, " ".join(words + words[:60]))] * 2,
        (2, "a " + "\n".join(words[100:149]) + " b " + "\t ".join(words[-50:]) + " c"),
        (3, " ".join(words[5:]) + " end"),
        (4, None),
        (None, " ".join(words[:99])),
    ]
    deduped = remove_repeated_passages(documents(spark, rows))
    assert index_by_id(deduped.select("doc_id", "spans", "kept")) == {
        1: ([], rows[0][1]),
        2: ([(51, 101)], " ".join(["a", *words[100:149], "b", "c"])),
        3: ([(0, 199_995)], "end"),
        4: ([], ""),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
