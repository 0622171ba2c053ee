"""Test the vectorised text primitives against pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stopclock.llm.arrays import split_by_weight
from stopclock.llm.frames import join_annotations, deduplicate_by_id, stage
from stopclock.llm.rolling import CHUNK_SIZE, rolling_hashes, winnow
from stopclock.llm.texts import TextBatch, shingles
from tests.conftest import large_input_paths
from tests.llm.corpora import index_by_id, documents, frame

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
small_texts = st.lists(st.text("ab \n\x00é", max_size=40), max_size=6)


def make_text_batch(texts: list[str]) -> TextBatch:
    return TextBatch.of(pa.array(["skipped", *texts], pa.string())[1:])


@hypothesis_settings
@given(small_texts)
def test_shingle_hashes_match_iff_words_match(texts):
    words = make_text_batch(texts).words()
    hashes, bounds = shingles(make_text_batch(texts).hashes(words), words.bounds, 3)
    word_lists = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    expected = [
        [tuple(w[i : i + 3]) for i in range(max(len(w) - 2, bool(w)))]
        for w in word_lists
    ]
    flattened = [shingle for row in expected for shingle in row]
    assert np.diff(bounds).tolist() == [len(row) for row in expected]
    assert (
        len(set(zip(flattened, hashes.tolist())))
        == len(set(flattened))
        == len(set(hashes.tolist()))
    )


def assert_winnowing_matches_brute_force(
    batch: TextBatch, k: int, window_size: int
) -> None:
    expected = {}
    for start, end in zip(batch.bounds.tolist(), batch.bounds[1:].tolist()):
        chunks = rolling_hashes(batch.data[start:end], k)
        ranks = [value >> 16 for _, hashes in chunks for value in hashes.tolist()]
        for window in range(end - start - window_size + 1):
            reversed_positions = range(window + window_size - k, window - 1, -1)
            expected[start + window] = start + min(
                reversed_positions, key=ranks.__getitem__
            )
    fingerprints = winnow(batch.data, batch.bounds, k, window_size)
    runs = zip(
        fingerprints.position.tolist(),
        fingerprints.first.tolist(),
        fingerprints.last.tolist(),
    )
    assert {
        w: pos for pos, first, last in runs for w in range(first, last + 1)
    } == expected
    assert fingerprints.position.tolist() == sorted(set(expected.values()))


@hypothesis_settings
@given(small_texts, st.integers(1, 4), st.integers(0, 6))
def test_winnowing_selects_rightmost_minimum_per_window(texts, k, extra_bytes):
    assert_winnowing_matches_brute_force(make_text_batch(texts), k, k + extra_bytes)


def test_winnowing_handles_chunk_boundaries():
    data = (
        np.random.default_rng(1).integers(0, 3, 2 * CHUNK_SIZE + 100).astype(np.uint8)
    )
    assert_winnowing_matches_brute_force(
        TextBatch(data, np.array([0, 77, len(data)])), 4, 13
    )


def test_split_by_weight_isolates_oversized_items():
    slices = split_by_weight(np.array([2, 2, 9, 0, 1, 4]), 4)
    assert [(chunk.start, chunk.stop) for chunk in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_deduplicate_by_id_keeps_one_row_per_id_and_drops_null_ids(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, None), (2, "b"), (None, "c"), (3, None)]
    )
    assert deduplicate_by_id(docs).columns == docs.columns
    assert index_by_id(deduplicate_by_id(docs).select("doc_id", "text")) == {
        1: ("a",),
        2: ("b",),
        3: (None,),
    }


def test_join_annotations_returns_same_rows_with_and_without_broadcast(spark):
    docs = frame(spark, [(1, "a"), (2, "b")], "doc_id long, text string")
    annotations = stage(
        frame(spark, [(2, "noted"), (3, "stray")], "doc_id long, note string"), "notes"
    )
    expected = {1: ("a", None), 2: ("b", "noted")}
    assert index_by_id(join_annotations(docs, annotations)) == expected
    with large_input_paths(spark):
        assert index_by_id(join_annotations(docs, annotations)) == expected


def test_unannotated_documents_skip_shuffle_with_large_annotation_table(spark, capsys):
    docs = spark.range(100).select(col("id").alias("doc_id"), F.hex("id").alias("text"))
    annotations = stage(
        docs.where("doc_id < 10").withColumnRenamed("text", "note"), "notes"
    )
    with large_input_paths(spark):
        join_annotations(docs, annotations).explain()
    _, anti_join_plan = capsys.readouterr().out.split("LeftAnti")
    assert not re.search(r"\bExchange\b", anti_join_plan)
