"""Test the vectorised suffix array against a naive sort, and deduplication against brute force."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length, sha2, size

from stopclock.llm.anchors import AnchorConfig, byte_symbols, find_candidate_passages
from stopclock.llm.bwt import build_suffix_array
from stopclock.llm.frames import select_document_texts
from stopclock.llm.queries import suffix_array_dedup
from stopclock.llm.suffix_dedup import remove_repeated_bytes
from stopclock.llm.task_files import TaskFiles
from stopclock.llm.texts import TextBatch
from tests.conftest import large_input_paths
from tests.llm.brute_force import byte_dedup
from tests.llm.corpora import (
    index_by_id,
    documents,
    assign_ids,
    make_texts_with_duplicates,
    stored,
    write_documents,
)


@pytest.mark.parametrize("seed", range(40))
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, seed):
    rng = random.Random(seed)
    alphabet = rng.choice([b"a", b"ab", b"\x00abc\xfe"])
    max_lcp = rng.choice([3, 255, 256])
    texts = [bytes(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(seed % 9)]
    batch = TextBatch.of(pa.array(texts, pa.binary()))
    files = TaskFiles(tmp_path.as_uri())
    suffix_array, lcp = build_suffix_array(
        batch, max_lcp, files, rng.choice([1, 7, 1000])
    )

    text_offsets = zip(texts, batch.bounds.tolist())
    suffixes = sorted(
        (text[i:], start + i) for text, start in text_offsets for i in range(len(text))
    )
    adjacent_pairs = zip([(b"", None), *suffixes], suffixes)
    assert suffix_array.tolist() == [start for _, start in suffixes]
    assert lcp.tolist() == [
        min(len(os.path.commonprefix([a, b])), max_lcp)
        for (a, _), (b, _) in adjacent_pairs
    ]
    assert not list(tmp_path.iterdir())


def test_suffix_array_dedup_matches_brute_force(spark, small_dir, tmp_path):
    sample = stored(small_dir, "documents", "doc_id", "text").values()
    texts = assign_ids([*make_texts_with_duplicates(1), *sample])
    actual = index_by_id(suffix_array_dedup(spark, write_documents(tmp_path, texts)))
    assert actual == byte_dedup(texts, 200)


@pytest.mark.parametrize(
    ("min_bytes", "group_limit"), [(200, 2), (24, 1), (600, 50), (1, 5)]
)
def test_splitting_skewed_anchor_groups_preserves_matches(
    spark, min_bytes, group_limit
):
    texts = assign_ids(make_texts_with_duplicates(2))
    with large_input_paths(spark):
        deduped = remove_repeated_bytes(
            documents(spark, texts), min_bytes, group_limit=group_limit
        )
        n_removed = col("n_bytes") - length("kept")
        digest = sha2("kept", 256)
        actual = index_by_id(
            deduped.select("doc_id", "n_bytes", n_removed, size("spans"), digest)
        )
    assert actual == byte_dedup(texts, min_bytes)


def test_anchor_groups_stay_within_limit_when_all_documents_share_a_line(spark):
    rng = random.Random(3)
    line = rng.randbytes(90).hex()
    texts = {
        n: f"{rng.randbytes(70).hex()}{line}{rng.randbytes(70).hex()}"
        for n in range(150)
    }
    config = AnchorConfig(byte_symbols, 200, 100, group_limit=10, within_document=True)
    candidates = find_candidate_passages(
        select_document_texts(documents(spark, texts)), config
    )
    group_sizes = candidates.groupBy("anchor").agg(
        count_distinct("content").alias("size")
    )
    assert 0 < group_sizes.agg(F.max("size")).first()[0] <= 10


def test_handles_thresholds_partial_utf8_long_texts_and_duplicate_rows(spark):
    rng = random.Random(4)
    passage, too_short, long_text = (
        rng.randbytes(n).hex() for n in (100, 100, 800_000)
    )
    rows = [
        (1, f"<{passage[:199]}é {too_short[:199]}"),
        (2, f"{long_text}>{passage[:199]}è!{too_short[:199]}"),
        *[(3, rng.randbytes(200).hex())] * 2,
        (4, None),
        (None, long_text),
    ]
    deduped = remove_repeated_bytes(documents(spark, rows), carry=("kept",))
    assert index_by_id(
        deduped.select("doc_id", "spans", "kept_text", "carried.kept")
    ) == {
        1: ([(1, 201)], f"< {too_short[:199]}", "clash"),
        2: ([(1_600_001, 1_600_201)], f"{long_text}>!{too_short[:199]}", "clash"),
        3: ([], rows[2][1], "clash"),
        4: ([], "", "clash"),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
