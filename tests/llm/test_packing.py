"""Tests that sequence packing emits each token once, minimizes padding and balances steps."""

import random
import zlib
from collections import defaultdict
from contextlib import nullcontext
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stopclock.llm.packing import (
    PackingLayout,
    assemble_sequences,
    balance_steps,
    compact_windows,
    pack_windows,
    pack_documents,
)
from stopclock.llm.queries import BYTE_TOKENIZER, sequence_packing
from stopclock.llm.tokenizer import get_tokenizer_path
from tests.conftest import large_input_paths
from tests.llm.corpora import (
    documents,
    assign_ids,
    prose,
    make_texts_with_duplicates,
    stored,
)


def pack_token_ids(texts: dict[int, str | None]) -> dict[int, bytes]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    encodings = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False)
        for doc_id, text in texts.items()
    }
    return {
        doc_id: np.array([*encoding.ids, 1], "<u4").tobytes()
        for doc_id, encoding in encodings.items()
    }


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 80), max_size=40))
def test_packs_each_token_once_with_at_most_one_partial_window(lengths):
    windows = compact_windows(pack_windows(lengths, (4, 8, 32)))
    segments = [segment for window in windows for segment in window.pieces]
    token_positions = [
        (s.document, pos)
        for s in segments
        for pos in range(s.start, s.start + s.length)
    ]
    assert sorted(token_positions) == [
        (doc_index, pos)
        for doc_index, length in enumerate(lengths)
        for pos in range(length)
    ]
    assert all(segment.length > 0 for segment in segments)
    assert all(
        0 < sum(s.length for s in w.pieces) == w.filled <= w.tier for w in windows
    )
    assert sum(window.gap > 0 for window in windows) <= 1


def test_fills_long_windows_with_whole_documents_from_shorter_tiers():
    windows = pack_windows([13, 3, 7, 1, 4], (4, 8, 16))
    actual = [
        (window.tier, [segment.length for segment in window.pieces])
        for window in windows
    ]
    assert actual == [(16, [13, 3]), (8, [7, 1]), (4, [4])]


def test_balances_tokens_and_cost_across_ranks_in_each_step():
    rng, layout = random.Random(1), PackingLayout()
    lengths = [int(rng.lognormvariate(6, 1)) + 1 for _ in range(5000)]
    load_by_step = defaultdict(lambda: np.zeros((layout.ranks, 2)))
    tiers_by_step = defaultdict(set)
    windows = compact_windows(pack_windows(lengths, layout.tiers))
    for step, rank, window in balance_steps(windows, layout):
        load_by_step[step][rank] += window.tier, window.cost
        tiers_by_step[step].add(window.tier)
    token_counts, costs = np.array(list(load_by_step.values())).T
    assert set(map(tuple, tiers_by_step.values())) == {(512,), (1024,), (2048,)}
    assert (token_counts.min(axis=0) < 2048).sum() <= len(layout.tiers)
    assert costs.mean(axis=0).sum() > 0.96 * costs.max(axis=0).sum()


def test_documents_round_trip_through_packed_sequences(spark):
    texts = assign_ids(
        [*make_texts_with_duplicates(1), prose(random.Random(1), 30_000)]
    )
    rows = [*texts.items(), *list(texts.items())[:5], (None, "no id")]
    path = get_tokenizer_path(BYTE_TOKENIZER)
    packed_df = pack_documents(documents(spark, rows), path, block_bytes=60_000)
    segments = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual = defaultdict(bytes)
    for segment in segments:
        assert 4 * segment.start == len(actual[segment.doc_id])
        actual[segment.doc_id] += sequences[segment.sequence_id][4 * segment.offset :][
            : 4 * segment.length
        ]
    assert actual == pack_token_ids(texts)
    reordered_df = pack_documents(
        documents(spark, rows[::-1]), path, block_bytes=60_000
    )
    assert sorted(reordered_df.collect()) == segments


@pytest.mark.parametrize("is_large", [False, True])
def test_multiple_blocks_produce_at_most_one_partial_step_per_tier(spark, is_large):
    rng = random.Random(2)
    layout = PackingLayout(tiers=(32, 64, 128), ranks=3)
    docs_df = documents(
        spark, {n: prose(rng, int(rng.lognormvariate(2, 1))) for n in range(600)}
    )
    with large_input_paths(spark) if is_large else nullcontext():
        packed_df = pack_documents(
            docs_df, get_tokenizer_path(BYTE_TOKENIZER), layout, block_bytes=8000
        )
        sequences = assemble_sequences(packed_df).collect()
    token_counts = defaultdict(lambda: [0] * layout.ranks)
    for sequence in sequences:
        token_counts[sequence.step_id, sequence.tier][sequence.rank] += sequence.tier
    partial_step_tiers = [
        tier
        for (_, tier), by_rank in token_counts.items()
        if by_rank != [128] * layout.ranks
    ]
    assert len(partial_step_tiers) == len(set(partial_step_tiers))
    assert max(map(max, token_counts.values())) == 128
    assert len({step for step, _ in token_counts}) == len(token_counts)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_packs_sample_documents_with_minimal_padding(spark, small_dir):
    expected = pack_token_ids(stored(small_dir, "documents", "doc_id", "text"))
    sequences = defaultdict(list)
    for segment in sequence_packing(spark, small_dir).orderBy("offset").collect():
        token_bytes = expected[segment.doc_id]
        assert segment.ids_crc32 == zlib.crc32(
            token_bytes[4 * segment.start :][: 4 * segment.length]
        )
        assert 4 * segment.doc_tokens == len(token_bytes)
        sequences[segment.sequence_id].append(segment)
    sequence_lengths = []
    for segments in sequences.values():
        *offsets, length = accumulate(
            (segment.length for segment in segments), initial=0
        )
        assert [segment.offset for segment in segments] == offsets
        sequence_lengths.append(length)
    assert 4 * sum(sequence_lengths) == sum(map(len, expected.values()))
    assert sum(length not in (512, 1024, 2048) for length in sequence_lengths) <= 1


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(documents(spark, []), get_tokenizer_path(BYTE_TOKENIZER)).count()
        == 0
    )


@pytest.mark.parametrize("tiers", [(), (0, 4), (8, 4), (4, 4)])
def test_rejects_invalid_tiers(tiers):
    with pytest.raises(ValueError):
        PackingLayout(tiers)
