"""Tests that chunked and word-cached encoding exactly match the reference tokenizer."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE

from stopclock.llm.chunk_encoding import (
    find_chunk_bounds,
    decode_documents,
    encode_documents,
)
from stopclock.llm.merges import LETTERS, PlainWordEncoder
from stopclock.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from stopclock.llm.texts import TextBatch
from stopclock.llm.tokenizer import Codec, get_tokenizer_path
from tests.conftest import large_input_paths
from tests.llm.corpora import (
    index_by_id,
    documents,
    assign_ids,
    prose,
    make_texts_with_duplicates,
    stored,
    write_documents,
)

EDGE_CASE_FRAGMENTS = [
    *" " * 6,
    *"\n\n\t\r\x00\x1c\x85\xa0    \u3000",
    *"aeÉΣİß1２.!'\u0301\u0308각日🙂",
    *[
        "the",
        "'ll",
        "'s",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|end",
        "x" * 22,
        "s,",
        "Z#",
        "\u0338",
    ],
]


def make_edge_case_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(80)))
        for _ in range(count)
    ]


def encode_with_reference_tokenizer(
    path: str, texts: dict[int, str | None]
) -> dict[int, tuple]:
    tokenizer = Tokenizer.from_file(path)
    token_ids = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    return {
        doc_id: (
            token_ids[doc_id],
            tokenizer.decode(token_ids[doc_id], skip_special_tokens=False),
        )
        for doc_id in token_ids
    }


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_word_cached_encoding_matches_reference_tokenizer(name):
    codec = Codec(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    for seed in range(3):
        texts = make_edge_case_texts(seed, 1500)
        token_ids, bounds = codec.encode(TextBatch.of(pa.array(texts)))
        expected = encode_with_reference_tokenizer(
            get_tokenizer_path(name), dict(enumerate(texts))
        ).values()
        assert [row.tolist() for row in np.split(token_ids, bounds[1:-1])] == [
            row for row, _ in expected
        ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_plain_word_encoder_matches_reference_tokenizer(name):
    rng = random.Random(5)
    encoder = PlainWordEncoder(Tokenizer.from_file(get_tokenizer_path(name)))
    alphabets = "a", "ab", "etaoinshr", "ÃÂéÉßÿaT", LETTERS
    words = [
        rng.choice(["", " "])
        + "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(1, 16)))
        for _ in range(5000)
    ]
    batch = TextBatch.of(pa.array(words))
    token_ids, bounds = encoder.encode(batch)
    expected = encode_with_reference_tokenizer(
        get_tokenizer_path(name), dict(enumerate(words))
    ).values()
    assert [row.tolist() for row in np.split(token_ids, bounds[1:-1])] == [
        row for row, _ in expected
    ]
    assert encoder.are_plain(batch).all()
    assert not encoder.are_plain(
        TextBatch.of(pa.array([" ", "a b", "a1", "a×b", "ő", "a" * 33]))
    ).any()


def test_chunk_boundaries_are_shift_resistant():
    text = prose(random.Random(1), 5000)
    chunks_per_batch = []
    for texts in ([text], ["another text", "a new start " + text]):
        batch = TextBatch.of(pa.array(texts))
        chunks_per_batch.append(
            TextBatch(batch.data, find_chunk_bounds(batch, 512)).to_arrow().tolist()
        )
    assert 20 < len(chunks_per_batch[0]) < 100
    assert len(set(chunks_per_batch[0]) - set(chunks_per_batch[1])) == 1


def test_bpe_round_trip_matches_reference_and_reuses_shared_chunks(
    spark, small_dir, tmp_path
):
    long_text = prose(random.Random(2), 200_000)
    sample = stored(small_dir, "documents", "doc_id", "text").values()
    texts = assign_ids([*make_texts_with_duplicates(1), *sample]) | {
        10: long_text,
        11: "prefix " + long_text[:50_000],
    }
    actual = index_by_id(bpe_round_trip(spark, write_documents(tmp_path, texts)))
    for doc_id, (token_ids, decoded) in encode_with_reference_tokenizer(
        get_tokenizer_path(WORD_TOKENIZER), texts
    ).items():
        hash_inputs = " ".join(map(str, token_ids)), decoded
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
        assert actual[doc_id][:3] == (len(token_ids), *digests)
    assert actual.keys() == texts.keys()
    assert actual[11][3] > 45_000


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_repairs_chunk_boundaries_in_words_combining_marks_and_special_tokens(
    spark, name
):
    texts = assign_ids(make_edge_case_texts(4, 150) * 2 + make_texts_with_duplicates(2))
    rows = [*texts.items(), *list(texts.items())[:5], (None, "no id")]
    with large_input_paths(spark):
        encoded_df = encode_documents(
            documents(spark, rows), get_tokenizer_path(name), chunk_bytes=6
        )
        actual = index_by_id(
            decode_documents(encoded_df.drop("reused"), get_tokenizer_path(name))
        )
    assert actual == encode_with_reference_tokenizer(get_tokenizer_path(name), texts)


def test_boundary_repair_expands_when_merges_span_words(spark, tmp_path):
    # A hand-written vocabulary with no pre-tokenizer, so BPE merges can cross word boundaries.
    merges = [("a", " "), ("a ", "a "), ("a a ", "a a "), ("b", " "), ("b ", "a ")]
    tokens = ["a", "b", " ", *map("".join, merges)]
    path = str(tmp_path / "tokenizer.json")
    Tokenizer(
        BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    ).save(path)
    rng = random.Random(3)
    texts = {doc_id: " ".join(rng.choices("ab", (9, 1), k=300)) for doc_id in range(30)}
    encoded_df = encode_documents(
        documents(spark, texts), path, decode=True, chunk_bytes=8
    )
    assert index_by_id(encoded_df.drop("reused")) == encode_with_reference_tokenizer(
        path, texts
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(
            documents(spark, []), get_tokenizer_path(WORD_TOKENIZER)
        ).collect()
        == []
    )
