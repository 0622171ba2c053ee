"""Test that each corpus pipeline stage handles injected defects and preserves clean documents."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from stopclock.llm.queries import BYTE_TOKENIZER
from stopclock.llm.tokenizer import get_tokenizer_path
from tests.llm.corpora import (
    index_by_id,
    documents,
    mutate_text,
    prose,
    write_documents,
)


def test_pipeline_removes_injected_defects_and_preserves_clean_text(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {n: prose(rng, 300) for n in range(40)}
    passage = prose(rng, 60)
    dirty_texts = {
        100: None,
        101: "too short",
        102: "again and " * 200,
        103: prose(rng, 300).replace(" ", "### "),
        104: clean_texts[0],
        105: mutate_text(rng, clean_texts[1], 3),
        106: f"{prose(rng, 200)} [{passage}]",
        107: f"{prose(rng, 200)} ({passage})",
    }
    token_ids = defaultdict(list)
    for segment in sorted(
        run(spark, write_documents(tmp_path, clean_texts | dirty_texts)).collect()
    ):
        token_ids[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()

    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    decoded = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids.items()}
    assert decoded == clean_texts | {
        n: dirty_texts[n].replace(passage, "") for n in (106, 107)
    }


@pytest.mark.parametrize(("name", "stage"), STAGES[:-1])
def test_stages_preserve_schema_with_duplicate_and_null_rows(spark, name, stage):
    text = prose(random.Random(2), 100)
    docs = documents(spark, [(1, text), (1, text), (2, None), (None, text)])
    result = stage(spark, docs, "unused")
    assert result.dtypes == docs.dtypes
    actual = index_by_id(result.select("doc_id", "text", "kept"))
    assert actual.pop(1) == (text, "clash")
    assert list(actual) == ([] if name == "quality_rules" else [2])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run(spark, write_documents(tmp_path, {})).collect() == []
