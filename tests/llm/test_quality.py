"""Test the language model and quality metrics against reference code, and filtering against labels."""

import random
from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stopclock.llm import kneser_ney
from stopclock.llm.frames import to_utf8_bytes
from stopclock.llm.quality import evaluate_quality
from stopclock.llm.queries import perplexity_quality
from stopclock.llm.shards import BLOCKS_PER_COPY, replicate_shards
from tests.conftest import large_input_paths
from tests.llm.brute_force import KneserNey, quality_measures
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    frame,
    assign_ids,
    prose,
    make_texts_with_duplicates,
    stored,
)


def make_docs_with_languages(spark, texts, num_languages):
    rows = [
        (doc_id, text, doc_id % num_languages - 1) for doc_id, text in enumerate(texts)
    ]
    docs = frame(spark, rows, "doc_id long, text string, language long")
    return docs.withColumn("text", to_utf8_bytes("text"))


def test_reference_model_probabilities_sum_to_one_in_each_context():
    model = KneserNey([prose(random.Random(1), 400)], 3)
    for context in b"ka", b"\xff\xff", b"qa", b"qq":
        total = sum(model.probability(context + bytes([byte])) for byte in range(255))
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 5])
def test_scores_match_reference_model_for_seen_and_unseen_texts(spark, order):
    rng = random.Random(order)
    train_texts = [*EDGE_CASE_TEXTS, *(prose(rng, 60) for _ in range(18))]
    eval_texts = [*train_texts, *(prose(rng, 40) + " unseen" for _ in range(6))]
    references = [
        KneserNey(texts, order) for texts in (train_texts[0::2], train_texts[1::2], [])
    ]
    expected = {
        doc_id: references[doc_id % 3].entropy(text)
        for doc_id, text in enumerate(eval_texts)
    }

    model = kneser_ney.fit(
        make_docs_with_languages(spark, train_texts, 2), order, shard_entries=50
    )
    broadcast_scores = dict(
        kneser_ney.score(
            make_docs_with_languages(spark, eval_texts, 3), model
        ).collect()
    )
    sharded_scores = kneser_ney.score(
        make_docs_with_languages(spark, eval_texts, 3), model, 4000, broadcast_entries=0
    )
    assert broadcast_scores == pytest.approx(expected, abs=1e-6)
    assert dict(sharded_scores.collect()) == broadcast_scores


def test_replicated_shard_scores_match_broadcast_model(spark):
    rng = random.Random(3)
    docs = make_docs_with_languages(spark, [prose(rng, 30) for _ in range(24)], 2)
    model = kneser_ney.fit(docs, 2)
    replica_scores = kneser_ney.score(docs, model, block_bytes=50, broadcast_entries=0)
    assert model.shards == 1
    assert sorted(replica_scores.collect()) == sorted(
        kneser_ney.score(docs, model).collect()
    )


@pytest.mark.parametrize("blocks", [100, 10_000])
def test_requests_per_task_stay_bounded_as_corpus_grows(spark, blocks):
    num_shards = 20
    shards = spark.range(num_shards).toDF("shard")
    lookups = spark.range(blocks * num_shards).selectExpr(
        f"id div {num_shards}", f"id % {num_shards}"
    )
    requests, replicas = replicate_shards(
        lookups.toDF("block", "shard"), shards, blocks, num_shards
    )
    request_counts = requests.join(replicas, ["copy", "shard"]).groupBy("copy").count()
    total_requests, max_requests = request_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_requests == blocks * num_shards
    assert max_requests <= 2 * BLOCKS_PER_COPY * num_shards


def test_quality_metrics_match_brute_force(spark):
    lines = "a b\n \n \na b\na b \na b\r\n\n#*$%&|<>!\na b"
    texts = assign_ids(
        [
            *make_texts_with_duplicates(1),
            lines,
            "x x x x",
            prose(random.Random(1), 200_000),
        ]
    )
    rows = [*texts.items(), *list(texts.items())[:5], (None, "no id")]
    with large_input_paths(spark):
        actual = index_by_id(evaluate_quality(documents(spark, rows)))
    assert {doc_id: row[:6] for doc_id, row in actual.items()} == {
        doc_id: quality_measures(text) for doc_id, text in texts.items()
    }
    assert not any(
        base_failed and kept for base_failed, kept in (r[5:7] for r in actual.values())
    )


def test_upper_and_lower_perplexity_thresholds_are_per_language(spark):
    rng = random.Random(2)

    def make_noise() -> str:
        return " ".join(rng.randbytes(3).hex() for _ in range(200))

    def make_templated_text() -> str:
        return " ".join(f"{'-' * 40}{prose(rng, 1)}" for _ in range(200))

    rows = [(n, prose(rng, 200), "prose") for n in range(100)]
    rows += [(n, make_noise(), None) for n in range(100, 130)]
    rows += [
        (-1, make_noise(), "prose"),
        *((n, make_templated_text(), "prose") for n in range(200, 210)),
    ]
    result = evaluate_quality(
        frame(spark, rows, "doc_id long, text string, lang string")
    )
    exceeds_max = col("perplexity") > col("max_perplexity")
    rejected = result.where("NOT kept").select("doc_id", "base_failed", exceeds_max)
    assert index_by_id(rejected) == {-1: (False, True)} | dict.fromkeys(
        range(200, 210), (False, False)
    )


@pytest.fixture(scope="module")
def mixed(spark):
    rng = random.Random(4)
    # Synthetic low-quality texts: empty, symbol-heavy, and random noise without symbols.
    texts = {
        -1: "",
        -2: " ".join(f"#{rng.randbytes(3).hex()}" for _ in range(200)),
        -3: " ".join(rng.randbytes(3).hex() for _ in range(200)),
    }
    texts |= {n: prose(rng, 200) for n in range(97)}
    return texts, index_by_id(evaluate_quality(documents(spark, texts)))


@pytest.mark.parametrize(("copied", "is_large"), [(-1, False), (-2, False), (-3, True)])
def test_results_are_unchanged_when_a_third_of_rows_are_low_quality(
    spark, mixed, copied, is_large
):
    texts, baseline = mixed
    duplicate_ids = range(1000, 1050)
    docs = documents(spark, texts | dict.fromkeys(duplicate_ids, texts[copied]))
    with large_input_paths(spark) if is_large else nullcontext():
        actual = index_by_id(evaluate_quality(docs))
    assert {doc_id for doc_id, row in actual.items() if not row[6]} == {
        -1,
        -2,
        -3,
        *duplicate_ids,
    }
    for doc_id, row in (
        baseline | dict.fromkeys(duplicate_ids, baseline[copied])
    ).items():
        assert actual[doc_id] == pytest.approx(row)


def test_falls_back_to_base_rules_without_perplexity_thresholds(spark):
    texts = {1: None, 2: "too short", 3: " ".join(f"#{n}" for n in range(60))}
    result = evaluate_quality(documents(spark, texts)).select(
        "doc_id", "kept", "max_perplexity"
    )
    assert index_by_id(result) == {1: (False, None), 2: (False, None), 3: (True, None)}


def test_keeps_clean_and_rejects_low_quality_sample_documents(spark, sample_dir):
    labels = stored(sample_dir, "labels", "doc_id", "quality")
    passed = perplexity_quality(spark, sample_dir).where("NOT base_failed").collect()
    clean_kept, low_quality_kept = (
        [r.kept for r in passed if labels.get(r.doc_id) == label] for label in (1, 0)
    )
    assert sum(clean_kept) >= 0.97 * len(clean_kept)
    assert sum(low_quality_kept) <= 0.25 * len(low_quality_kept)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
