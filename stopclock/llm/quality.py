"""Filter out documents that are too short, too repetitive, or perplexity outliers in their language.

A language model (``kneser_ney``) is trained on texts that pass the base rules and have a low symbol
ratio, so that it does not learn from junk. A model overfits its training data, so each language is
split into two folds by text hash and each fold is scored by the model trained on the other. Noise
has higher perplexity than prose and templated text has lower, so there is both an upper and a lower
threshold. Both are derived from the scored texts that pass the same rules. Exact duplicates within
a language count only once, for both training and thresholds.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lit,
    percentile,
    sha2,
    unhex,
    xxhash64,
)

from stopclock.llm import kneser_ney
from stopclock.llm.arrays import mix64, bounds_to_row_indices, row_sums, find_run_bounds
from stopclock.llm.frames import (
    BatchColumns,
    deduplicate_by_id,
    lookup,
    map_slices,
    stage,
    to_utf8_bytes,
)
from stopclock.llm.texts import Spans, TextBatch, shingles
from stopclock.operators.sieve import bloom_sieve
from stopclock.operators.sizing import SizedDataFrame, measure_size

METRICS_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, language long"
)
SYMBOL_LOOKUP_TABLE = bytes(byte in b"#*$%&|<>" for byte in range(256))
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualitySettings:
    """Quality filter settings.

    The accepted range extends ``fence`` interquartile ranges beyond the log-perplexity quartiles,
    and at least a factor of ``min_ratio`` in perplexity, even when the variance is very low.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_teaching_symbol_percent: int = 10
    order: int = 5
    fence: float = 3.0
    min_ratio: float = 2.0

    def base_failed(self, metrics: BatchColumns | DataFrame) -> np.ndarray | Column:
        """Return whether each document is too short or too repetitive."""
        n_words = metrics["n_words"]
        is_repetitive = (
            100 * metrics["n_repeat_words"] > self.max_repeat_percent * n_words
        )
        return (n_words < self.min_words) | is_repetitive

    def may_teach(self, metrics: BatchColumns | DataFrame) -> np.ndarray | Column:
        """Return whether each document passes the base rules and the symbol limit for training."""
        symbol_limit = self.max_teaching_symbol_percent * metrics["n_words"]
        return ~self.base_failed(metrics) & (100 * metrics["n_symbols"] <= symbol_limit)


def evaluate_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return each document's metrics, per-byte ``perplexity``, thresholds and ``kept`` flag.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words in repeated trigrams. ``base_failed`` flags
    documents that are too short or repetitive, including null or empty ones. Perplexity thresholds
    are inclusive. A fold with no training candidates has null thresholds, in which case only the
    base rules apply. A null ``lang`` is treated as a separate language. Input is deduplicated with
    ``frames.deduplicate_by_id`` and other columns are ignored. Empty input yields an empty result.
    """
    docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text", "lang"))
    docs = docs.withColumn("text", to_utf8_bytes("text")).withColumn(
        "half", xxhash64("text") < 0
    )
    duplicate_ids = _find_exact_duplicate_ids(docs)
    train_df = _exclude_ids(docs, duplicate_ids).select(
        "text", xxhash64("lang", "half").alias("language")
    )
    model = kneser_ney.fit(
        train_df, settings.order, partial(_is_training_candidate, settings)
    )
    docs = docs.select(
        "doc_id", "text", xxhash64("lang", ~col("half")).alias("language")
    )
    metrics_df = map_slices(docs, _compute_text_metrics, METRICS_SCHEMA)
    scored_df = stage(
        metrics_df.join(kneser_ney.score(docs, model), "doc_id"), "measures"
    )

    base_failed = settings.base_failed(scored_df)
    entropy = col("entropy")
    in_range = coalesce(entropy.between(col("lower"), col("upper")), lit(True))
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & in_range,
        "perplexity": exp(entropy),
        "min_perplexity": exp("lower"),
        "max_perplexity": exp("upper"),
    }
    calibration_df = scored_df.where(settings.may_teach(scored_df)).join(
        duplicate_ids.rows, "doc_id", "left_anti"
    )
    joined_df = scored_df.join(
        lookup(_compute_language_thresholds(calibration_df, settings)),
        "language",
        "left",
    )
    return joined_df.withColumns(result_columns).drop(
        "language", "entropy", "lower", "upper"
    )


def _find_exact_duplicate_ids(docs: DataFrame) -> SizedDataFrame:
    """Return the ids of documents with the same text and language as one with a smaller id."""
    hashed_df = docs.select("doc_id", "lang", unhex(sha2("text", 256)).alias("content"))
    canonical_df = hashed_df.groupBy("lang", "content").agg(
        F.min("doc_id").alias("doc_id")
    )
    return measure_size(
        stage(docs.select("doc_id").join(canonical_df, "doc_id", "left_anti"), "copies")
    )


def _exclude_ids(docs: DataFrame, ids: SizedDataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``ids``, shuffling only rows that a Bloom filter cannot rule out."""
    if ids.is_broadcast:
        return docs.join(ids.rows, "doc_id", "left_anti")
    candidates_df, unmatched_df = bloom_sieve(docs, ids.rows)
    return candidates_df.join(ids.rows, "doc_id", "left_anti").unionByName(unmatched_df)


def _compute_language_thresholds(
    scored_df: DataFrame, settings: QualitySettings
) -> DataFrame:
    # Round to limit the number of distinct values the exact percentile stores per language.
    quartiles = percentile(F.round("entropy", 3), [0.25, 0.75])
    iqr_margin = settings.fence * (quartiles[1] - quartiles[0])
    margin = greatest(iqr_margin, lit(math.log(settings.min_ratio)))
    thresholds = (quartiles[0] - margin).alias("lower"), (quartiles[1] + margin).alias(
        "upper"
    )
    return scored_df.groupBy("language").agg(*thresholds)


def _is_training_candidate(
    settings: QualitySettings, batch: pa.RecordBatch
) -> np.ndarray:
    return settings.may_teach(_compute_text_metrics(batch))


def _compute_text_metrics(batch: pa.RecordBatch) -> BatchColumns:
    texts = TextBatch.of(batch["text"])
    words = texts.words()
    word_bytes = row_sums(words.ends - words.starts, words.bounds)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": word_bytes - texts.count(texts.data & 0xC0 == 0x80),
        "n_symbols": texts.count(
            np.frombuffer(texts.data.tobytes().translate(SYMBOL_LOOKUP_TABLE), bool)
        ),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_words(texts, words),
    }


def _count_duplicate_lines(texts: TextBatch, words: Spans) -> np.ndarray:
    lines = texts.runs(texts.data != 10)
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    rows = bounds_to_row_indices(lines.bounds)[has_word]
    order, run_bounds = _group_equal_hashes_by_row(texts.hashes(lines)[has_word], rows)
    return np.bincount(np.delete(rows[order], run_bounds[:-1]), minlength=len(texts))


def _count_repeated_words(texts: TextBatch, words: Spans) -> np.ndarray:
    shingle_hashes, bounds = shingles(texts.hashes(words), words.bounds, REPEAT_WINDOW)
    rows = bounds_to_row_indices(bounds)
    order, run_bounds = _group_equal_hashes_by_row(shingle_hashes, rows)
    repeated = order[np.repeat(np.diff(run_bounds) > 1, np.diff(run_bounds))]
    first_words = repeated + (words.bounds - bounds)[rows[repeated]]
    covered = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        covered[first_words + offset] = True
    return row_sums(covered, words.bounds)


def _group_equal_hashes_by_row(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal hashes within each row, and the bounds of each group."""
    keys = hashes ^ mix64(rows.view(np.uint64))
    order = keys.argsort()
    return order, find_run_bounds(keys[order])
