"""Remove passages of 50 or more words that occur in an earlier document, using seed-and-extend.

Documents are joined on their winnowed anchors (see ``anchors``); every shared passage of the
minimum length is guaranteed to contain one. A seed pairs an anchor in one document with the same
anchor in an earlier document. Each seed is extended word by word in both directions, and matches
that reach the minimum length are recorded. Overlapping matches from adjacent anchors are merged
into maximal repeats.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, when

from stopclock.llm.anchors import (
    AnchorConfig,
    compare_anchor_groups,
    collect_covered_spans,
    merge_spans,
    find_candidate_passages,
    word_symbols,
)
from stopclock.llm.arrays import (
    lengths_to_bounds,
    bounds_to_row_indices,
    split_by_weight,
    concat_ranges,
    row_sums,
    find_run_bounds,
)
from stopclock.llm.frames import (
    BatchColumns,
    join_annotations,
    select_document_texts,
    map_slices,
    staged_result,
)
from stopclock.llm.texts import Spans, TextBatch

RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, "
    "kept string"
)
SEED_BATCH_SIZE = 1 << 13


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, group_limit: int = 256
) -> DataFrame:
    """Return each document's removed word ``spans`` and its ``kept`` words, joined by spaces.

    A word is removed if it is part of a sequence of ``min_words`` words that also occurs in a
    document with a smaller id. The first occurrence is therefore retained, as are repeats within a
    single document. Words are delimited by ASCII whitespace and compared exactly; null text has no
    words. Input is deduplicated with ``frames.deduplicate_by_id`` and other columns are ignored.
    Empty input yields an empty result.

    Identical contexts around an anchor are extended only once, and an anchor with more than
    ``group_limit`` distinct contexts is lengthened until it has fewer. This keeps the cost linear
    without missing matches.
    """
    docs = select_document_texts(docs)
    anchoring = AnchorConfig(
        word_symbols, min_words, max(min_words // 3, 1), group_limit, False
    )
    return map_slices(
        join_annotations(docs, _repeated_spans(docs, anchoring)), _cut, RESULT_SCHEMA
    )


@staged_result
def _repeated_spans(docs: DataFrame, anchoring: AnchorConfig) -> DataFrame:
    extend_fn = partial(_extend_seeds, anchoring.span)
    candidates_df = find_candidate_passages(docs, anchoring)
    matches_df = compare_anchor_groups(
        candidates_df, extend_fn, "first_doc long, begin int, end int"
    )

    is_duplicate = col("doc_id") > col("first_doc")
    begin = when(is_duplicate, 0).otherwise(col("begin"))
    end = when(is_duplicate, col("length")).otherwise(col("end"))
    return collect_covered_spans(
        matches_df.where(begin < end), array(begin), array(end)
    )


def _extend_seeds(min_words: int, stretches: pa.RecordBatch) -> BatchColumns:
    """Return the range of each candidate passage covered by long matches with earlier documents.

    Every match includes the passage's anchor, so their union is a single contiguous range.
    """
    offsets = stretches["offset"].to_numpy()
    first_docs = stretches["first_doc"].to_numpy()
    word_matrix = _align_words_on_anchor(
        TextBatch.of(stretches["content"]), offsets, min_words
    )
    group_bounds = find_run_bounds(stretches["anchor"].to_numpy())
    rows = np.arange(len(word_matrix))
    group_starts = group_bounds[bounds_to_row_indices(group_bounds)]
    max_left = np.zeros_like(rows)
    max_right = np.zeros_like(rows)

    for chunk in split_by_weight(rows - group_starts, SEED_BATCH_SIZE):
        counts = rows[chunk] - group_starts[chunk]
        later = np.repeat(rows[chunk], counts)
        earlier = concat_ranges(group_starts[chunk], counts)
        is_equal = word_matrix[later] == word_matrix[earlier]
        left = is_equal[:, min_words - 1 :: -1].argmin(axis=1)
        right = is_equal[:, min_words:].argmin(axis=1)
        is_match = (left + right >= min_words) & (
            first_docs[earlier] < first_docs[later]
        )
        np.maximum.at(max_left, later[is_match], left[is_match])
        np.maximum.at(max_right, later[is_match], right[is_match])
    return {
        "first_doc": first_docs,
        "begin": offsets - max_left,
        "end": offsets + max_right,
    }


def _align_words_on_anchor(
    texts: TextBatch, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Build a matrix of word ids with one row per passage and each anchor in column ``radius``.

    Each row is padded with at least one cell on each side, using a sentinel unique to that row.
    """
    words = texts.words()
    word_ids = texts.spaced(words).to_arrow().dictionary_encode().indices.to_numpy()
    word_matrix = np.repeat(
        ~np.arange(len(texts), dtype=np.int32)[:, None], 2 * radius + 1, axis=1
    )
    word_matrix[
        bounds_to_row_indices(words.bounds),
        concat_ranges(radius - offsets, np.diff(words.bounds)),
    ] = word_ids
    return word_matrix


def _cut(batch: pa.RecordBatch) -> BatchColumns:
    texts = TextBatch.of(batch["text"])
    words = texts.words()
    is_removed, spans = merge_spans(batch, words.bounds)
    n_words = np.diff(words.bounds)
    n_removed = row_sums(is_removed, words.bounds)
    kept_words = Spans(
        words.starts[~is_removed],
        words.ends[~is_removed],
        lengths_to_bounds(n_words - n_removed),
    )
    spaced_words = texts.spaced(kept_words)
    kept_text = pc.binary_slice(
        TextBatch(spaced_words.data, spaced_words.bounds[kept_words.bounds]).to_arrow(),
        0,
        -1,
    )
    return {
        "n_words": n_words,
        "n_removed": n_removed,
        "spans": spans,
        "kept": kept_text,
    }
