"""Remove all passages of 200 or more bytes that are repeated in the corpus, using suffix arrays.

A single suffix array over the corpus would need one column-wise pass per byte of the longest
document. Instead, ``anchors`` splits potentially repeated text into candidate passages of a few
hundred bytes and partitions them so that identical passages are always co-located. Each task builds
the suffix arrays for its passages with ``bwt``. A suffix starts a repeat if it shares a long enough
common prefix (LCP) with an adjacent suffix in the array, or if its passage has exact duplicates.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stopclock.llm.anchors import (
    AnchorConfig,
    byte_symbols,
    compare_anchor_groups,
    build_coverage_mask,
    collect_covered_spans,
    merge_spans,
    find_candidate_passages,
)
from stopclock.llm.arrays import (
    lengths_to_bounds,
    bounds_to_row_indices,
    concat_ranges,
    row_sums,
    find_run_bounds,
    to_list_array,
)
from stopclock.llm.bwt import build_suffix_array
from stopclock.llm.frames import (
    BatchColumns,
    join_annotations,
    select_document_texts,
    map_slices,
    staged_result,
    extend_schema,
)
from stopclock.llm.task_files import TaskFiles
from stopclock.llm.texts import TextBatch
from stopclock.sources.files import ManagedFolder
from stopclock.workspace import make_unique_path

RESULT_SCHEMA = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary, kept_text string"

ANCHOR_LENGTH_RATIO = 5 / 9

# A core is encoded as a marker byte that never occurs in UTF-8, followed by three 7-bit digits.
CODE_START, CODE_BYTES = 254, 4


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    carry: tuple[str, ...] = (),
    group_limit: int = 2048,
) -> DataFrame:
    """Return each document's ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte is removed if it is part of a ``min_bytes`` substring that also occurs at another
    position, in the same or any other document, so all occurrences are removed. Spans may split a
    multi-byte character; ``kept_text`` also drops any partially removed characters. Null text is
    treated as empty. Input is deduplicated with ``frames.deduplicate_by_id``. Columns in ``carry``
    are passed through in the ``carried`` struct and other columns are ignored. Empty input yields
    an empty result. ``group_limit`` affects only the execution plan, not the result.
    """
    docs = select_document_texts(docs, carry)
    # Longer anchors give fewer false positives and less data to sort, but split the text more often.
    k = math.ceil(ANCHOR_LENGTH_RATIO * min_bytes)
    anchoring = AnchorConfig(
        byte_symbols, min_bytes, k, group_limit, within_document=True
    )
    spans = _repeated_spans(docs.select("doc_id", "text"), anchoring)
    return map_slices(
        join_annotations(docs, spans),
        _cut,
        extend_schema(docs.drop("text"), RESULT_SCHEMA),
    )


@staged_result
def _repeated_spans(docs: DataFrame, anchoring: AnchorConfig) -> DataFrame:
    scratch_dir = ManagedFolder(
        docs.sparkSession, make_unique_path(docs.sparkSession, "transforms")
    )
    find_ranges_fn = partial(_find_repeated_ranges, anchoring, scratch_dir.uri)
    candidates_df = find_candidate_passages(docs, anchoring)
    ranges_df = compare_anchor_groups(
        candidates_df, find_ranges_fn, "begins array<int>, ends array<int>"
    )
    return collect_covered_spans(ranges_df, col("begins"), col("ends"))


def _find_repeated_ranges(
    anchoring: AnchorConfig, scratch_uri: str, stretches: pa.RecordBatch
) -> BatchColumns:
    texts = TextBatch.of(stretches["content"])
    is_duplicate = stretches["copies"].to_numpy() > 1
    # Skip suffix sorting for groups in which every passage is already known to be fully duplicated.
    group_bounds = find_run_bounds(stretches["anchor"].to_numpy())
    needs_sort = (row_sums(~is_duplicate, group_bounds) > 0) & (
        np.diff(group_bounds) > 1
    )
    rows_to_sort = np.flatnonzero(needs_sort[bounds_to_row_indices(group_bounds)])

    shortened, min_lcp = _shorten_cores(stretches.take(rows_to_sort), anchoring.span)
    starts, lcp = build_suffix_array(
        shortened, int(min_lcp.max(initial=1)), TaskFiles(scratch_uri)
    )
    rows = bounds_to_row_indices(shortened.bounds)
    matches = np.flatnonzero(lcp >= min_lcp[rows[starts]])
    starts = starts[np.union1d(matches - 1, matches)]
    starts += (texts.bounds[rows_to_sort] - shortened.bounds[:-1])[rows[starts]]

    begins = np.concatenate([starts, texts.bounds[:-1][is_duplicate]])
    ends = np.concatenate([starts + anchoring.span, texts.bounds[1:][is_duplicate]])
    runs = texts.runs(build_coverage_mask(len(texts.data), begins, ends))
    row_offsets = texts.bounds[bounds_to_row_indices(runs.bounds)]
    return {
        "begins": to_list_array(runs.starts - row_offsets, runs.bounds),
        "ends": to_list_array(runs.ends - row_offsets, runs.bounds),
    }


def _shorten_cores(
    stretches: pa.RecordBatch, span: int
) -> tuple[TextBatch, np.ndarray]:
    """Dictionary-encode each passage's core and return the shortened passages and window lengths.

    The core is the byte range around the anchor that every window in the group covers, so replacing
    it with a code does not change which windows are equal. Each byte saved avoids one sorting pass.
    """
    texts = TextBatch.of(stretches["content"])
    offsets = stretches["offset"].to_numpy()
    group_bounds = find_run_bounds(stretches["anchor"].to_numpy())
    max_offset = np.maximum.reduceat(offsets, group_bounds[:-1])[
        bounds_to_row_indices(group_bounds)
    ]
    min_offset = np.minimum.reduceat(
        offsets - (texts.lengths - span), group_bounds[:-1]
    )[bounds_to_row_indices(group_bounds)]
    core_starts = texts.bounds[:-1] + offsets - min_offset
    core_lengths = span - (max_offset - min_offset)
    core_ids = (
        texts.cut(core_starts, core_starts + core_lengths)
        .to_arrow()
        .dictionary_encode()
        .indices.to_numpy()
    )

    digits = [
        np.full_like(core_ids, CODE_START),
        core_ids >> 14,
        core_ids >> 7 & 127,
        core_ids & 127,
    ]
    data = np.concatenate(
        [texts.data, np.stack(digits, axis=1).astype(np.uint8).ravel()]
    )
    code_starts = len(texts.data) + CODE_BYTES * np.arange(len(texts))
    starts = np.stack(
        [texts.bounds[:-1], code_starts, core_starts + core_lengths], axis=1
    ).ravel()
    ends = np.stack(
        [core_starts, code_starts + CODE_BYTES, texts.bounds[1:]], axis=1
    ).ravel()
    bytes_saved = core_lengths - CODE_BYTES
    shortened = TextBatch(
        data[concat_ranges(starts, ends - starts)],
        lengths_to_bounds(texts.lengths - bytes_saved),
    )
    return shortened, span - bytes_saved


def _cut(batch: pa.RecordBatch) -> BatchColumns:
    texts = TextBatch.of(batch["text"])
    is_removed, spans = merge_spans(batch, texts.bounds)
    return {
        "n_bytes": texts.lengths,
        "spans": spans,
        "kept": _drop_removed_bytes(texts, is_removed),
        "kept_text": _drop_removed_bytes(
            texts, _expand_to_char_boundaries(texts.data, is_removed)
        ),
    }


def _drop_removed_bytes(texts: TextBatch, is_removed: np.ndarray) -> pa.Array:
    lengths = texts.lengths - row_sums(is_removed, texts.bounds, np.int32)
    return TextBatch(texts.data[~is_removed], lengths_to_bounds(lengths)).to_arrow()


def _expand_to_char_boundaries(data: np.ndarray, is_removed: np.ndarray) -> np.ndarray:
    """Expand the removal mask to cover whole UTF-8 characters, which are up to four bytes long."""
    is_removed = is_removed.copy()
    is_continuation = data[1:] & 0xC0 == 0x80
    for _ in range(3):
        splits_char = is_continuation & (is_removed[1:] != is_removed[:-1])
        is_removed[1:] |= splits_char
        is_removed[:-1] |= splits_char
    return is_removed
