"""Group candidate duplicate passages from across the corpus into small groups by anchor.

A *window* is ``span`` consecutive symbols (bytes or words). Winnowing assigns it an *anchor*, a
fingerprint that depends only on its content, so equal windows have the same anchor at the same
offset. A *passage* is the text covered by consecutive windows that share an anchor. All duplicates
of a window are therefore found by comparing the passages with its anchor, and passages with a
unique anchor can be skipped.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    xxhash64,
)

from stopclock.llm.arrays import (
    lengths_to_bounds,
    from_list_array,
    mix64,
    bounds_to_row_indices,
    split_by_weight,
    concat_ranges,
    find_run_bounds,
    to_list_array,
)
from stopclock.llm.frames import (
    SLICE_BYTES,
    BatchColumns,
    lookup,
    map_batches,
    slice_batches,
    stage,
)
from stopclock.llm.rolling import winnow
from stopclock.llm.texts import Spans, TextBatch

PASSAGE_SCHEMA = "doc_id long, starts array<int>, anchor long, offset int, length int, content binary"
SPLIT_FACTOR = 6


class SymbolBatch(NamedTuple):
    """The symbols of a batch of texts, with a function that maps symbol ranges to their bytes."""

    values: np.ndarray
    bounds: np.ndarray
    cut: Callable[[np.ndarray, np.ndarray], TextBatch]


def byte_symbols(texts: TextBatch) -> SymbolBatch:
    """Tokenize texts into one symbol per byte."""
    return SymbolBatch(texts.data, texts.bounds, texts.cut)


def word_symbols(texts: TextBatch) -> SymbolBatch:
    """Tokenize texts into one symbol per word. A symbol's bytes are the word plus one space."""
    words = texts.words()
    spaced_words = texts.spaced(words)

    def slice_words(starts: np.ndarray, ends: np.ndarray) -> TextBatch:
        return spaced_words.cut(spaced_words.bounds[starts], spaced_words.bounds[ends])

    return SymbolBatch(texts.hashes(words), words.bounds, slice_words)


@dataclass(frozen=True)
class AnchorConfig:
    """Anchors are ``k`` symbols long. A group holds at most ``group_limit`` distinct passages."""

    symbols: Callable[[TextBatch], SymbolBatch]
    span: int
    k: int
    group_limit: int
    within_document: bool


def find_candidate_passages(docs: DataFrame, anchoring: AnchorConfig) -> DataFrame:
    """Return candidate duplicate passages, each with its ``starts`` in a document and a ``digest``.

    ``offset`` is the anchor's position in the passage. Anchors are counted across the corpus
    without their text, then the unique ones are joined back to their documents to be skipped.
    """
    anchors = map_batches(
        docs,
        partial(_extract_anchors, anchoring),
        "doc_id long, anchor long, count int",
    )
    occurrences = F.sum("count") if anchoring.within_document else count("*")
    anchor_counts = anchors.groupBy("anchor").agg(
        occurrences.alias("uses"), F.min("doc_id").alias("doc_id")
    )
    # A unique anchor has exactly one doc_id, which avoids a join on anchor and its hot keys.
    unique_by_doc = (
        anchor_counts.where("uses = 1").repartition("doc_id").groupBy("doc_id")
    )
    candidates = docs.join(
        unique_by_doc.agg(collect_list("anchor").alias("lone")), "doc_id", "left"
    )
    passages = _stage_passages(
        map_batches(candidates, partial(_extract_passages, anchoring), PASSAGE_SCHEMA)
    )
    return _split_skewed_groups(passages, anchoring)


def compare_anchor_groups(
    passages: DataFrame, compare: Callable[[pa.RecordBatch], BatchColumns], schema: str
) -> DataFrame:
    """Apply ``compare`` to the anchor groups and join its output columns back to the passages.

    ``compare`` receives batches of complete groups, sorted by anchor and ``first_doc``. Identical
    passages are deduplicated to one row, with their count in ``copies`` and their lowest document
    id in ``first_doc``.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in _align_batches_to_groups(batches):
            yield {
                "anchor": batch["anchor"],
                "digest": batch["digest"],
                **compare(batch),
            }

    distinct_passages = passages.groupBy("anchor", "digest", "offset", "content").agg(
        F.sum(F.size("starts")).alias("copies"), F.min("doc_id").alias("first_doc")
    )
    num_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = distinct_passages.repartition(
        num_partitions, "anchor"
    ).sortWithinPartitions("anchor", "first_doc")
    results = stage(
        map_batches(grouped, compare_batches, f"anchor long, digest long, {schema}"),
        "verdicts",
    )
    return passages.drop("content").join(results, ["anchor", "digest"])


def collect_covered_spans(
    passages: DataFrame, begins: Column, ends: Column
) -> DataFrame:
    """Collect passage-relative spans per document as absolute ``begins`` and ``ends``, unmerged."""
    spans = passages.select(
        "doc_id", "starts", inline(arrays_zip(begins, ends)).alias("begin", "end")
    )
    occurrences = spans.select(
        "doc_id", "begin", "end", explode("starts").alias("start")
    )
    doc_begins, doc_ends = (
        collect_list(col("start") + col(name)) for name in ("begin", "end")
    )
    by_document = occurrences.repartition("doc_id").groupBy("doc_id")
    return by_document.agg(doc_begins.alias("begins"), doc_ends.alias("ends"))


def merge_spans(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Merge ``collect_covered_spans`` output into a symbol coverage mask and per-text spans."""
    begins, span_bounds = from_list_array(batch["begins"])
    text_offsets = np.repeat(bounds[:-1], np.diff(span_bounds))
    covered = build_coverage_mask(
        bounds[-1],
        begins + text_offsets,
        from_list_array(batch["ends"])[0] + text_offsets,
    )
    runs = TextBatch(covered, bounds).runs(covered)
    text_offsets = np.repeat(bounds[:-1], np.diff(runs.bounds))
    merged_spans = pa.StructArray.from_arrays(
        [runs.starts - text_offsets, runs.ends - text_offsets], ["start", "end"]
    )
    return covered, to_list_array(merged_spans, runs.bounds)


def build_coverage_mask(size: int, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the ranges."""
    begins, ends = np.sort(begins), np.sort(ends)
    begins[1:] = np.maximum(begins[1:], ends[:-1])
    edges = np.concatenate([[0], np.stack([begins, ends], axis=1).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def _extract_anchors(
    anchoring: AnchorConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[BatchColumns]:
    """Yield each document's distinct anchors with their occurrence counts."""
    for batch in slice_batches(batches):
        symbols = anchoring.symbols(TextBatch.of(batch["text"]))
        anchors = winnow(symbols.values, symbols.bounds, anchoring.k, anchoring.span)
        doc_anchor_keys = mix64(anchors.hash) + anchors.row.view(np.uint64)
        order = doc_anchor_keys.argsort()
        run_bounds = find_run_bounds(doc_anchor_keys[order])
        anchors = anchors.where(order[run_bounds[:-1]])
        doc_ids = batch["doc_id"].take(anchors.row)
        yield {
            "doc_id": doc_ids,
            "anchor": anchors.hash.view(np.int64),
            "count": np.diff(run_bounds),
        }


def _extract_passages(
    anchoring: AnchorConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[BatchColumns]:
    for batch in slice_batches(batches):
        symbols = anchoring.symbols(TextBatch.of(batch["text"]))
        anchors = winnow(symbols.values, symbols.bounds, anchoring.k, anchoring.span)
        is_unique = pc.is_in(
            pa.array(anchors.hash.view(np.int64)), batch["lone"].flatten()
        )
        anchors = anchors.where(~is_unique.to_numpy(zero_copy_only=False))
        for chunk_slice in split_by_weight(
            anchors.last - anchors.first + anchoring.span, SLICE_BYTES // 4
        ):
            chunk = anchors.where(chunk_slice)
            key_columns = {
                "doc_id": batch["doc_id"].take(chunk.row),
                "anchor": chunk.hash.view(np.int64),
                "offset": chunk.position - chunk.first,
                "length": chunk.last - chunk.first + anchoring.span,
                "content": symbols.cut(
                    chunk.first, chunk.last + anchoring.span
                ).to_arrow(),
            }
            # Deduplicate here, since text with a short period repeats the same passage many times.
            table = pa.table(
                key_columns | {"start": chunk.first - symbols.bounds[chunk.row]}
            )
            deduplicated = table.group_by(
                list(key_columns), use_threads=False
            ).aggregate([("start", "list")])
            columns = (column.combine_chunks() for column in deduplicated.columns)
            yield dict(zip([*key_columns, "starts"], columns))


def _stage_passages(passages: DataFrame) -> DataFrame:
    return stage(
        passages.withColumn("digest", xxhash64("offset", "content")), "stretches"
    )


def _split_skewed_groups(passages: DataFrame, anchoring: AnchorConfig) -> DataFrame:
    """Split hot anchor groups until none exceeds ``group_limit``, without missing any duplicates."""
    within_limit = []
    width = anchoring.span - anchoring.k + 1
    while width > 1:
        group_sizes = passages.groupBy("anchor").agg(
            count_distinct("digest").alias("size")
        )
        hot_anchors = lookup(
            group_sizes.where(col("size") > anchoring.group_limit).select("anchor")
        )
        if hot_anchors.isEmpty():
            break
        width = math.ceil(width / SPLIT_FACTOR)
        within_limit.append(passages.join(hot_anchors, "anchor", "left_anti"))
        split = partial(_split_passages, anchoring, width)
        passages = passages.join(hot_anchors, "anchor", "left_semi")
        passages = _stage_passages(map_batches(passages, split, PASSAGE_SCHEMA))
    return reduce(DataFrame.unionByName, within_limit, passages)


def _split_passages(
    anchoring: AnchorConfig, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[BatchColumns]:
    """Bucket windows into bands of ``width`` anchor offsets and rekey by each band's shared text.

    The shared text acts as a longer anchor. At width 1 it is the whole window, so each group has
    one distinct passage.
    """
    for batch in slice_batches(batches, "content", SLICE_BYTES // SPLIT_FACTOR):
        symbols = anchoring.symbols(TextBatch.of(batch["content"]))
        max_offsets = batch["offset"].to_numpy().astype(np.int64)
        min_offsets = max_offsets - (np.diff(symbols.bounds) - anchoring.span)
        band_counts = max_offsets // width - min_offsets // width + 1
        rows = bounds_to_row_indices(lengths_to_bounds(band_counts))
        band_min = concat_ranges(min_offsets // width, band_counts) * width
        band_max = np.minimum(band_min + width - 1, anchoring.span - anchoring.k)

        anchor_positions = (symbols.bounds[:-1] + max_offsets)[rows]
        shared_text = symbols.cut(
            anchor_positions - band_min, anchor_positions - band_max + anchoring.span
        )
        keys = shared_text.hashes(
            Spans(shared_text.bounds[:-1], shared_text.bounds[1:], shared_text.bounds)
        )
        offsets = np.minimum(band_max, max_offsets[rows])
        lengths = offsets - np.maximum(band_min, min_offsets[rows]) + anchoring.span
        starts, bounds = from_list_array(batch["starts"].take(rows))
        yield {
            "doc_id": batch["doc_id"].take(rows),
            "starts": to_list_array(
                starts + np.repeat(max_offsets[rows] - offsets, np.diff(bounds)), bounds
            ),
            "anchor": mix64(keys + band_min.view(np.uint64)).view(np.int64),
            "offset": offsets,
            "length": lengths,
            "content": symbols.cut(
                anchor_positions - offsets, anchor_positions - offsets + lengths
            ).to_arrow(),
        }


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by anchor so that no anchor group is split across batches."""
    pending = []
    for batch in slice_batches(batches, "content"):
        batch = pa.concat_batches([*pending, batch])
        anchors = batch["anchor"].to_numpy()
        split_index = (
            int(np.searchsorted(anchors, anchors[-1]))
            if batch.nbytes >= SLICE_BYTES
            else 0
        )
        pending = [batch[split_index:]]
        if split_index:
            yield batch[:split_index]
    yield from pending
