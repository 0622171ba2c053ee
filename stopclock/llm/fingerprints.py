"""Document fingerprinting by winnowing: select each window's minimum k-gram hash and its position.

Two texts that share a passage of at least ``guarantee`` bytes share a selected hash from it, while
passages shorter than ``k`` bytes never match. Hashes depend only on content, so an edit affects
only nearby hashes.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    size,
    struct,
    try_divide,
    zip_with,
)

from stopclock.llm.arrays import to_list_array
from stopclock.llm.frames import lookup, slice_batches, stage, to_utf8_bytes
from stopclock.llm.rolling import winnow
from stopclock.llm.texts import TextBatch

K, GUARANTEE = 16, 64
FINGERPRINT_SCHEMA = "struct<hashes: array<long>, positions: array<int>>"


def with_fingerprints(
    df: DataFrame, columns: Mapping[str, str], k: int = K, guarantee: int = GUARANTEE
) -> DataFrame:
    """Add fingerprint columns; ``columns`` maps each output column to its source text column.

    A fingerprint lists the selected ``hashes`` and their byte ``positions``, in text order. A text
    shorter than ``guarantee`` is treated as a single window, and one shorter than ``k`` as a single
    k-gram. Null or empty text gives an empty fingerprint. Rows are processed independently without
    a shuffle, so null and duplicate ids pass through. Existing columns are preserved unless an
    output column has the same name.
    """

    @arrow_udf(FINGERPRINT_SCHEMA)
    def fingerprint(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                _compute_fingerprints(TextBatch.of(batch["text"]), k, guarantee)
                for batch in batches
            ]
        )

    return df.withColumns(
        {
            name: fingerprint(to_utf8_bytes(text_col))
            for name, text_col in columns.items()
        }
    )


def fingerprint_similarity(left_col: str, right_col: str) -> Column:
    """Return the Jaccard similarity of two fingerprint columns' hashes, or 1 if both are empty."""
    hash_cols = col(left_col)["hashes"], col(right_col)["hashes"]
    intersection_size = size(array_intersect(*hash_cols))
    union_size = size(array_union(*hash_cols))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprint(fingerprint_col: str) -> Column:
    """Format a fingerprint column as ``position:hash`` pairs, with hashes in hexadecimal."""
    fingerprint = col(fingerprint_col)
    pairs = zip_with(
        fingerprint["positions"],
        fingerprint["hashes"],
        lambda pos, value: concat_ws(":", pos, F.hex(value)),
    )
    return array_join(pairs, " ")


def find_earlier_matches(
    docs: DataFrame, k: int = K, guarantee: int = GUARANTEE
) -> DataFrame:
    """Match each fingerprint hash to its first occurrence, if that has a smaller ``doc_id``.

    Every passage of ``guarantee`` bytes that appears in an earlier document produces a match.
    Joining only to the first occurrence keeps the output size linear, regardless of how many
    documents share a passage.
    """
    fingerprinted_df = with_fingerprints(
        docs.select("doc_id", "text"), {"marks": "text"}, k, guarantee
    )
    pairs = inline(arrays_zip("marks.hashes", "marks.positions")).alias(
        "hash", "position"
    )
    hashes_df = stage(
        fingerprinted_df.where("doc_id IS NOT NULL").select("doc_id", pairs), "marks"
    )
    location = struct(
        col("doc_id").alias("source_id"), col("position").alias("source_position")
    )
    first_seen_df = hashes_df.groupBy("hash").agg(
        F.min(location).alias("first"), F.max("doc_id").alias("last")
    )
    shared_hashes_df = lookup(
        first_seen_df.where("first.source_id < last").select("hash", "first.*")
    )
    return (
        hashes_df.join(shared_hashes_df, "hash")
        .where("source_id < doc_id")
        .drop("hash")
    )


def _compute_fingerprints(texts: TextBatch, k: int, guarantee: int) -> pa.StructArray:
    selected = winnow(texts.data, texts.bounds, k, guarantee)
    results = [
        (selected.row, selected.hash, selected.position - texts.bounds[selected.row])
    ]
    lengths = texts.lengths
    for length in np.unique(lengths[(0 < lengths) & (lengths < guarantee)]).tolist():
        row_indices = np.flatnonzero(lengths == length)
        short_texts = texts.cut(
            texts.bounds[row_indices], texts.bounds[row_indices + 1]
        )
        selected = winnow(short_texts.data, short_texts.bounds, min(k, length), length)
        results.append(
            (row_indices, selected.hash, selected.position - short_texts.bounds[:-1])
        )

    row_indices, hashes, positions = map(np.concatenate, zip(*results))
    order = np.argsort(row_indices, kind="stable")
    bounds = np.searchsorted(row_indices[order], np.arange(len(texts) + 1))
    columns = hashes[order].view(np.int64), positions[order].astype(np.int32)
    list_arrays = [to_list_array(column, bounds) for column in columns]
    return pa.StructArray.from_arrays(list_arrays, ["hashes", "positions"])
