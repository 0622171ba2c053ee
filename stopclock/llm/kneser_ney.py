"""Per-language byte n-gram models with interpolated modified Kneser-Ney smoothing.

Estimation follows Chen and Goodman (1998). Bytes need no vocabulary or tokenization, so no n-gram
is pruned. A context has at most 256 continuations, so grouping by context causes no data skew.
Spark counts and discounts the n-grams. The model is stored as sorted arrays of 64-bit hashes with
one value per hash: either an n-gram's discounted probability or a context's log backoff weight.

N-grams are packed into little-endian integers. Inputs need a binary ``text`` column and a long
``language`` id.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    element_at,
    expr,
    least,
    lit,
    log,
    octet_length,
    pmod,
    shiftright,
    size,
    stack,
    try_divide,
    when,
    xxhash64,
)

from stopclock.llm.arrays import (
    lengths_to_bounds,
    distinct,
    from_list_array,
    mix64,
    row_sums,
    sorted_unique,
    to_list_array,
)
from stopclock.llm.frames import (
    BLOCK_BYTES,
    ROW_BYTES,
    BatchColumns,
    lookup,
    map_batches,
    map_groups,
    release_memory,
    slice_batches,
    stage,
    staged_result,
)
from stopclock.llm.shards import (
    collect_response_values,
    build_shard_requests,
    build_shard_responses,
    assign_shards,
    replicate_shards,
)
from stopclock.llm.texts import LOW_BYTE_MASKS, TextBatch

# Sentinels marking the start and end of each text. Neither byte occurs in valid UTF-8.
BEGIN, END = 255, 254
ALPHABET_SIZE = 255
MAX_ORDER = 7
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
GRAM, CONTEXT = 0, 1

# Each task pre-aggregates counts over this many slices before returning them to Spark.
SLICES_PER_COUNT = 10
SHARD_ENTRIES = 1 << 18
# At 12 bytes per entry, this caps a broadcast model at 48 MB.
MAX_BROADCAST_ENTRIES = 4_000_000
# Larger single-language blocks need fewer distinct n-gram lookups per byte of text.
LOOKUP_BLOCK_BYTES = 32 << 20

TrainingFilter = Callable[[pa.RecordBatch], np.ndarray]
LookupFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``arrays`` holds sorted ``hashes`` and ``values``, one row per ``shard``."""

    arrays: DataFrame
    order: int
    shards: int
    entries: int


def fit(
    docs: DataFrame,
    order: int = 5,
    admits: TrainingFilter | None = None,
    shard_entries: int = SHARD_ENTRIES,
) -> LanguageModel:
    """Fit the model on all n-grams of the documents, optionally filtered by ``admits``."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    arrays = _model_arrays(docs, order, admits, shard_entries)
    shards, entries = arrays.agg(F.max("shards"), F.sum(size("values"))).first()
    return LanguageModel(arrays, order, shards or 1, entries or 0)


def score(
    docs: DataFrame,
    model: LanguageModel,
    block_bytes: int = LOOKUP_BLOCK_BYTES,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Compute each document's ``entropy``, the mean negative log probability of its bytes and END.

    Models with at most ``broadcast_entries`` entries are broadcast. Larger models stay sharded and
    are queried per block of documents. Both strategies give the same result.
    """
    schema = "doc_id long, entropy double"
    order = model.order
    shards = model.shards
    docs = docs.select("doc_id", "language", "text")
    if model.entries <= broadcast_entries:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            _collect_model_arrays(model)
        )
        release_memory()

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
            for batch in batches:
                yield _compute_entropies(
                    order, batch, partial(_lookup_values, *broadcast_model.value)
                )

        return map_batches(docs, score_batches, schema)

    def build_requests(block: pa.RecordBatch) -> BatchColumns:
        hashes = _get_lookup_hashes(order, block)
        return build_shard_requests(
            block, assign_shards(hashes, shards), hashes=hashes.view(np.int64)
        )

    def build_responses(
        requests: pa.RecordBatch, shard: pa.RecordBatch
    ) -> BatchColumns:
        hashes, bounds = from_list_array(requests["hashes"])
        return build_shard_responses(
            requests,
            _lookup_values(*_unpack_arrays(shard), hashes.view(np.uint64)),
            bounds,
        )

    def score_block(block: pa.RecordBatch, responses: pa.RecordBatch) -> BatchColumns:
        return _compute_entropies(
            order,
            block,
            partial(
                _lookup_values,
                _get_lookup_hashes(order, block),
                collect_response_values(responses),
            ),
        )

    blocks, n_blocks = _assign_language_blocks(docs, block_bytes)
    requests = map_groups(
        "block", build_requests, "block long, shard long, hashes array<long>", blocks
    )
    cogroup_inputs = replicate_shards(requests, model.arrays, n_blocks, shards)
    values = map_groups(
        "copy",
        build_responses,
        "block long, shard long, values array<float>",
        *cogroup_inputs,
    )
    return map_groups("block", score_block, schema, blocks, values)


@staged_result
def _model_arrays(
    docs: DataFrame, order: int, admits: TrainingFilter | None, shard_entries: int
) -> DataFrame:
    count_fn = partial(_count_ngrams, order, admits)
    count_schema = "language long, gram long, count long"
    partial_counts = map_batches(
        docs.select("language", "text"), count_fn, count_schema
    )
    counts = [
        stage(
            partial_counts.groupBy("language", "gram").agg(
                F.sum("count").alias("count")
            ),
            "grams",
        )
    ]
    while len(counts) < order:
        # Lower orders use continuation counts: the number of distinct preceding bytes.
        suffixes = counts[0].groupBy("language", shiftright("gram", 8).alias("gram"))
        counts.insert(0, suffixes.count())
    counts_by_order = (df.withColumn("order", lit(n)) for n, df in enumerate(counts, 1))
    entries = stage(
        _estimate_parameters(stage(reduce(DataFrame.union, counts_by_order), "counts")),
        "estimates",
    )

    shards = max(math.ceil(entries.count() / shard_entries), 1)
    hashed = map_batches(
        entries, partial(_hash_entries, shards), "shard long, hash long, value float"
    )
    shard_schema = "shard long, hashes array<long>, values array<float>"
    return map_groups("shard", _build_sorted_arrays, shard_schema, hashed).withColumn(
        "shards", lit(shards)
    )


def _assign_language_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Hash-partition documents into single-language blocks; also return the block count."""
    total_bytes = F.sum(octet_length("text").cast("long") + ROW_BYTES)
    block_counts = lookup(
        docs.groupBy("language").agg(ceil(total_bytes / block_bytes).alias("blocks"))
    )
    block_id = xxhash64("language", pmod(xxhash64("doc_id"), "blocks"))
    assigned = (
        docs.join(block_counts, "language").withColumn("block", block_id).drop("blocks")
    )
    return assigned, block_counts.agg(F.sum("blocks")).first()[0] or 0


def _estimate_parameters(counts: DataFrame) -> DataFrame:
    """Return one row per n-gram and per context, with its ``kind`` and ``value``."""
    count = col("count")
    counts_of_counts = counts.groupBy("language", "order").agg(
        *(count_if(count == n).cast("double").alias(f"seen_{n}") for n in (1, 2, 3, 4))
    )
    discount_by_count = array(*map(_discount, (1, 2, 3))).alias("by_count")
    discounts = counts_of_counts.select("language", "order", discount_by_count)
    discount = element_at("by_count", least(count, lit(3)).cast("int"))
    context = expr("gram & (shiftleft(1L, 8 * (order - 1)) - 1)")
    context_window = Window.partitionBy("language", "order", "context")
    total = F.sum(count).over(context_window)
    estimates = (
        counts.join(lookup(discounts), ["language", "order"])
        .withColumn("context", context)
        .select(
            "*",
            ((count - discount) / total).alias("own"),
            log(F.sum(discount).over(context_window) / total).alias("weight"),
            (col("gram") == F.min("gram").over(context_window)).alias("is_first"),
        )
    )
    stacked = stack(lit(2), lit(GRAM), "gram", "own", lit(CONTEXT), "context", "weight")
    unpivoted = estimates.select(
        "language", "order", "is_first", stacked.alias("kind", "gram", "value")
    )
    return unpivoted.where((col("kind") == GRAM) | col("is_first")).drop("is_first")


def _discount(count: int) -> Column:
    """Estimate the discount for this count, using a fixed fallback if the estimate is invalid."""
    n_1, n_2, n_count, n_next = (col(f"seen_{n}") for n in (1, 2, count, count + 1))
    estimate = count - (count + 1) * try_divide(n_1 * n_next, (n_1 + 2 * n_2) * n_count)
    is_valid = (estimate > 0) & (estimate < count)
    return when(is_valid, estimate).otherwise(FALLBACK_DISCOUNTS[count - 1])


def _iter_ngrams_by_language(
    order: int, batch: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each language with its row indices, flattened n-grams and row offsets."""
    languages = batch["language"].to_numpy()
    for language in np.unique(languages).tolist():
        rows = np.flatnonzero(languages == language)
        texts = batch["text"].take(rows).tolist()
        separator = bytes([END] + [BEGIN] * (order - 1))
        joined = np.frombuffer(separator.join([b"", *texts, b""]), np.uint8)
        grams = (
            TextBatch(joined, np.zeros(1)).octets()[1 : len(joined) - order + 1]
            & LOW_BYTE_MASKS[order]
        )
        bounds = lengths_to_bounds(np.fromiter(map(len, texts), np.int64) + 1)
        yield language, rows, grams[joined[order:] != BEGIN], bounds


def _count_ngrams(
    order: int, admits: TrainingFilter | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[BatchColumns]:
    chunks = slice_batches(batches, limit=BLOCK_BYTES)
    for first_chunk in chunks:
        counts_by_language = defaultdict(list)
        for chunk in chain([first_chunk], islice(chunks, SLICES_PER_COUNT - 1)):
            if admits:
                chunk = chunk.filter(
                    np.concatenate([admits(batch) for batch in slice_batches([chunk])])
                )
            for language, _, grams, _ in _iter_ngrams_by_language(order, chunk):
                counts_by_language[language].append(
                    np.unique(grams, return_counts=True)
                )
        for language, partial_counts in counts_by_language.items():
            grams, counts = map(np.concatenate, zip(*partial_counts))
            grams, inverse = distinct(grams)
            counts = np.bincount(inverse, counts).astype(np.int64)
            yield {
                "language": np.full(len(grams), language),
                "gram": grams,
                "count": counts,
            }


def _hash_ngrams(
    language: ArrayLike, order: ArrayLike, kind: ArrayLike, grams: np.ndarray
) -> np.ndarray:
    tagged = grams.view(np.int64) | np.int64(2 * order + kind) << 8 * MAX_ORDER
    return mix64(mix64(tagged.view(np.uint64)) ^ np.int64(language).view(np.uint64))


def _hash_entries(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[BatchColumns]:
    for batch in batches:
        hashes = _hash_ngrams(
            *(batch[name].to_numpy() for name in ("language", "order", "kind", "gram"))
        )
        shard_ids = assign_shards(hashes, shards)
        yield {
            "shard": shard_ids,
            "hash": hashes.view(np.int64),
            "value": batch["value"],
        }


def _build_sorted_arrays(entries: pa.RecordBatch) -> BatchColumns:
    entries = entries.take(entries["hash"].to_numpy().view(np.uint64).argsort())
    bounds = np.array([0, len(entries)])
    hashes = to_list_array(entries["hash"], bounds)
    values = to_list_array(entries["value"], bounds)
    return {"shard": entries["shard"][:1], "hashes": hashes, "values": values}


def _collect_model_arrays(model: LanguageModel) -> tuple[np.ndarray, ...]:
    batches = model.arrays.toArrow().to_batches(max_chunksize=1)
    shards = sorted(
        (batch for batch in batches if len(batch)), key=lambda b: b["shard"][0].as_py()
    )
    empty_arrays = np.zeros(0, np.uint64), np.zeros(0, np.float32)
    return tuple(map(np.concatenate, zip(empty_arrays, *map(_unpack_arrays, shards))))


def _unpack_arrays(arrays: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        from_list_array(arrays["hashes"])[0].view(np.uint64),
        from_list_array(arrays["values"])[0],
    )


def _lookup_values(
    hashes: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Look up ``wanted`` by binary search.

    Missing hashes return 0, meaning a discounted probability of 0 or a backoff weight of 1.
    """
    result = np.zeros(len(wanted), np.float32)
    if len(hashes):
        sort_order = wanted.argsort()
        positions = np.minimum(hashes.searchsorted(wanted[sort_order]), len(hashes) - 1)
        result[sort_order] = np.where(
            hashes[positions] == wanted[sort_order], values[positions], 0
        )
    return result


def _compute_probabilities(
    language: int, order: int, grams: np.ndarray, lookup_fn: LookupFn
) -> np.ndarray:
    """Return the probability of each n-gram's last byte given the preceding bytes."""
    if order == 0:
        return np.full(len(grams), 1 / ALPHABET_SIZE)
    suffixes, suffix_idx = distinct(grams >> 8)
    contexts, context_idx = distinct(grams & LOW_BYTE_MASKS[order - 1])
    backoff_weights = np.exp(
        lookup_fn(_hash_ngrams(language, order, CONTEXT, contexts)), dtype=np.float64
    )
    lower_order_probs = _compute_probabilities(language, order - 1, suffixes, lookup_fn)
    return (
        lookup_fn(_hash_ngrams(language, order, GRAM, grams))
        + backoff_weights[context_idx] * lower_order_probs[suffix_idx]
    )


def _compute_entropies(
    order: int, batch: pa.RecordBatch, lookup_fn: LookupFn
) -> BatchColumns:
    entropies, row_offset = np.empty(len(batch)), 0
    for chunk in slice_batches([batch], limit=BLOCK_BYTES):
        for language, rows, grams, bounds in _iter_ngrams_by_language(order, chunk):
            encoded = pa.array(grams).dictionary_encode()
            neg_log_probs = -np.log(
                _compute_probabilities(
                    language, order, encoded.dictionary.to_numpy(), lookup_fn
                )
            )
            totals = row_sums(
                neg_log_probs.take(encoded.indices.to_numpy()), bounds, np.float64
            )
            entropies[row_offset + rows] = totals / np.diff(bounds)
        row_offset += len(chunk)
    return {"doc_id": batch["doc_id"], "entropy": entropies}


def _get_lookup_hashes(order: int, block: pa.RecordBatch) -> np.ndarray:
    """Return the sorted distinct hashes needed to score a block."""
    hashes = []
    for chunk in slice_batches([block], limit=BLOCK_BYTES):
        for language, _, grams, _ in _iter_ngrams_by_language(order, chunk):
            for length in range(order, 0, -1):
                grams = sorted_unique(grams)
                hashes.append(_hash_ngrams(language, length, GRAM, grams))
                hashes.append(
                    _hash_ngrams(
                        language, length, CONTEXT, grams & LOW_BYTE_MASKS[length - 1]
                    )
                )
                grams = grams >> 8
    return sorted_unique(np.concatenate(hashes))
