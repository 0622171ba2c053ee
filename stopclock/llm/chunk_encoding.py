"""BPE encoding that deduplicates chunks, so text shared across documents is encoded only once.

1. Content-defined chunking splits each text with a rolling hash, so identical passages produce
   identical chunks regardless of their offset.
2. Chunks are grouped by digest across the corpus. A chunk found in multiple documents is encoded
   once and its token ids are joined back to them. Other chunks are encoded in their own partition.
3. A chunk boundary may split a word, so a window around each boundary is re-encoded. The new ids
   replace the old ones only if they match at both ends; otherwise the window is doubled.

The output is identical to running the ``tokenizers`` library on the full text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, collect_list, struct

from stopclock.llm.arrays import (
    lengths_to_bounds,
    bounds_to_row_indices,
    row_sums,
    to_list_array,
)
from stopclock.llm.frames import (
    BatchColumns,
    join_annotations,
    select_document_texts,
    lookup,
    map_batches,
    map_slices,
    slice_batches,
    stage,
    staged_result,
)
from stopclock.llm.rolling import rolling_hashes
from stopclock.llm.texts import TextBatch
from stopclock.llm.tokenizer import Codec, SharedCodec, word_bounds

CHUNK_BYTES = 512
HASH_WINDOW_BYTES = 16
INITIAL_REPAIR_WINDOW = 2


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    decode: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each document's token ``ids``, ``reused`` byte count and optional ``decoded`` text.

    Special tokens are neither added when encoding nor skipped when decoding. Null or empty text
    produces no ids. Documents are deduplicated with ``frames.deduplicate_by_id``, other columns are
    ignored, and empty input gives empty output. ``chunk_bytes`` is the target chunk size and does
    not affect the token ids.
    """
    shared = SharedCodec(docs.sparkSession, tokenizer_path)
    docs = select_document_texts(docs)

    def encode(batch: pa.RecordBatch) -> BatchColumns:
        encoded = _encode_batch(shared.get(), chunk_bytes, batch)
        return encoded | (
            {"decoded": shared.get().decode(encoded["ids"])} if decode else {}
        )

    schema = "doc_id long, ids array<int>, reused long" + (
        ", decoded string" if decode else ""
    )
    return map_slices(
        join_annotations(docs, _ready_chunks(docs, shared, chunk_bytes)), encode, schema
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` text column from each row's ``ids``. Null ids decode to an empty string."""
    shared = SharedCodec(encoded_df.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return shared.get().decode(ids)

    return encoded_df.withColumn("decoded", decode(coalesce("ids", array())))


def find_chunk_bounds(texts: TextBatch, chunk_bytes: int) -> np.ndarray:
    """Return chunk offsets: the text boundaries plus split points chosen by the rolling hash.

    A split point never falls inside a UTF-8 character or too soon after the previous candidate.
    """
    threshold = (1 << 64) // chunk_bytes - 1
    hash_blocks = rolling_hashes(texts.data, HASH_WINDOW_BYTES)
    hits = [
        start + np.flatnonzero(hashes <= threshold) for start, hashes in hash_blocks
    ]
    candidates = np.unique(np.concatenate([texts.bounds, *hits]))
    splits = candidates[1:][np.diff(candidates) > chunk_bytes // 8]
    splits = splits[
        splits + HASH_WINDOW_BYTES <= texts.bounds[texts.bounds.searchsorted(splits)]
    ]
    return np.union1d(texts.bounds, splits[texts.data[splits] & 0xC0 != 0x80])


@staged_result
def _ready_chunks(docs: DataFrame, shared: SharedCodec, chunk_bytes: int) -> DataFrame:
    """Encode each shared chunk once and list its ``start`` and packed ``ids`` in ``ready``.

    Returns one row per document that contains a shared chunk.
    """
    chunk_schema = "doc_id long, start int, end int, digest binary"
    chunks_df = stage(
        map_batches(docs, partial(_extract_chunks, chunk_bytes), chunk_schema), "chunks"
    )
    min_doc_id = F.min("doc_id").alias("first")
    max_doc_id = F.max("doc_id").alias("last")
    id_ranges_df = chunks_df.groupBy("digest").agg(min_doc_id, max_doc_id)
    occurrences_df = stage(
        chunks_df.join(lookup(id_ranges_df.where("first < last")), "digest"), "uses"
    )

    chunk_ref = struct("start", "end", "digest")
    first_by_doc = (
        occurrences_df.where("doc_id = first")
        .dropDuplicates(["digest"])
        .groupBy("doc_id")
    )
    requests_df = stage(
        first_by_doc.agg(collect_list(chunk_ref).alias("wanted")), "wanted"
    )
    source_df = join_annotations(docs, requests_df).where("wanted IS NOT NULL")
    encoded_df = map_batches(
        source_df,
        partial(_encode_requested_chunks, shared),
        "digest binary, ids binary",
    )
    joined_df = occurrences_df.join(stage(encoded_df, "encoded"), "digest").repartition(
        "doc_id"
    )
    pre_encoded = collect_list(struct("start", "ids")).alias("ready")
    return joined_df.groupBy("doc_id").agg(pre_encoded)


def _extract_chunks(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[BatchColumns]:
    for batch in slice_batches(batches):
        texts = TextBatch.of(batch["text"])
        chunks = TextBatch(texts.data, find_chunk_bounds(texts, chunk_bytes))
        row_indices = bounds_to_row_indices(chunks.bounds.searchsorted(texts.bounds))
        yield {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": chunks.bounds[:-1] - texts.bounds[row_indices],
            "end": chunks.bounds[1:] - texts.bounds[row_indices],
            "digest": list(map(xxhash.xxh3_128_digest, chunks.to_arrow().tolist())),
        }


def _encode_requested_chunks(
    shared: SharedCodec, batches: Iterator[pa.RecordBatch]
) -> Iterator[BatchColumns]:
    for batch in slice_batches(batches):
        texts = TextBatch.of(batch["text"])
        requested, offsets = _flatten_with_offsets(batch["wanted"], texts)
        starts, ends = (
            requested.field(name).to_numpy() + offsets for name in ("start", "end")
        )
        ids = _encode_packed(shared.get(), texts.cut(starts, ends))
        yield {"digest": requested.field("digest"), "ids": ids}


def _flatten_with_offsets(
    lists: pa.ListArray, texts: TextBatch
) -> tuple[pa.StructArray, np.ndarray]:
    """Flatten per-text lists, returning the items and the batch offset of each item's text."""
    return lists.flatten(), texts.bounds[:-1].repeat(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def _encode_packed(codec: Codec, texts: TextBatch) -> list[bytes]:
    ids, bounds = codec.encode(texts)
    return TextBatch(ids.view(np.uint8), bounds * ids.itemsize).to_arrow().tolist()


def _encode_batch(
    codec: Codec, chunk_bytes: int, batch: pa.RecordBatch
) -> BatchColumns:
    texts = TextBatch.of(batch["text"])
    chunks = TextBatch(texts.data, find_chunk_bounds(texts, chunk_bytes))
    pre_encoded, offsets = _flatten_with_offsets(batch["ready"], texts)
    reused = chunks.bounds.searchsorted(pre_encoded.field("start").to_numpy() + offsets)
    is_reused = np.zeros(len(chunks), bool)
    is_reused[reused] = True
    pending = np.flatnonzero(~is_reused)
    ids_by_chunk = dict(zip(reused.tolist(), pre_encoded.field("ids").tolist()))
    ids_by_chunk.update(
        zip(
            pending.tolist(),
            _encode_packed(codec, TextBatch.of(chunks.to_arrow().take(pending))),
        )
    )

    repairer = _ChunkBoundaryRepairer(codec, texts, chunks)
    first_chunks = repairer.first_chunks.tolist()
    packed_docs = [
        repairer.assemble(ids_by_chunk, range(*span))
        for span in zip(first_chunks, first_chunks[1:])
    ]
    token_counts = (
        np.fromiter(map(len, packed_docs), np.int64) // codec.id_type.itemsize
    )
    flat_ids = np.frombuffer(b"".join(packed_docs), codec.id_type).astype(np.int32)
    return {
        "ids": to_list_array(flat_ids, lengths_to_bounds(token_counts)),
        "reused": row_sums(chunks.lengths * is_reused, repairer.first_chunks),
    }


class _ChunkBoundaryRepairer:
    """Repairs a batch's packed token ids at the boundaries between adjacent chunks."""

    def __init__(self, codec: Codec, texts: TextBatch, chunks: TextBatch) -> None:
        self.first_chunks = chunks.bounds.searchsorted(texts.bounds)
        self._codec = codec
        self._chunks = chunks
        self._words = word_bounds(texts)
        self._text_starts = texts.bounds[bounds_to_row_indices(self.first_chunks)]
        non_first = np.flatnonzero(chunks.bounds[:-1] > self._text_starts)
        self._first_tries = dict(
            zip(
                non_first.tolist(),
                self._encode_around(non_first, INITIAL_REPAIR_WINDOW),
            )
        )

    def assemble(
        self, ids_by_chunk: dict[int, bytes], chunk_indices: range
    ) -> bytearray:
        """Concatenate the packed ids of a text's chunks, repairing each boundary."""
        output = bytearray(ids_by_chunk[chunk_indices[0]] if chunk_indices else b"")
        for index in chunk_indices[1:]:
            window = INITIAL_REPAIR_WINDOW
            attempt = self._first_tries[index]
            while not self._splice(output, ids_by_chunk[index], *attempt):
                window *= 2
                (attempt,) = self._encode_around(np.array([index]), window)
        return output

    def _encode_around(self, indices: np.ndarray, window: int) -> Iterator[tuple]:
        """Encode ``window`` words on each side of each chunk's start, separately and combined.

        Each tuple holds the left, right and combined ids, followed by two flags: whether the window
        reaches the start of the text, and whether it reaches the end of the chunk.
        """
        splits = self._chunks.bounds[indices]
        chunk_ends = self._chunks.bounds[indices + 1]
        before = self._words.take(
            self._words.searchsorted(splits) - window, mode="clip"
        )
        after = self._words.take(
            self._words.searchsorted(splits + 1) + window - 1, mode="clip"
        )
        starts = np.maximum(before, self._text_starts[indices])
        ends = np.minimum(after, chunk_ends)
        span_bounds = np.stack([starts, splits, starts], axis=1), np.stack(
            [splits, ends, ends], axis=1
        )
        ids = _encode_packed(
            self._codec, self._chunks.cut(*(offsets.ravel() for offsets in span_bounds))
        )
        flags = (starts == self._text_starts[indices]).tolist(), (
            ends == chunk_ends
        ).tolist()
        return zip(ids[0::3], ids[1::3], ids[2::3], *flags)

    def _splice(
        self,
        output: bytearray,
        chunk_ids: bytes,
        left: bytes,
        right: bytes,
        combined: bytes,
        from_start: bool,
        to_end: bool,
    ) -> bool:
        """Append a chunk with its boundary re-encoded, if the old and new ids match on both sides.

        Returns whether the chunk was appended.
        """
        id_bytes = self._codec.id_type.itemsize
        left_matches = (
            left and output.endswith(left) and combined[:id_bytes] == left[:id_bytes]
        )
        right_matches = (
            right
            and chunk_ids.startswith(right)
            and combined[-id_bytes:] == right[-id_bytes:]
        )
        if not (from_start or left_matches) or not (to_end or right_matches):
            return False
        output[0 if from_start else -len(left) :] = (
            combined if to_end else combined + chunk_ids[len(right) :]
        )
        return True
