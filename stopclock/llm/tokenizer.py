"""Fast batch tokenization using the ``tokenizers`` library and a per-word cache.

If the pre-tokenizer always splits at the start of whitespace, a text's token ids are the
concatenation of its words' ids, and most words are cache hits. If it also splits letters from
trailing punctuation, "word" and "word," share a cache entry. Cache misses are encoded by the
library, unless the ``merges`` module can produce the same ids faster.
"""

import os
from collections.abc import Callable
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stopclock.llm.arrays import lengths_to_bounds, mix64, concat_ranges
from stopclock.llm.merges import PlainWordEncoder
from stopclock.llm.texts import LOW_BYTE_MASKS, TextBatch

# The cache stores words of up to 23 bytes and 12 token ids, and uses about 100 MB.
CACHE_SLOTS = 1 << 21
CACHE_KEY_UINT64S = 3
MAX_CACHED_IDS = 12
# The library's Encoding objects are large, so encode in small batches to limit memory use.
TEXTS_PER_CALL = 8

PUNCTUATION = ".,:;!?)*#$%&"
IS_PUNCTUATION = bytes(chr(byte) in PUNCTUATION for byte in range(256))
PROBE_TEXT = "It's 12 o'clock,  we said \n\n and\tleft . É a\nb  " + "word".join(
    " " + PUNCTUATION
)

SplitFunction = Callable[[TextBatch], np.ndarray]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def word_bounds(texts: TextBatch, at_punctuation: bool = False) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or line feeds after a visible character.

    With ``at_punctuation``, also split where a punctuation mark follows an ASCII letter.
    """
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 32) | (data[1:] == 10)) & (data[:-1] > 32)
    # All non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    if at_punctuation:
        is_punctuation = np.frombuffer(data.tobytes().translate(IS_PUNCTUATION), bool)
        is_boundary[1:-1] |= is_punctuation[1:] & ((data[:-1] | 32) - ord("a") < 26)
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


class Codec:
    """Batch encoder and decoder for a tokenizer.

    Encoding adds no special tokens and does not truncate or pad. Decoding keeps special tokens.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab_size = max(self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
        self._tokens = pa.array(
            [self._tokenizer.id_to_token(token_id) for token_id in range(vocab_size)]
        )
        self._plain = PlainWordEncoder(self._tokenizer)
        self._keys = np.zeros((CACHE_SLOTS, CACHE_KEY_UINT64S), np.uint64)
        self._ids = np.zeros((CACHE_SLOTS, MAX_CACHED_IDS), self.id_type)
        self._counts = np.zeros(CACHE_SLOTS, np.uint8)
        split_fns = partial(word_bounds, at_punctuation=True), word_bounds
        self._cut = next(filter(self._changes_no_id, split_fns), None)

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their per-text bounds."""
        return (
            self._encode_words(texts, self._cut)
            if self._cut
            else self._encode_whole(texts)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids. With no decoder, join tokens with spaces as the library does."""
        if self._tokenizer.decoder is not None:
            texts = [
                self._tokenizer.decode(row, skip_special_tokens=False)
                for row in ids.tolist()
            ]
            return pa.array(texts, pa.string())
        bounds = pa.array(lengths_to_bounds(ids.value_lengths().to_numpy()), pa.int32())
        tokens = pa.ListArray.from_arrays(bounds, self._tokens.take(ids.flatten()))
        return pc.binary_join(tokens, " ")

    def _changes_no_id(self, split_fn: SplitFunction) -> bool:
        """Check on a probe text that ``split_fn`` only splits where the library would."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            t.rstrip or len(t.content.split()) != 1 for t in added_tokens
        ):
            return False
        text = " ".join([PROBE_TEXT, *(token.content for token in added_tokens)])
        probe = TextBatch.of(pa.array([text]))
        words = (
            TextBatch(probe.data, split_fn(probe))
            .to_arrow()
            .cast(pa.large_string())
            .tolist()
        )
        per_word_pieces = [
            piece for word in words for piece, _ in pre_tokenizer.pre_tokenize_str(word)
        ]
        return per_word_pieces == [
            piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)
        ] and np.array_equal(
            self._encode_words(probe, split_fn)[0], self._encode_whole(probe)[0]
        )

    def _encode_whole(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.to_arrow().cast(pa.large_string()).tolist()
        ids, bounds = [], [0]
        for batch in batched(strings, TEXTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                bounds.append(len(ids))
        return np.array(ids, self.id_type), np.array(bounds)

    def _encode_new(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode uncached words and return the ids with each word's start offset and id count.

        The ids are not necessarily in input word order.
        """
        is_plain = self._plain.are_plain(TextBatch.of(words))
        plain_ids, plain_bounds = self._plain.encode(
            TextBatch.of(words.filter(is_plain))
        )
        other_ids, other_bounds = self._encode_whole(
            TextBatch.of(words.filter(~is_plain))
        )
        starts, counts = np.empty((2, len(words)), np.int64)
        starts[is_plain], starts[~is_plain] = plain_bounds[:-1], other_bounds[
            :-1
        ] + len(plain_ids)
        counts[is_plain], counts[~is_plain] = np.diff(plain_bounds), np.diff(
            other_bounds
        )
        return (
            np.concatenate([plain_ids.astype(self.id_type), other_ids]),
            starts,
            counts,
        )

    def _encode_words(
        self, texts: TextBatch, split_fn: SplitFunction
    ) -> tuple[np.ndarray, np.ndarray]:
        words = TextBatch(texts.data, split_fn(texts))
        keys, slots = _compute_cache_keys(words)
        key_diff = self._keys.take(slots, axis=0) ^ keys
        misses = np.flatnonzero(key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2])

        distinct_misses = words.to_arrow().take(misses).dictionary_encode()
        new_ids, new_starts, new_counts = self._encode_new(distinct_misses.dictionary)
        dict_indices = distinct_misses.indices.to_numpy()
        new_starts = new_starts[dict_indices]
        new_counts = new_counts[dict_indices]

        counts = self._counts[slots].astype(np.int64)
        starts = len(new_ids) + MAX_CACHED_IDS * np.arange(len(words))
        starts[misses], counts[misses] = new_starts, new_counts
        ids = np.concatenate([new_ids, self._ids.take(slots, axis=0).ravel()])

        cacheable = np.flatnonzero(
            (words.lengths[misses] < 8 * CACHE_KEY_UINT64S)
            & (new_counts <= MAX_CACHED_IDS)
        )
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        to_cache = misses[cacheable[first_indices]]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[to_cache],
            counts[to_cache],
        )
        self._ids[target_slots] = ids[
            starts[to_cache, None] + np.arange(MAX_CACHED_IDS)
        ]

        bounds = lengths_to_bounds(counts)[np.searchsorted(words.bounds, texts.bounds)]
        return ids[concat_ranges(starts, counts)], bounds


class SharedCodec:
    """Broadcasts a tokenizer definition so that each worker can build and reuse one ``Codec``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def get(self) -> Codec:
        """Return this worker's codec, creating it on first use. Its cache persists across tasks."""
        state = self._shared.value
        if "codec" not in state:
            # Disable tokenizer parallelism because Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            state["codec"] = Codec(state["definition"])
        return state["codec"]


def _compute_cache_keys(words: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the cache key and slot for each word.

    A key holds the word's leading bytes, with its length in the last byte, so it identifies any
    cacheable word exactly.
    """
    octets = words.octets()
    starts = words.bounds[:-1]
    lengths = words.lengths
    keys = np.zeros((len(words), CACHE_KEY_UINT64S), np.uint64)
    keys[:, 0] = octets[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(keys[:, 0])
    for chunk_index in range(1, CACHE_KEY_UINT64S):
        long_words = np.flatnonzero(lengths > 8 * chunk_index)
        chunk_lengths = np.minimum(lengths[long_words] - 8 * chunk_index, 8)
        keys[long_words, chunk_index] = chunk = (
            octets[starts[long_words] + 8 * chunk_index] & LOW_BYTE_MASKS[chunk_lengths]
        )
        hashes[long_words] = mix64(hashes[long_words] + chunk)
    keys[:, -1] = (
        keys[:, -1] & LOW_BYTE_MASKS[7] | np.minimum(lengths, 255).view(np.uint64) << 56
    )
    return keys, (hashes & (CACHE_SLOTS - 1)).view(np.int64)
