"""Vectorized operations on a batch of UTF-8 texts stored in one contiguous byte array."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from stopclock.llm.arrays import (
    ODD_MULTIPLIER,
    lengths_to_bounds,
    mix64,
    concat_ranges,
    row_sums,
)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Byte ranges within a batch. The spans of text ``i`` start at index ``bounds[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a view of a binary or string column. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Extract the given byte ranges into a new batch, with one text per range."""
        return type(self)(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_bounds(ends - starts),
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> Spans:
        """Return word spans, splitting on ASCII whitespace (space and bytes 9 to 13)."""
        return self.runs((self.data != 32) & ((self.data < 9) | (self.data > 13)))

    def spaced(self, words: Spans) -> Self:
        """Return a new batch with one text per word, each with a single trailing space."""
        lengths = words.ends - words.starts + 1
        bounds = lengths_to_bounds(lengths)
        data = self.data.take(concat_ranges(words.starts, lengths), mode="clip")
        data[bounds[1:] - 1] = 32
        return type(self)(data, bounds)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def octets(self) -> np.ndarray:
        """Return the little-endian uint64 at every byte offset, zero-padded past the end."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of the bytes in each span."""
        lengths = spans.ends - spans.starts
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) << 3
        remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
        chunks = self.octets()[np.repeat(spans.starts, chunk_counts) + chunk_offsets]
        chunks &= LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        chunk_hashes = mix64(
            mix64(chunks) + remaining_bytes.view(np.uint64) * ODD_MULTIPLIER
        )
        return row_sums(chunk_hashes, lengths_to_bounds(chunk_counts), np.uint64)


def shingles(
    word_hashes: np.ndarray, bounds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each window of ``size`` consecutive words and return the hashes and per-text bounds.

    A text with fewer than ``size`` words yields a single shingle; a text with no words yields none.
    """
    lengths = np.diff(bounds)
    padded_bounds = lengths_to_bounds(np.maximum(lengths, size))
    padded = np.zeros(padded_bounds[-1] + size, np.uint64)
    padded[concat_ranges(padded_bounds[:-1], lengths)] = word_hashes
    hashes = np.zeros(padded_bounds[-1], np.uint64)
    for offset in range(size):
        hashes *= ODD_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    return mix64(hashes[concat_ranges(padded_bounds[:-1], counts)]), lengths_to_bounds(
        counts
    )
