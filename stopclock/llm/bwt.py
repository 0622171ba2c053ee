"""Build the suffix array of a collection of short texts, column by column.

Uses the method of Bauer, Cox, Rosone and Sciortino ("Lightweight LCP construction for
next-generation sequencing datasets", 2012). Texts are processed right to left. Each pass extends
every text's current suffix by one symbol and inserts it among the sorted shorter suffixes. The
sorted suffixes are stored only as a file of their preceding symbols, the Burrows-Wheeler transform
(BWT), and their longest common prefix (LCP) lengths. Each pass reads that file sequentially and
writes the next.

Each record packs the symbol into its lowest byte and the LCP length into the higher bits.
"""

from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO, NamedTuple

import numpy as np

from stopclock.llm.arrays import lengths_to_bounds
from stopclock.llm.task_files import TaskFiles
from stopclock.llm.texts import TextBatch

# Sentinel inserted before each text. This byte never occurs in UTF-8.
END_MARKER = 255
BLOCK_RECORDS = 1 << 17

# A sort key packs a record's symbol into the high bits and its row in the block into the low bits.
ROW_BITS = 24
ROW_MASK = (1 << ROW_BITS) - 1


class InsertionBatch(NamedTuple):
    """The suffix insertions and LCP updates of one pass, sorted by row in its output file."""

    rows: np.ndarray
    suffixes: np.ndarray
    changed_rows: np.ndarray
    changed_prefixes: np.ndarray


def build_suffix_array(
    texts: TextBatch, longest: int, files: TaskFiles, block_records: int = BLOCK_RECORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array (each suffix's common prefix with the previous).

    Suffixes stop at the end of their text, and ties are broken by text order. LCP lengths are
    capped at ``longest`` bytes.
    """
    record_dtype = np.min_scalar_type(longest << 8 | END_MARKER)
    delimited_data = np.insert(texts.data, texts.bounds[:-1], END_MARKER)
    empty_suffixes = np.arange(len(texts))
    ends = texts.bounds[1:] + empty_suffixes + 1
    insertion = InsertionBatch(
        empty_suffixes, ends, empty_suffixes, np.zeros_like(empty_suffixes)
    )
    num_records, current_file = 0, None
    try:
        while len(insertion.rows):
            num_records += len(insertion.rows)
            scanner = _InsertionScanner(longest, block_records)
            previous_file, (current_file, target) = current_file, files.create(".bwt")
            with (
                files.open(previous_file) if previous_file else BytesIO()
            ) as source, target:
                blocks = _merged(
                    source,
                    record_dtype,
                    num_records,
                    block_records,
                    insertion,
                    delimited_data,
                )
                for records, new_rows, suffixes in blocks:
                    target.write(records)
                    scanner.add(records, new_rows, suffixes)
            if previous_file:
                files.discard(previous_file)
            insertion = scanner.next_insertion(len(texts))
        with files.open(current_file) if current_file else BytesIO() as source:
            records = np.frombuffer(source.read(), record_dtype)
    finally:
        files.discard_all()
    return (
        _recover_suffix_starts(records.astype(np.uint8), texts),
        records[len(texts) :] >> 8,
    )


def _merged(
    source: BinaryIO,
    record_dtype: np.dtype,
    num_records: int,
    block_records: int,
    insertion: InsertionBatch,
    delimited_data: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Merge ``insertion`` into ``source``, yielding each block with its new rows and suffixes."""
    for start in range(0, num_records, block_records):
        end = min(start + block_records, num_records)
        insert_slice = slice(*insertion.rows.searchsorted((start, end)))
        new_rows = insertion.rows[insert_slice] - start
        suffixes = insertion.suffixes[insert_slice]
        records = np.empty(end - start, record_dtype)
        is_existing = np.ones(end - start, bool)
        is_existing[new_rows] = False
        existing_bytes = source.read(
            (len(records) - len(new_rows)) * record_dtype.itemsize
        )
        records[is_existing] = np.frombuffer(existing_bytes, record_dtype)
        records[new_rows] = delimited_data[suffixes - 1]

        update_slice = slice(*insertion.changed_rows.searchsorted((start, end)))
        update_rows = insertion.changed_rows[update_slice] - start
        records[update_rows] = (
            records[update_rows] & 0xFF | insertion.changed_prefixes[update_slice] << 8
        )
        yield records, new_rows, suffixes


class _InsertionScanner:
    """Compute the next pass's insertions while streaming the blocks of the current file.

    By LF mapping, prepending a suffix's preceding symbol moves it to that symbol's bucket, at the
    rank of that occurrence of the symbol in the BWT. Its LCP with its predecessor in the bucket is
    one more than the minimum LCP since the symbol's previous occurrence.
    """

    def __init__(self, longest: int, block_records: int) -> None:
        self._longest = longest
        self._numbers = np.arange(max(block_records, END_MARKER + 1), dtype=np.uint32)
        self._seen = np.zeros(END_MARKER, np.int64)
        self._least_since = np.full(END_MARKER, -1)
        self._found: list[tuple[np.ndarray, ...]] = []

    def add(
        self, records: np.ndarray, new_rows: np.ndarray, suffixes: np.ndarray
    ) -> None:
        """Process the next block, given its newly inserted rows and their suffix positions."""
        keys = records.astype(np.uint32)
        keys <<= ROW_BITS
        keys |= self._numbers[: len(keys)]
        new_keys = keys[new_rows]
        keys.sort()
        bucket_bounds = keys.searchsorted(self._numbers[: END_MARKER + 1] << ROW_BITS)
        counts = bucket_bounds[1:] - bucket_bounds[:-1]
        present_symbols = counts.nonzero()[0]

        # The LCP changes at a new suffix and right after one, which may be in an earlier block.
        symbol_order = (new_keys >> ROW_BITS).astype(np.uint8).argsort(kind="stable")
        new_positions = keys.searchsorted(new_keys[symbol_order])
        is_new = np.zeros(len(keys) + 1, bool)
        is_new[new_positions] = True
        needs_update = is_new.copy()
        needs_update[new_positions + 1] = needs_update[
            bucket_bounds[present_symbols]
        ] = True
        positions = needs_update[: bucket_bounds[END_MARKER]].nonzero()[0]
        new_indices = is_new[positions].nonzero()[0]
        suffixes_to_extend = np.zeros(len(positions), np.int64)
        suffixes_to_extend[new_indices] = suffixes[symbol_order[: len(new_indices)]]

        symbol = (keys[positions] >> ROW_BITS).astype(np.uint8)
        rank = positions - bucket_bounds.take(symbol)
        first_in_bucket = (rank == 0).nonzero()[0]
        begins = (keys[positions - 1] & ROW_MASK) + 1
        begins[first_in_bucket] = 0
        min_lcp = _range_minima(records, begins, (keys[positions] & ROW_MASK) + 1)
        min_lcp[first_in_bucket] = np.minimum(
            min_lcp[first_in_bucket], self._least_since[present_symbols]
        )
        self._found.append(
            (symbol, rank + self._seen.take(symbol), min_lcp, suffixes_to_extend)
        )

        self._seen += counts
        self._least_since = np.minimum(self._least_since, int(records.min()) >> 8)
        tail_starts = (keys[bucket_bounds[present_symbols + 1] - 1] & ROW_MASK) + 1
        block_ends = np.full_like(tail_starts, len(records))
        self._least_since[present_symbols] = _range_minima(
            records, tail_starts, block_ends
        )

    def next_insertion(self, num_empty_suffixes: int) -> InsertionBatch:
        """Return the insertions for the suffixes extended by one symbol; empty ones sort first."""
        symbol, rank, min_lcp, suffixes = map(np.concatenate, zip(*self._found))
        order = symbol.argsort(kind="stable")
        rows = (num_empty_suffixes + lengths_to_bounds(self._seen)[symbol] + rank)[
            order
        ]
        suffixes = suffixes[order]
        lcp = np.minimum(min_lcp[order] + 1, self._longest)
        new_indices = np.flatnonzero(suffixes)
        return InsertionBatch(rows[new_indices], suffixes[new_indices] - 1, rows, lcp)


def _range_minima(
    records: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum LCP in each range of records, or a large value for one past the end."""
    # Order the ranges from last to first so that reduceat doesn't scan the gaps between them.
    order = ends.argsort()[::-1]
    edges = np.stack([begins[order], ends[order]], axis=1).ravel()
    padded = np.append(records, ~records.dtype.type(0))
    min_lcp = np.empty(len(order), np.int64)
    min_lcp[order] = np.minimum.reduceat(padded, edges)[::2] >> 8
    return min_lcp


def _recover_suffix_starts(bwt: np.ndarray, texts: TextBatch) -> np.ndarray:
    """Recover the suffix array from the final BWT by walking each text backwards via LF mapping."""
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[bwt.argsort(kind="stable")] = np.arange(len(bwt)) + len(texts)
    starts = np.empty(len(bwt), np.int64)
    rows = np.arange(len(texts))
    positions = texts.bounds[1:]
    while len(rows):
        starts[rows] = positions
        is_active = bwt[rows] != END_MARKER
        rows = lf_mapping[rows[is_active]]
        positions = positions[is_active] - 1
    return starts[len(texts) :]
