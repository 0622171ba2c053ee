"""Rolling hashes of k-grams, and winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from stopclock.llm.arrays import ODD_MULTIPLIER, find_run_bounds

# Process long inputs in chunks that fit in the CPU cache.
CHUNK_SIZE = 1 << 15
POSITION_MASK = 2 * CHUNK_SIZE - 1


@dataclass(frozen=True)
class Fingerprints:
    """The k-grams selected by winnowing, in order. Positions are relative to the batch start.

    The k-gram at ``position`` was selected by every window starting from ``first`` to ``last``.
    """

    row: np.ndarray
    hash: np.ndarray
    position: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        """Return the fingerprints selected by ``mask``."""
        return type(self)(*(column[mask] for column in vars(self).values()))


def rolling_hashes(
    symbols: np.ndarray, k: int, overlap: int = 0
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the Karp-Rabin hashes of all k-grams in chunks, as ``(start position, hashes)``.

    Consecutive chunks overlap by ``overlap`` k-grams.
    """
    size = min(len(symbols), CHUNK_SIZE + overlap + k - 1)
    powers = np.cumprod(np.full(size, ODD_MULTIPLIER, np.uint64))
    inverses = np.cumprod(np.full(size, pow(ODD_MULTIPLIER, -1, 1 << 64), np.uint64))
    inverses *= ODD_MULTIPLIER
    prefix_sums = np.zeros(size + 1, np.uint64)
    for start in range(0, len(symbols) - k - overlap + 1, CHUNK_SIZE):
        chunk = symbols[start : start + size]
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1 : len(chunk) + 1])
        count = len(chunk) - k + 1
        yield start, (prefix_sums[k : k + count] - prefix_sums[:count]) * inverses[
            :count
        ]


def winnow(symbols: np.ndarray, bounds: np.ndarray, k: int, span: int) -> Fingerprints:
    """Select the k-gram with the minimum hash in each window of ``span`` symbols within a row.

    Hashes are compared by their top 48 bits, and ties go to the rightmost k-gram. Selection depends
    only on the window's contents, so identical windows select the same k-gram at the same offset.
    """
    if not 1 <= k <= span <= CHUNK_SIZE:
        raise ValueError(
            f"need 1 <= k <= span <= {CHUNK_SIZE}, not k={k} and span={span}"
        )
    width = span - k + 1
    chunk_results = [
        (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    ]
    offsets = np.arange(min(len(symbols), CHUNK_SIZE + width), dtype=np.uint64)
    for start, hashes in rolling_hashes(symbols, k, width - 1):
        minima = _sliding_minimum(
            (hashes | POSITION_MASK) - offsets[: len(hashes)], width
        )
        first_windows = find_run_bounds(minima)[:-1]
        selected = (~minima[first_windows] & POSITION_MASK).view(np.int64)
        chunk_results.append(
            (hashes[selected], selected + start, first_windows + start)
        )
    hashes, positions, first_windows = map(np.concatenate, zip(*chunk_results))

    # Deduplicate fingerprints selected in adjacent chunks, and exclude windows that cross rows.
    unique_idx = find_run_bounds(positions)[:-1]
    hashes = hashes[unique_idx]
    positions = positions[unique_idx]
    first_windows = first_windows[unique_idx]
    last_windows = np.append(first_windows, len(symbols) - span + 1)[1:] - 1
    rows = np.searchsorted(bounds, positions, "right") - 1
    first_windows = np.maximum(first_windows, bounds[rows])
    last_windows = np.minimum(last_windows, bounds[rows + 1] - span)
    return Fingerprints(rows, hashes, positions, first_windows, last_windows).where(
        first_windows <= last_windows
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
