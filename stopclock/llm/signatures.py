"""Prefix-filter signatures from token combinations (Wang et al., "Local Similarity Search", 2016).

All sets use the same global token order, rarest first. A token's frequency determines its *arity*:
rare tokens are indexed individually, frequent ones in pairs and the most frequent in triples.
Tokens of each arity are hashed into buckets called *lanes*, and are combined only within a lane.

If two sets share no combination in a lane of arity k, they share at most k - 1 of its tokens. Each
token from the k-th onward therefore adds one *guaranteed mismatch*: a token missing from the other
set. The prefix is extended until the guaranteed mismatches exceed what the similarity threshold
allows, so similar sets always share a signature.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from stopclock.llm.arrays import (
    mix64,
    bounds_to_row_indices,
    concat_ranges,
    find_run_bounds,
)

# A token of level n occurs in at most 2**n documents. Pairs and triples start at these levels.
ARITY_LEVELS = (6, 11)


def prefix_signatures(
    tokens: np.ndarray,
    levels: np.ndarray,
    threshold: Fraction,
    arity_levels: tuple[int, ...] = ARITY_LEVELS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of a sorted token set, each with an upper bound on the overlap.

    The bound is the maximum number of tokens shared with another set if this is their first common
    signature. The lane count depends on set size, so sizes are grouped by powers of two. A set also
    emits signatures for the size groups of all smaller sets that could be similar to it.
    """
    size = len(tokens)
    min_overlap = math.ceil(threshold * size)
    order = levels.argsort(kind="stable")
    tokens, levels = tokens[order], levels[order]
    signatures = [np.zeros(0, np.uint64)]
    mismatch_counts = [np.zeros(0, np.int64)]
    for size_group in range(min_overlap.bit_length(), size.bit_length() + 1):
        num_lanes = _choose_lane_count(
            1 << size_group - 1, threshold, len(arity_levels)
        )
        arities = 1 + np.searchsorted(
            arity_levels if num_lanes else (), levels, "right"
        )
        combinations = _hash_prefix_combinations(
            tokens, levels, arities, max(num_lanes, 1), size - min_overlap
        )
        for hashes, mismatches in combinations:
            signatures.append(mix64(hashes + size_group))
            mismatch_counts.append(mismatches)
    return np.concatenate(signatures), size - np.concatenate(mismatch_counts)


def _choose_lane_count(
    min_size: int, threshold: Fraction, num_higher_arities: int
) -> int:
    """Choose about one lane per allowed mismatch, capped so any set can form a long enough prefix."""
    min_overlap = math.ceil(threshold * min_size)
    uncounted_per_lane = sum(range(num_higher_arities + 1))
    return min(
        min_size - min_overlap + 1, (min_overlap - 1) // max(uncounted_per_lane, 1)
    )


def _hash_prefix_combinations(
    tokens: np.ndarray,
    levels: np.ndarray,
    arities: np.ndarray,
    num_lanes: int,
    max_mismatches: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per arity, the prefix's combination hashes and guaranteed mismatches before each."""
    lane_ids = arities * num_lanes + (tokens % num_lanes).view(np.int64)
    lane_order = lane_ids.argsort(kind="stable")
    bounds = find_run_bounds(lane_ids[lane_order])
    lane_starts = bounds[bounds_to_row_indices(bounds)]
    adds_mismatch = np.empty(len(tokens), bool)
    adds_mismatch[lane_order] = (
        np.arange(len(tokens)) - lane_starts >= arities[lane_order] - 1
    )
    prior_mismatches = np.cumsum(adds_mismatch) - adds_mismatch

    # A level-0 token occurs in no other set, so it counts as a mismatch but needs no signature.
    ends_combination = (
        adds_mismatch & (prior_mismatches <= max_mismatches) & (levels > 0)
    )[lane_order]
    tokens = tokens[lane_order]
    arities = arities[lane_order]
    prior_mismatches = prior_mismatches[lane_order]
    for arity in np.unique(arities[ends_combination]):
        first_idx = np.flatnonzero(ends_combination & (arities == arity))
        hashes = tokens[first_idx]
        mismatches = prior_mismatches[first_idx]
        for _ in range(arity - 1):
            num_choices = first_idx - lane_starts[first_idx]
            first_idx = concat_ranges(lane_starts[first_idx], num_choices)
            hashes = mix64(hashes).repeat(num_choices) + tokens[first_idx]
            mismatches = mismatches.repeat(num_choices)
        yield hashes, mismatches
