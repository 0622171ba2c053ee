"""Hierarchical packing of documents into training sequences of several lengths.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Spark partitions the documents into
blocks of a few megabytes, which mixes their sources. Each block is tokenized and packed separately:

1. Assign each document to the smallest tier that fits it. Split longer documents into full
   top-tier windows and assign the remainder like any other document.
2. Starting from the top tier, open windows with that tier's documents and fill the remaining space
   with the longest pending documents that fit, from the same tier or a smaller one.
3. Split the least-filled windows to fill the remaining gaps, so that at most one sequence per
   block needs padding.
4. Sort each tier's sequences by attention cost and group them into steps, in which every rank gets
   the same number of tokens (including padding) at nearly the same cost.

Sequences that do not fill a step within their block are then regrouped the same way across all
blocks, so each tier has at most one incomplete step.
"""

from bisect import bisect_right
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_sort,
    call_function,
    col,
    collect_list,
    concat,
    get,
    least,
    lit,
    struct,
)

from stopclock.llm.frames import (
    BLOCK_BYTES,
    BatchColumns,
    select_document_texts,
    assign_blocks,
    lookup,
    map_groups,
    slice_batches,
    stage,
)
from stopclock.llm.texts import TextBatch
from stopclock.llm.tokenizer import SharedCodec
from stopclock.operators.ordered import ordered_groups

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long, tier int, step_id long, rank int, leftover_cost long"
)
ENCODE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class PackingLayout:
    """Context lengths (ascending), number of data-parallel ranks, and document separator token."""

    tiers: tuple[int, ...] = (512, 1024, 2048)
    ranks: int = 8
    separator_id: int = 1

    def __post_init__(self) -> None:
        if not self.tiers or list(self.tiers) != sorted(set(self.tiers)):
            raise ValueError(f"tiers must ascend: {self.tiers}")
        if self.tiers[0] < 1 or self.ranks < 1:
            raise ValueError("tiers and ranks must be positive")

    def step_size(self, tier: int) -> int:
        """Return the number of sequences in a full training step for the given tier."""
        return self.ranks * (self.tiers[-1] // tier)


class DocumentPiece(NamedTuple):
    """A slice of ``length`` tokens at ``start`` in the block's document at index ``document``."""

    length: int
    document: int
    start: int


@dataclass
class ContextWindow:
    """A training sequence under construction."""

    tier: int
    pieces: list[DocumentPiece] = field(default_factory=list)
    filled: int = 0

    @property
    def gap(self) -> int:
        """The remaining capacity in tokens."""
        return self.tier - self.filled

    @property
    def cost(self) -> int:
        """The attention cost, given that attention does not cross piece boundaries."""
        return sum(piece.length**2 for piece in self.pieces)

    def add(self, piece: DocumentPiece) -> None:
        """Append a piece. The caller must ensure that it fits."""
        self.pieces.append(piece)
        self.filled += piece.length


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    layout: PackingLayout = PackingLayout(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pack documents and return one row per piece, with its sequence, offset, step and rank.

    Each document is its token ids followed by the separator, so null or empty text yields only the
    separator. ``ids`` holds little-endian uint32 values. Sequence and step ids are unique but not
    consecutive. Input is deduplicated with ``frames.deduplicate_by_id`` and other columns are
    ignored. Ties are broken by ``doc_id``, so the result is independent of input order. Empty input
    yields an empty result.
    """
    shared_codec = SharedCodec(docs.sparkSession, tokenizer_path)
    separator = layout.separator_id.to_bytes(4, "little")

    def pack_block(block: pa.RecordBatch) -> BatchColumns:
        block = block.sort_by("doc_id")
        encoded_docs = []
        for batch in slice_batches([block], limit=ENCODE_BATCH_SIZE):
            ids, bounds = shared_codec.get().encode(TextBatch.of(batch["text"]))
            token_bytes = TextBatch(ids.astype("<u4").view(np.uint8), 4 * bounds)
            encoded_docs += [
                document + separator for document in token_bytes.to_arrow().tolist()
            ]

        doc_ids = block["doc_id"].tolist()
        base_id = block["block"][0].as_py() << 32
        lengths = [len(document) // 4 for document in encoded_docs]
        windows = compact_windows(pack_windows(lengths, layout.tiers))
        assignments = list(balance_steps(windows, layout))
        step_sizes = Counter(step for step, _, _ in assignments)
        rows = []
        for window_idx, (step, rank, window) in enumerate(assignments):
            leftover_cost = (
                window.cost
                if step_sizes[step] < layout.step_size(window.tier)
                else None
            )
            offset = 0
            for length, doc_idx, start in window.pieces:
                ids = encoded_docs[doc_idx][4 * start : 4 * (start + length)]
                placement = (
                    base_id + window_idx,
                    offset,
                    window.tier,
                    base_id + step,
                    rank,
                    leftover_cost,
                )
                rows.append(
                    (doc_ids[doc_idx], start, length, ids, lengths[doc_idx], *placement)
                )
                offset += length
        return dict(
            zip((column.split()[0] for column in PIECE_SCHEMA.split(", ")), zip(*rows))
        )

    blocks, num_blocks = assign_blocks(select_document_texts(docs), block_bytes)
    pieces = stage(map_groups("block", pack_block, PIECE_SCHEMA, blocks), "pieces")
    return _rebalance_leftovers(pieces, layout, first_step=num_blocks << 32)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and piece ``lengths`` for the attention mask."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    group_keys = ["sequence_id", "tier", "step_id", "rank"]
    sequences = pieces.groupBy(*group_keys).agg(sorted_pieces)
    return sequences.select(
        *group_keys, token_ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def pack_windows(lengths: list[int], tiers: tuple[int, ...]) -> list[ContextWindow]:
    """Bin-pack documents by length, splitting only those that exceed the top tier."""
    pending = sorted(
        DocumentPiece(min(length - start, tiers[-1]), doc_idx, start)
        for doc_idx, length in enumerate(lengths)
        for start in range(0, length, tiers[-1])
    )
    windows = []
    for tier, lower_tier in reversed(list(zip(tiers, (0, *tiers)))):
        while pending and pending[-1].length > lower_tier:
            window = ContextWindow(tier)
            while num_fitting := bisect_right(
                pending, window.gap, key=attrgetter("length")
            ):
                window.add(pending.pop(num_fitting - 1))
            windows.append(window)
    return windows


def compact_windows(windows: list[ContextWindow]) -> list[ContextWindow]:
    """Fill the fullest windows by splitting the emptiest, leaving at most one partially filled."""
    compacted = [window for window in windows if not window.gap]
    partial_windows = deque(
        sorted((w for w in windows if w.gap), key=lambda w: w.gap / w.tier)
    )
    unassigned: list[DocumentPiece] = []
    while partial_windows or unassigned:
        window = (
            partial_windows.popleft()
            if partial_windows
            else ContextWindow(windows[0].tier)
        )
        while window.gap and (unassigned or partial_windows):
            unassigned = unassigned or partial_windows.pop().pieces
            length, doc_idx, start = unassigned.pop()
            fit_length = min(length, window.gap)
            window.add(DocumentPiece(fit_length, doc_idx, start))
            if fit_length < length:
                unassigned.append(
                    DocumentPiece(length - fit_length, doc_idx, start + fit_length)
                )
        compacted.append(window)
    return compacted


def balance_steps(
    windows: list[ContextWindow], layout: PackingLayout
) -> Iterator[tuple[int, int, ContextWindow]]:
    """Yield ``(step, rank, window)``. The token budget per rank and step is the top tier length."""
    steps = []
    for tier in layout.tiers:
        by_cost = sorted((w for w in windows if w.tier == tier), key=lambda w: -w.cost)
        steps += batched(by_cost, layout.step_size(tier))
    for step, step_windows in enumerate(steps):
        for position, window in enumerate(step_windows):
            round_idx, rank = divmod(position, layout.ranks)
            yield step, layout.ranks - 1 - rank if round_idx % 2 else rank, window


def _rebalance_leftovers(
    pieces: DataFrame, layout: PackingLayout, first_step: int
) -> DataFrame:
    """Apply the ``balance_steps`` logic across blocks to sequences with a ``leftover_cost``."""
    is_leftover = col("leftover_cost").isNotNull()
    sequences = pieces.where(is_leftover & (col("offset") == 0)).select(
        "sequence_id", "tier", (-col("leftover_cost")).alias("ease")
    )
    by_cost = ordered_groups(sequences, ["tier"], ["ease", "sequence_id"]).with_rank(
        "position"
    )

    tier_idx = array_position(lit(list(layout.tiers)), col("tier")).cast("int") - 1
    step_size = get(lit([layout.step_size(tier) for tier in layout.tiers]), tier_idx)
    sequence_idx = col("position") - 1
    step = (
        first_step
        + call_function("div", sequence_idx, step_size) * len(layout.tiers)
        + tier_idx
    )
    slot = sequence_idx % step_size % (2 * layout.ranks)
    rank = least(slot, 2 * layout.ranks - 1 - slot).cast("int")
    assignments = lookup(
        by_cost.rows.select("sequence_id", step.alias("step_id"), rank.alias("rank"))
    )
    reassigned = (
        pieces.where(is_leftover)
        .drop("step_id", "rank")
        .join(assignments, "sequence_id")
    )
    return pieces.where(~is_leftover).unionByName(reassigned).drop("leftover_cost")
