"""Exact Jaccard similarity self-join on word shingles, with near-duplicate clustering.

1. Compute each shingle's document frequency across the corpus to define a global token order.
2. Generate prefix signatures for each document (see ``signatures``). Documents with too many
   unique shingles to reach the threshold get no signatures and are excluded from the join.
3. Pair documents that share a signature and pass the size filter, then verify these candidates on
   their full shingle sets. Documents with identical sets are deduplicated to one representative.

Shingles are compared by 64-bit hashes.
"""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from stopclock.llm.arrays import lengths_to_bounds, distinct, from_list_array, row_sums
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
from stopclock.llm.shards import (
    collect_response_values,
    build_shard_requests,
    build_shard_responses,
    assign_shards,
)
from stopclock.llm.signatures import ARITY_LEVELS, prefix_signatures
from stopclock.llm.texts import TextBatch, shingles
from stopclock.operators.graphs import connected_components

SHINGLE_SET_SCHEMA = (
    "doc_id long, size long, digest binary, centrality double, shingles array<long>, "
    "signatures array<long>, reaches array<long>"
)

# Stop pivoting after this many consecutive attempts each leave over this share of pairs unresolved.
IDLE_ATTEMPTS, IDLE_SHARE = 2, 0.9


@dataclass(frozen=True)
class JoinSettings:
    """Join configuration. Documents match when their similarity is at least ``threshold``.

    ``words`` is the shingle length. The remaining settings only affect the execution plan.
    """

    words: int = 5
    threshold: float = 0.8
    arity_levels: tuple[int, ...] = ARITY_LEVELS
    block_bytes: int = BLOCK_BYTES
    postings_per_salt: int = 500
    pairs_per_posting: int = 500

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an exact fraction, so that a similarity equal to it still matches."""
        return Fraction(self.threshold).limit_denominator()

    def suffices(self, overlap: Column, total_size: Column) -> Column:
        """Return whether two sets meet the threshold, given their overlap and combined size."""
        return (
            overlap * self.fraction.denominator
            >= (total_size - overlap) * self.fraction.numerator
        )


class JaccardJoin:
    """Index of a corpus's shingle sets, used to find similar pairs and near-duplicate clusters.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    length yields one shingle of all its words; a null text or one without words matches nothing.
    Documents are deduplicated as in ``frames.deduplicate_by_id`` and other columns are ignored.
    Empty input produces empty output.
    """

    def __init__(
        self, docs: DataFrame, settings: JoinSettings = JoinSettings()
    ) -> None:
        self._settings = settings
        self._sets = stage(
            _build_set_signatures(select_document_texts(docs), settings), "sets"
        )
        signed_sets = self._sets.where("digest IS NOT NULL")
        representatives = lookup(
            signed_sets.groupBy("digest").agg(F.min("doc_id").alias("representative"))
        )
        self._copies = signed_sets.join(representatives, "digest").select(
            "doc_id", "representative"
        )
        self._indexed = signed_sets.join(
            representatives, col("doc_id") == col("representative"), "left_semi"
        )

    def members(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``representative`` (min id with the same set)."""
        representative = coalesce("representative", "doc_id").alias("representative")
        members = self._sets.select("doc_id", "size").join(
            self._copies, "doc_id", "left"
        )
        return members.select("doc_id", col("size").alias("n_shingles"), representative)

    def links(self) -> DataFrame:
        """Return each matching pair of representatives once, with its ``similarity``.

        A cluster of n distinct texts can have n * (n - 1) / 2 pairs; ``groups`` needs far fewer.
        """
        candidates = self._candidates(self._contested(self._postings()))
        min_id = least("doc_id", "other")
        max_id = greatest("doc_id", "other")
        pairs = candidates.select(min_id.alias("doc_id"), max_id.alias("other"))
        return self._verified(pairs.distinct())

    def groups(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``component_id`` (min id in its component).

        Documents are first verified against a few pivots, which resolves most of a cluster in
        linear time. The candidate pairs that are still unconnected are verified afterwards.
        """
        assignments, unresolved = self._settled_by_pivots()
        bridge_edges = self._verified(self._candidates(unresolved)).select(
            "label", "other_label"
        )
        pivot_edges = assignments.join(
            assignments.selectExpr("star AS doc_id"), "doc_id", "left_semi"
        )
        components = connected_components(
            bridge_edges.union(pivot_edges).toDF("source", "target")
        )

        labelled = (
            self.members()
            .join(assignments.toDF("representative", "star"), "representative", "left")
            .withColumn("node", coalesce("star", "representative"))
            .join(lookup(components), "node", "left")
            .select(
                "doc_id", "n_shingles", coalesce("component", "node").alias("component")
            )
        )
        labelled = stage(labelled, "components")
        min_ids = labelled.groupBy("component").agg(F.min("doc_id").alias("least"))
        relabelled = labelled.join(
            lookup(min_ids.where("least < component")), "component", "left"
        )
        component_id = coalesce("least", "component").alias("component_id")
        return relabelled.select("doc_id", "n_shingles", component_id)

    def _postings(self) -> DataFrame:
        """Return one row per representative and signature. Equal labels imply one component."""
        exploded = inline(arrays_zip("signatures", "reaches")).alias(
            "signature", "reach"
        )
        label = col("doc_id").alias("label")
        return self._indexed.select("doc_id", label, "size", "centrality", exploded)

    @cached_property
    def _bearings(self) -> DataFrame:
        """Each document's distance to the most central document that shares a signature with it."""
        postings = self._postings()
        return lookup(
            self._measured(_select_pivots(postings, postings, col("centrality")))
        )

    def _settled_by_pivots(self) -> tuple[DataFrame, DataFrame]:
        """Cluster by pivots; return the cluster assignments (``star``) and unresolved postings.

        The initial pivots are the most central documents. If that leaves far more pairs than
        postings, as in a cluster with several centres, alternate random and central pivots.
        """
        assignments = self._bearings.where("is_link").selectExpr(
            "doc_id", "other AS star"
        )
        used_pivots = self._bearings.selectExpr("other AS doc_id")
        prev_n_pairs, stalled_attempts = math.inf, 0
        for attempt in count():
            labelled = self._postings().join(assignments, "doc_id", "left")
            unresolved = self._contested(
                labelled.withColumn("label", coalesce("star", "doc_id"))
            )
            n_postings, n_pairs = _count_unresolved_pairs(unresolved)
            stalled_attempts = (
                stalled_attempts + 1 if n_pairs > IDLE_SHARE * prev_n_pairs else 0
            )
            if (
                n_pairs <= self._settings.pairs_per_posting * n_postings
                or stalled_attempts == IDLE_ATTEMPTS
            ):
                return assignments, unresolved

            used_pivots = lookup(used_pivots.distinct())
            eligible = unresolved.where("label != main_label").join(
                used_pivots, "doc_id", "left_anti"
            )
            rank = (
                col("centrality") if attempt % 2 else xxhash64("doc_id", lit(attempt))
            )
            pivots = _select_pivots(unresolved, eligible, rank)
            edges = self._verified(pivots).select("doc_id", "other").union(assignments)
            components = connected_components(edges.toDF("source", "target"))
            assignments = lookup(components.toDF("doc_id", "star"))
            used_pivots = used_pivots.union(pivots.select("other"))
            prev_n_pairs = n_pairs

    def _contested(self, postings: DataFrame) -> DataFrame:
        """Return postings whose signature has multiple labels and that may reach the threshold."""
        label_stats = postings.groupBy("signature", "label").agg(
            F.count("*").alias("count"), F.min("size").alias("size")
        )
        signature_stats = label_stats.groupBy("signature").agg(
            (F.count("*") > 1).alias("is_mixed"),
            max_by("label", "count").alias("main_label"),
            F.min("size").alias("least_size"),
            ceil(F.sum("count") / self._settings.postings_per_salt).alias("salts"),
        )
        can_match = self._settings.suffices(
            col("reach"), col("size") + col("least_size")
        )
        unresolved = postings.join(
            lookup(signature_stats.where("is_mixed")), "signature"
        ).where(can_match)
        return stage(unresolved, "contested")

    def _candidates(self, unresolved: DataFrame) -> DataFrame:
        """Return pairs with different labels that share a signature and may reach the threshold.

        Only postings without their signature's most common label probe for matches, and the join
        is salted to spread long posting lists across tasks. Pairs are pruned by the triangle
        inequality: the distance between two documents with the same pivot is at least the
        difference between their distances to it.
        """
        pivot_distances = self._bearings.selectExpr(
            "doc_id", "other AS pivot", "distance"
        )
        doc_struct = struct("doc_id", "label", "size", "reach", "pivot", "distance")
        enriched = unresolved.join(pivot_distances, "doc_id", "left")
        exploded_salt = explode(sequence(lit(0), col("salts") - 1)).alias("salt")
        hashed_salt = pmod(xxhash64("doc_id"), "salts").alias("salt")
        probe_df = enriched.where("label != main_label")
        probe_df = probe_df.select(
            "signature", exploded_salt, "main_label", doc_struct.alias("a")
        )
        index_df = enriched.select("signature", hashed_salt, doc_struct.alias("b"))

        total_size = col("a.size") + col("b.size")
        min_distance = expr("if(a.pivot = b.pivot, abs(a.distance - b.distance), 0)")
        max_overlap = least(
            "a.reach", "b.reach", shiftright(total_size - min_distance, 1)
        )
        first = least("a", "b")
        second = greatest("a", "b")
        return (
            probe_df.join(index_df.hint("merge"), ["signature", "salt"])
            .where("b.label = main_label OR a.label < b.label")
            .where(self._settings.suffices(max_overlap, total_size))
            .select(first["doc_id"], second["doc_id"], first["label"], second["label"])
            .toDF("doc_id", "other", "label", "other_label")
            .distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        return self._measured(pairs).where("is_link").drop("is_link", "distance")

    def _measured(self, pairs: DataFrame) -> DataFrame:
        """Compare full shingle sets. ``distance`` is the size of their symmetric difference."""
        sets = self._sets.where("digest IS NOT NULL").select("doc_id", "shingles")
        other_sets = sets.toDF("other", "other_shingles")
        joined = (
            stage(pairs, "candidates").join(sets, "doc_id").join(other_sets, "other")
        )
        overlap = size(array_intersect("shingles", "other_shingles")).cast("long")
        total_size = size("shingles").cast("long") + size("other_shingles")
        return joined.select(
            *pairs.columns,
            (overlap / (total_size - overlap)).alias("similarity"),
            (total_size - 2 * overlap).alias("distance"),
            self._settings.suffices(overlap, total_size).alias("is_link"),
        )


def _select_pivots(postings: DataFrame, eligible: DataFrame, rank: Column) -> DataFrame:
    """Pair each document with the top-ranked eligible ``other`` that shares a signature with it."""
    top_per_signature = eligible.groupBy("signature").agg(
        max_by("doc_id", rank).alias("head"),
        F.max(rank).alias("best"),
        F.count("*").alias("count"),
    )
    pivot_candidates = postings.join(
        lookup(top_per_signature.where("count > 1")), "signature"
    )
    pivots = pivot_candidates.groupBy("doc_id").agg(
        max_by("head", "best").alias("other")
    )
    return pivots.where("doc_id != other")


def _count_unresolved_pairs(unresolved: DataFrame) -> tuple[float, float]:
    """Count the postings, and the posting pairs that share a signature but differ in label."""
    label_counts = unresolved.groupBy("signature", "label").count()
    n_pairs = (F.sum("count") ** 2 - F.sum(col("count") ** 2)) / 2
    per_signature = label_counts.groupBy("signature").agg(
        F.sum("count").alias("postings"), n_pairs.alias("pairs")
    )
    return tuple(
        per_signature.agg(
            *(zeroifnull(F.sum(name)) for name in ("postings", "pairs"))
        ).first()
    )


def _build_set_signatures(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    blocks, shards = assign_blocks(docs, settings.block_bytes)
    count_tokens = partial(_count_block_tokens, settings.words, shards)
    request_schema = "block long, shard long, codes array<int>, counts array<int>"
    requests = map_groups("block", count_tokens, request_schema, blocks)
    levels = map_groups(
        "shard", _levels, "block long, shard long, values array<byte>", requests
    )
    return map_groups(
        "block",
        partial(_compute_block_signatures, settings),
        SHINGLE_SET_SCHEMA,
        blocks,
        levels,
    )


def _build_shingle_sets(
    block: pa.RecordBatch, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted distinct shingles as a flat array with row offsets."""
    sets, sizes = [], []
    for chunk in slice_batches([block]):
        texts = TextBatch.of(chunk["text"])
        texts = TextBatch(
            np.frombuffer(texts.data.tobytes().lower(), np.uint8), texts.bounds
        )
        spans = texts.words()
        hashes, bounds = shingles(texts.hashes(spans), spans.bounds, words)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[bounds] = True
        sets.append(hashes[is_first[:-1]])
        sizes.append(row_sums(is_first[:-1], bounds))
    return np.concatenate(sets), lengths_to_bounds(np.concatenate(sizes))


def _count_block_tokens(words: int, shards: int, block: pa.RecordBatch) -> BatchColumns:
    """Count a block's document frequencies and build the shard requests.

    Tokens are keyed by 32 bits within a shard. A collision only overestimates their frequencies.
    """
    tokens, counts = np.unique(_build_shingle_sets(block, words)[0], return_counts=True)
    codes = tokens.astype(np.int32)
    counts = counts.astype(np.int32)
    return build_shard_requests(
        block, assign_shards(tokens, shards), codes=codes, counts=counts
    )


def _levels(requests: pa.RecordBatch) -> BatchColumns:
    codes, bounds = from_list_array(requests["codes"])
    _, inverse = distinct(codes)
    doc_freqs = np.bincount(inverse, from_list_array(requests["counts"])[0])
    return build_shard_responses(
        requests, np.ceil(np.log2(doc_freqs)).astype(np.int8)[inverse], bounds
    )


def _compute_block_signatures(
    settings: JoinSettings, block: pa.RecordBatch, received: pa.RecordBatch
) -> BatchColumns:
    tokens, bounds = _build_shingle_sets(block, settings.words)
    levels = collect_response_values(received)[distinct(tokens)[1]]
    threshold = settings.fraction
    sizes = np.diff(bounds)
    n_shared = row_sums(levels > 0, bounds)
    can_match = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    column_names = "digest", "centrality", "shingles", "signatures", "reaches"
    rows = [(None,) * len(column_names)] * len(block)
    for row in np.flatnonzero(can_match):
        span = slice(bounds[row], bounds[row + 1])
        signature_columns = prefix_signatures(
            tokens[span], levels[span], threshold, settings.arity_levels
        )
        digest = hashlib.blake2b(tokens[span], digest_size=16).digest()
        # A cluster's original document has the most frequent tokens. The digest breaks ties.
        centrality = levels[span].mean() + math.ldexp(int.from_bytes(digest[:3]), -44)
        signatures, reaches = (column.view(np.int64) for column in signature_columns)
        rows[row] = digest, centrality, tokens[span].view(np.int64), signatures, reaches
    return {
        "doc_id": block["doc_id"],
        "size": sizes,
        **dict(zip(column_names, zip(*rows))),
    }
