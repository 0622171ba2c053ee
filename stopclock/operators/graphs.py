"""Graph algorithms implemented as iterative joins on edges with ``source`` and ``target`` columns.

Each iteration aggregates messages map-side before the shuffle, and reliable checkpoints truncate
the lineage, so the algorithms tolerate both high-degree nodes and executor loss.
"""

import math
from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stopclock.operators.sizing import prepare_lookup_table
from stopclock.workspace import checkpoint, scratch_space, stage

PATH_STEPS_PER_CHECKPOINT = 6
RANK_STEPS_PER_CHECKPOINT = 12


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge to another, ignoring direction.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the member
    of its neighbourhood with the lowest hash, reseeded on every iteration. The graph shrinks by a
    constant factor each time, so even a long chain needs only O(log n) iterations.
    """
    with scratch_space(edges.sparkSession):
        mappings = list(_iter_contractions(edges))
    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = components.toDF("component", "final")
        final_component = coalesce("final", "component").alias("component")
        components = mapping.join(resolved, "component", "left").select(
            "node", final_component
        )
    return components


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from any source to each reachable ``node``.

    ``links`` is the lowest hop count among the paths of that cost. Edges must have a positive
    ``cost``, and ``sources`` must have a ``node`` column. Uses Bellman-Ford: each iteration relaxes
    the outgoing edges of the nodes that improved in the previous one, until none improves.
    """
    transitions = _with_self_loops(edges, "cost", sources)
    is_self_loop = col("is_stay")
    distances = sources.select(
        "node",
        lit(0.0).alias("total"),
        lit(0).alias("links"),
        lit(True).alias("improved"),
    )
    # Self-loops win ties, so only a strictly better candidate counts as an improvement.
    candidate = struct(
        (col("total") + col("cost")).alias("total"),
        (col("links") + (~is_self_loop).cast("int")).alias("links"),
        (~is_self_loop).alias("improved"),
    )
    is_active = col("improved") | is_self_loop
    target_node = col("target").alias("node")
    best_candidate = F.min(candidate).alias("best")
    while True:
        for _ in range(PATH_STEPS_PER_CHECKPOINT):
            messages = distances.join(transitions, "node").where(is_active)
            distances = (
                messages.groupBy(target_node)
                .agg(best_candidate)
                .select("node", "best.*")
            )
        distances = checkpoint(distances)
        if distances.where("improved").isEmpty():
            return distances.select("node", col("total").alias("cost"), "links")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node``, weighting edges by ``weight``.

    Iterates rank = 1 + damping * inflow and normalizes the result to sum to 1. This is equivalent
    to uniform teleportation from dangling nodes, but avoids a global sum in each iteration. Stops
    when no rank's relative change exceeds ``tolerance``. ``edges`` is read twice, so checkpoint it
    first.
    """
    out_weights = prepare_lookup_table(
        edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    )
    normalized_edges = edges.join(out_weights, "source").withColumn(
        "share", col("weight") / col("outflow")
    )
    transitions = _with_self_loops(normalized_edges, "share")
    rank = col("rank")
    ranks = transitions.where("is_stay").select(
        "node", lit(1 / (1 - damping)).alias("rank")
    )
    target_node = col("target").alias("node")
    new_rank = (1 + damping * F.sum(rank * col("share"))).alias("rank")
    previous_rank = F.max(when(col("is_stay"), rank)).alias("before")
    delta = math.inf
    while delta > tolerance:
        for _ in range(RANK_STEPS_PER_CHECKPOINT):
            ranks = (
                ranks.join(transitions, "node")
                .groupBy(target_node)
                .agg(new_rank, previous_rank)
            )
        ranks = checkpoint(ranks)
        max_relative_change = F.max(F.abs(rank - col("before")) / rank)
        delta, total_rank = ranks.agg(
            zeroifnull(max_relative_change), F.sum(rank)
        ).first()
    return ranks.select("node", (rank / lit(total_rank)).alias("score"))


def _iter_contractions(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield each contraction's ``node`` to ``component`` mapping until no edges remain."""
    edges = checkpoint(edges.select("source", "target").where("source != target"))
    for iteration in count():
        endpoints = explode(array("source", "target"))
        neighbourhoods = edges.withColumn("node", endpoints).select(
            "node", endpoints.alias("near")
        )
        representative = min_by("near", xxhash64(lit(iteration), "near")).alias(
            "component"
        )
        mapping = checkpoint(neighbourhoods.groupBy("node").agg(representative))
        yield mapping
        for endpoint in ("source", "target"):
            relabelled = edges.join(mapping.toDF(endpoint, "merged"), endpoint)
            edges = relabelled.drop(endpoint).withColumnRenamed("merged", endpoint)
        edges = stage(edges.where("source != target").distinct(), "edges")
        if edges.isEmpty():
            return


def _with_self_loops(
    edges: DataFrame, weight_col: str, extra_nodes: DataFrame | None = None
) -> DataFrame:
    """Return the edges keyed by source ``node``, plus a zero-weight self-loop for every node.

    Self-loops carry a node's own state through the same join as its messages, so chained
    iterations read each state only once.
    """
    edges = checkpoint(edges.select(col("source").alias("node"), "target", weight_col))
    nodes = edges.select(explode(array("node", "target")).alias("node"))
    if extra_nodes is not None:
        nodes = nodes.union(extra_nodes.select("node"))
    self_loops = nodes.distinct().select(
        "node", col("node").alias("target"), lit(0.0), lit(True)
    )
    return prepare_lookup_table(
        edges.withColumn("is_stay", lit(False)).union(self_loops)
    )
