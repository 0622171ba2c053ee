"""Proximity joins and clustering that use a 3D spatial grid to avoid an all-pairs comparison.

Places have ``id``, ``lat`` and ``lon`` columns. Radii are great-circle distances in metres.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
)

from stopclock.functions.geo import EARTH_RADIUS_M, distance_m, to_ecef
from stopclock.operators.graphs import connected_components
from stopclock.operators.sizing import prepare_lookup_table
from stopclock.workspace import checkpoint

AXES = ("x", "y", "z")
MAX_DIRECT_PAIRS = 1024


def merge_coincident(places: DataFrame) -> DataFrame:
    """Add ``merged_id``, the minimum id among places with identical coordinates."""
    canonical_ids = prepare_lookup_table(
        places.groupBy("lat", "lon").agg(F.min("id").alias("merged_id"))
    )
    return places.join(canonical_ids, ["lat", "lon"])


def find_nearby_pairs(places: DataFrame, radius_m: float) -> DataFrame:
    """Return ``source``, ``target`` and ``distance_m`` for pairs of places within the radius.

    Self-pairs are included. The grid only generates candidates, which are then filtered by their
    exact distance.
    """
    min_corner = (col(axis).alias(f"min_{axis}") for axis in AXES)
    points = _with_ecef_coordinates(places).select(
        struct("id", "lat", "lon", *min_corner).alias("box")
    )
    distance = distance_m(col("a.lat"), col("a.lon"), col("b.lat"), col("b.lon"))
    return (
        _find_candidate_pairs(points, reach=radius_m)
        .select(
            col("a.id").alias("source"),
            col("b.id").alias("target"),
            distance.alias("distance_m"),
        )
        .where(col("distance_m") <= radius_m)
    )


def cluster_by_proximity(places: DataFrame, radius_m: float) -> DataFrame:
    """Return each ``id`` with its ``cluster`` label, using single linkage within ``radius_m``.

    Cells are small enough that any two places in the same cell are within the radius. The graph
    therefore has one node per cell, with bounded degree regardless of how dense the places are.
    """
    chord_length = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    cell_size = 0.999 * chord_length / math.sqrt(len(AXES))
    points = checkpoint(_with_ecef_coordinates(places).select("id", *AXES))
    edges = _find_linked_cells(points.select(*AXES).distinct(), cell_size, chord_length)
    return (
        points.withColumn("node", _grid_cell(cell_size))
        .join(connected_components(edges), "node", "left")
        .select("id", coalesce("component", "node").alias("cluster"))
    )


def _find_linked_cells(
    points: DataFrame, cell_size: float, chord_length: float
) -> DataFrame:
    """Return the pairs of cells that contain two points within ``chord_length`` of each other.

    Bounding box checks resolve most pairs. The rest are rechecked with progressively finer boxes,
    and compared point by point only once each box contains few points.
    """
    box_id = _grid_cell(cell_size)
    cells = _compute_bounding_boxes(points, box_id, box_id).select("box")
    pairs = _find_candidate_pairs(cells, reach=chord_length + cell_size).where(
        col("a.id") < col("b.id")
    )
    pairs = pairs.select(
        col("a.id").alias("source"), col("b.id").alias("target"), "a", "b"
    )
    edges = pairs.select("source", "target").limit(0)
    while True:
        pairs = checkpoint(pairs.where(_min_box_distance() <= chord_length))
        confirmed_edges = (
            pairs.where(_max_box_distance() <= chord_length)
            .select("source", "target")
            .distinct()
        )
        edges = edges.union(confirmed_edges)
        pairs = pairs.join(confirmed_edges, ["source", "target"], "left_anti")
        max_point_pairs = pairs.agg(F.max(col("a.spots") * col("b.spots"))).first()[0]
        if max_point_pairs is None:
            return edges
        cell_size /= 2
        parent_id = box_id
        box_id = (
            struct(*AXES)
            if max_point_pairs <= MAX_DIRECT_PAIRS
            else _grid_cell(cell_size)
        )
        child_boxes = _compute_bounding_boxes(points, parent_id, box_id)
        for side in ("a", "b"):
            pairs = pairs.withColumn("parent", col(f"{side}.id")).drop(side)
            pairs = pairs.join(
                child_boxes.withColumnRenamed("box", side), "parent"
            ).drop("parent")


def _with_ecef_coordinates(places: DataFrame) -> DataFrame:
    return places.withColumns(dict(zip(AXES, to_ecef(col("lat"), col("lon")))))


def _grid_cell(cell_size: float) -> Column:
    return struct(*(floor(col(axis) / cell_size).alias(axis) for axis in AXES))


def _compute_bounding_boxes(
    points: DataFrame, parent_id: Column, box_id: Column
) -> DataFrame:
    bounds = [
        aggregate(axis).alias(f"{name}_{axis}")
        for axis in AXES
        for name, aggregate in (("min", F.min), ("max", F.max))
    ]
    boxes = points.groupBy(parent_id.alias("parent"), box_id.alias("id")).agg(
        count("*").cast("double").alias("spots"), *bounds
    )
    return boxes.select("parent", struct(*boxes.columns[1:]).alias("box"))


def _find_candidate_pairs(boxes: DataFrame, reach: float) -> DataFrame:
    """Return box pairs ``a`` and ``b`` whose minimum corners are within ``reach`` on every axis.

    The result may also include pairs that are further apart.
    """
    cell_size = 2 * reach
    left = boxes.select(col("box").alias("a"))
    right = boxes.select(col("box").alias("b"))
    for axis in AXES:
        corner = col(f"a.min_{axis}")
        nearby_cells = sequence(
            floor((corner - reach) / cell_size), floor((corner + reach) / cell_size)
        )
        left = left.withColumn(axis, explode(nearby_cells))
        right = right.withColumn(axis, floor(col(f"b.min_{axis}") / cell_size))
    return left.join(right, list(AXES)).select("a", "b")


def _min_box_distance() -> Column:
    """Return the minimum possible distance between a point in box ``a`` and one in box ``b``."""
    return _euclidean_norm(
        [greatest(*_axis_offsets("min", "max", axis), lit(0.0)) for axis in AXES]
    )


def _max_box_distance() -> Column:
    """Return the maximum possible distance between a point in box ``a`` and one in box ``b``."""
    return _euclidean_norm(
        [greatest(*_axis_offsets("max", "min", axis)) for axis in AXES]
    )


def _axis_offsets(bound: str, other_bound: str, axis: str) -> tuple[Column, Column]:
    return (
        col(f"a.{bound}_{axis}") - col(f"b.{other_bound}_{axis}"),
        col(f"b.{bound}_{axis}") - col(f"a.{other_bound}_{axis}"),
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return sqrt(sum(component * component for component in components))
