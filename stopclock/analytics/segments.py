"""Metrics for segments between consecutive stops, and graph analytics on the resulting network."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, median

from stopclock.analytics.runs import group_visits_by_run
from stopclock.functions.geo import distance_m
from stopclock.functions.punctuality import effective_delay
from stopclock.functions.times import seconds_between, to_seconds
from stopclock.operators.graphs import page_rank, shortest_paths
from stopclock.operators.ordered import ordered_groups
from stopclock.workspace import checkpoint

SEGMENT_KEYS = ("from_stop_id", "to_stop_id")

# A traversal time outside this range indicates a bad timestamp.
PLAUSIBLE_SECONDS_RANGE = (1, 7200)


def build_segment_traversals(facts: DataFrame, *lag_columns: Column | str) -> DataFrame:
    """Return each visit after a run's first, with its segment and the previous visit as ``earlier``."""
    return (
        group_visits_by_run(facts)
        .with_previous("earlier", "stop_id", *lag_columns)
        .rows.where(col("earlier").isNotNull())
        .withColumns(
            {"from_stop_id": col("earlier.stop_id"), "to_stop_id": col("stop_id")}
        )
    )


def compute_delay_changes(facts: DataFrame, *lag_columns: Column | str) -> DataFrame:
    """Return traversals with a delay at both stops, adding the delay increase in seconds as ``gain``."""
    traversals = build_segment_traversals(
        facts.withColumn("delay", effective_delay().cast("bigint")),
        "delay",
        *lag_columns
    )
    return traversals.withColumn("gain", col("delay") - col("earlier.delay")).dropna(
        subset="gain"
    )


def rank_segments_by_time_lost(facts: DataFrame) -> DataFrame:
    """Aggregate time lost or recovered per route and segment, ranked within each route by time lost."""
    segments = (
        compute_delay_changes(facts)
        .groupBy("route_id", *SEGMENT_KEYS)
        .agg(
            count("*").alias("passes"),
            F.sum("gain").alias("total_gain_seconds"),
            avg("gain").alias("avg_gain_seconds"),
            median("gain").alias("median_gain_seconds"),
        )
        .withColumn("recovered", -col("total_gain_seconds"))
    )
    ranked = ordered_groups(
        checkpoint(segments), ["route_id"], ["recovered"]
    ).with_rank("route_rank")
    return ranked.rows.withColumn("route_rank", col("route_rank").cast("int")).drop(
        "recovered"
    )


def compute_hourly_segment_speeds(
    facts: DataFrame, placed_stops: DataFrame
) -> DataFrame:
    """Compute the median departure-to-arrival time and straight-line speed per segment and hour."""
    travel_seconds = seconds_between("earlier.predicted_departure", "predicted_arrival")
    segments = (
        build_segment_traversals(facts, "predicted_departure")
        .where(travel_seconds.between(*PLAUSIBLE_SECONDS_RANGE))
        .groupBy(*SEGMENT_KEYS, "hour_of_day")
        .agg(count("*").alias("passes"), median(travel_seconds).alias("median_seconds"))
    )
    stop_coords = placed_stops.select("stop_id", "stop_lat", "stop_lon")
    with_coords = segments.join(
        stop_coords.toDF("from_stop_id", "from_lat", "from_lon"), "from_stop_id"
    )
    with_coords = with_coords.join(
        stop_coords.toDF("to_stop_id", "to_lat", "to_lon"), "to_stop_id"
    )
    distance = distance_m(
        col("from_lat"), col("from_lon"), col("to_lat"), col("to_lon")
    )
    with_distance = with_coords.select(*segments.columns, distance.alias("distance_m"))
    return with_distance.withColumn(
        "speed_kmh", 3.6 * col("distance_m") / col("median_seconds")
    )


def compute_shortest_ride_times(
    facts: DataFrame, route_id: str, min_passes: int = 3
) -> DataFrame:
    """Compute the shortest ride time from any stop on a route to each stop, using median edge times."""
    travel_seconds = to_seconds("predicted_arrival") - to_seconds(
        "earlier.predicted_arrival"
    )
    edges = (
        _build_stop_edges(facts, "predicted_arrival")
        .where(travel_seconds.between(*PLAUSIBLE_SECONDS_RANGE))
        .groupBy("source", "target")
        .agg(count("*").alias("passes"), median(travel_seconds).alias("cost"))
        .where(col("passes") >= min_passes)
    )
    route_visits = facts.where(col("route_id") == route_id)
    sources = checkpoint(route_visits.select(col("stop_id").alias("node")).distinct())
    return shortest_paths(edges, sources).toDF("stop_id", "travel_seconds", "links")


def compute_stop_pagerank(facts: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each stop's PageRank and weighted in- and out-degree over the observed traversals."""
    edges = checkpoint(
        _build_stop_edges(facts)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    endpoints = edges.unpivot("weight", ["source", "target"], "end", "node")
    endpoint_weights = (
        endpoints.groupBy("node").pivot("end", ["target", "source"]).sum("weight")
    )
    degrees = endpoint_weights.fillna(0).toDF("node", "in_weight", "out_weight")
    return (
        page_rank(edges, damping)
        .join(degrees, "node")
        .withColumnRenamed("node", "stop_id")
    )


def _build_stop_edges(facts: DataFrame, *lag_columns: str) -> DataFrame:
    traversals = build_segment_traversals(facts, *lag_columns)
    edges = traversals.withColumnsRenamed(
        {"from_stop_id": "source", "to_stop_id": "target"}
    )
    return edges.where("source != target")
