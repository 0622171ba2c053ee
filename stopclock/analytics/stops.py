"""Punctuality by location. Visits are pre-aggregated per stop before joining stop attributes."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile,
    struct,
    when,
    zeroifnull,
)

from stopclock.analytics.routes import PUNCTUALITY_COLUMNS
from stopclock.analytics.summaries import compute_delay_statistics
from stopclock.functions.geo import grid_cell_index
from stopclock.functions.punctuality import has_arrival_delay, is_late, percentage
from stopclock.functions.times import to_seconds
from stopclock.operators.proximity import cluster_by_proximity
from stopclock.operators.sizing import prepare_lookup_table
from stopclock.settings import DEFAULT_WINDOW, OnTimeWindow
from stopclock.workspace import checkpoint


def stops_to_places(geocoded_stops: DataFrame) -> DataFrame:
    """Project stops to the ``id``, ``lat``, ``lon`` schema used by the proximity operators."""
    return geocoded_stops.selectExpr(
        "stop_id AS id", "stop_lat AS lat", "stop_lon AS lon"
    )


def compute_daily_stop_punctuality(facts: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute daily punctuality per stop. Unmatched stops have a null name and coordinates."""
    keys = ("stop_id", "service_date")
    return (
        compute_delay_statistics(facts, keys, {"unique_routes": "route_id"})
        .join(stops, "stop_id", "left")
        .select(
            *keys,
            "stop_name",
            "stop_lat",
            "stop_lon",
            *PUNCTUALITY_COLUMNS,
            "p95_delay_seconds",
            "unique_routes",
        )
    )


def compute_dwell_times(facts: DataFrame, max_dwell: int = 1800) -> DataFrame:
    """Compute dwell times and the average excess over the scheduled dwell, per stop and hour.

    Dwell times that are negative or exceed ``max_dwell`` seconds are counted as implausible and
    excluded from the statistics.
    """
    dwell_seconds = col("seconds")
    is_plausible = dwell_seconds.between(0, max_dwell)
    percentiles = percentile(when(is_plausible, dwell_seconds), [0.5, 0.95])
    excess_dwell = col("departure_delay").cast("bigint") - col("arrival_delay")
    return (
        facts.dropna(subset=["predicted_arrival", "predicted_departure"])
        .withColumn(
            "seconds",
            to_seconds("predicted_departure") - to_seconds("predicted_arrival"),
        )
        .groupBy("stop_id", "hour_of_day")
        .agg(
            count_if(is_plausible).alias("dwells"),
            count_if(~is_plausible).alias("implausible_dwells"),
            percentiles[0].alias("median_dwell_seconds"),
            percentiles[1].alias("p95_dwell_seconds"),
            avg(when(is_plausible, excess_dwell)).alias("avg_excess_seconds"),
        )
    )


def compute_lateness_grid(
    facts: DataFrame,
    geocoded_stops: DataFrame,
    cells_per_degree: int = 128,
    window: OnTimeWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Compute lateness per grid cell and the late percentage over its 3x3 neighbourhood."""
    cell_totals = (
        _aggregate_by_stop(facts, window)
        .join(geocoded_stops, "stop_id")
        .groupBy(
            grid_cell_index(col("stop_lat"), cells_per_degree).alias("y"),
            grid_cell_index(col("stop_lon"), cells_per_degree).alias("x"),
        )
        .agg(
            *(F.sum(name).alias(name) for name in ("visits", "late", "delay")),
            count("*").alias("stops"),
        )
    )
    offsets = (
        struct(lit(dy).alias("dy"), lit(dx).alias("dx"))
        for dy, dx in product((-1, 0, 1), repeat=2)
    )
    is_centre = (col("dy") == 0) & (col("dx") == 0)
    centre_totals = {
        name: F.sum(when(is_centre, col(name)))
        for name in ("visits", "late", "delay", "stops")
    }
    return (
        cell_totals.select("*", inline(array(*offsets)))
        .groupBy(
            (col("y") + col("dy")).alias("cell_y"),
            (col("x") + col("dx")).alias("cell_x"),
        )
        .agg(
            centre_totals["visits"].alias("observations"),
            centre_totals["late"].alias("late_count"),
            centre_totals["stops"].alias("unique_stops"),
            (centre_totals["delay"] / centre_totals["visits"]).alias(
                "avg_delay_seconds"
            ),
            percentage(F.sum("late"), F.sum("visits")).alias("area_late_percentage"),
        )
        .where(col("observations").isNotNull())
    )


def cluster_interchanges(
    facts: DataFrame, geocoded_stops: DataFrame, walk_m: float = 150
) -> DataFrame:
    """Cluster stops transitively by walking distance and add cluster punctuality to each stop."""
    stop_clusters = checkpoint(
        cluster_by_proximity(stops_to_places(geocoded_stops), walk_m).withColumnRenamed(
            "id", "stop_id"
        )
    )
    cluster_stats = (
        stop_clusters.join(_aggregate_by_stop(facts), "stop_id", "left")
        .groupBy("cluster")
        .agg(
            F.min("stop_id").alias("cluster_id"),
            count("*").alias("cluster_size"),
            zeroifnull(F.sum("visits")).alias("cluster_observations"),
            percentage(F.sum("on_time"), F.sum("visits")).alias(
                "cluster_on_time_percentage"
            ),
        )
    )
    return stop_clusters.join(prepare_lookup_table(cluster_stats), "cluster").drop(
        "cluster"
    )


def _aggregate_by_stop(
    facts: DataFrame, window: OnTimeWindow = DEFAULT_WINDOW
) -> DataFrame:
    return (
        facts.where(has_arrival_delay())
        .groupBy("stop_id")
        .agg(
            count("*").alias("visits"),
            count_if("is_on_time").alias("on_time"),
            count_if(is_late(col("arrival_delay"), window)).alias("late"),
            F.sum("arrival_delay").alias("delay"),
        )
    )
