"""Queries for on-time performance by route, stop and time period."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.analytics import routes, stops
from stopclock.plans.inputs import open_dataset


def route_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's punctuality by weekday and hour over the full history."""
    return routes.compute_weekly_profile(open_dataset(spark, data_dir).facts())


def worst_routes_weekly(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the least punctual routes of each week, with route names."""
    dataset = open_dataset(spark, data_dir)
    return routes.rank_least_punctual_routes(
        dataset.facts(), dataset.timetable().routes(), count
    )


def network_otp_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily punctuality at the network, mode, route and direction levels."""
    dataset = open_dataset(spark, data_dir)
    return routes.compute_network_rollup(dataset.facts(), dataset.timetable().routes())


def route_otp_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's rolling seven-day punctuality with the previous week's."""
    return routes.compute_rolling_trend(open_dataset(spark, data_dir).facts())


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each route's arrival delays into one-minute bins, with cumulative shares."""
    return routes.compute_delay_histogram(open_dataset(spark, data_dir).facts())


def route_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's daily median delay and flag days that are outliers for the route."""
    return routes.flag_outlier_days(open_dataset(spark, data_dir).facts())


def stop_otp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily punctuality per stop, with the stop's name and coordinates."""
    dataset = open_dataset(spark, data_dir)
    return stops.compute_daily_stop_punctuality(
        dataset.facts(), dataset.timetable().stops()
    )


def delay_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lateness on a spatial grid, smoothed over neighbouring cells."""
    dataset = open_dataset(spark, data_dir)
    return stops.compute_lateness_grid(
        dataset.facts(), dataset.timetable().placed_stops()
    )


def stop_clusters(
    spark: SparkSession, data_dir: str, *, walk_m: float = 150
) -> DataFrame:
    """Cluster stops into interchanges by walking distance and compute each one's punctuality."""
    dataset = open_dataset(spark, data_dir)
    return stops.cluster_interchanges(
        dataset.facts(), dataset.timetable().placed_stops(), walk_m
    )
