"""Queries for network connectivity, transfers and journey times."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.analytics import headways, journeys, segments
from stopclock.plans.inputs import open_dataset
from stopclock.plans.options import Example

TRUNK_ROUTE_ID = "1"


def transfer_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate of scheduled transfers between routes at the same stop."""
    return headways.compute_transfer_reliability(open_dataset(spark, data_dir).facts())


def travel_time_from_trunk(
    spark: SparkSession, data_dir: str, *, route_id: Example[str] = TRUNK_ROUTE_ID
) -> DataFrame:
    """Compute the shortest typical ride time from the trunk route to every stop."""
    return segments.compute_shortest_ride_times(
        open_dataset(spark, data_dir).facts(), route_id
    )


def earliest_arrival(
    spark: SparkSession,
    data_dir: str,
    *,
    route_id: Example[str] = TRUNK_ROUTE_ID,
    start_hour: int = 7
) -> DataFrame:
    """Compute the earliest arrival at each stop per day for a rider starting on the trunk route."""
    return journeys.compute_route_reachability(
        open_dataset(spark, data_dir).facts(), route_id, start_hour
    )


def stop_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stop's PageRank over the graph of observed bus movements."""
    return segments.compute_stop_pagerank(open_dataset(spark, data_dir).facts())


def journey_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and achievable rider journey times, including walks and missed transfers."""
    dataset = open_dataset(spark, data_dir)
    return journeys.compute_journey_reliability(
        dataset.facts(), dataset.timetable(), dataset.rider_journeys()
    )
