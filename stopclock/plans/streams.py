"""Queries that replay the collected polls through a streaming job, including a mid-stream restart."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.plans.inputs import open_dataset
from stopclock.schemas import FEEDS, SNAPSHOTS
from stopclock.sources.warehouse import Warehouse
from stopclock.streaming.alerts import DelayAlerts
from stopclock.streaming.facts import LatestState, LiveHourlySummary, LiveIngest
from stopclock.streaming.monitors import FeedHealth, UnscheduledTrips
from stopclock.streaming.replay import replay
from stopclock.streaming.sessions import VehicleSessions


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the raw snapshots using the streaming ingestion job."""
    return replay(
        LiveIngest(Warehouse.scratch(spark)),
        open_dataset(spark, data_dir).snapshots(),
        SNAPSHOTS,
    )


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction for each stop visit, maintained as keyed state."""
    return replay(
        LatestState(Warehouse.scratch(spark)),
        open_dataset(spark, data_dir).feeds(),
        FEEDS,
    )


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly summary, updated after each micro-batch as predictions are revised."""
    return replay(
        LiveHourlySummary(Warehouse.scratch(spark)),
        open_dataset(spark, data_dir).feeds(),
        FEEDS,
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, stale and empty polls in 15-minute sliding windows."""
    return replay(
        FeedHealth(Warehouse.scratch(spark)),
        open_dataset(spark, data_dir).feeds(),
        FEEDS,
    )


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each continuous period in which a trip was predicted to be late."""
    return replay(
        DelayAlerts(Warehouse.scratch(spark)),
        open_dataset(spark, data_dir).feeds(),
        FEEDS,
    )


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's activity into in-service periods."""
    return replay(
        VehicleSessions(Warehouse.scratch(spark)),
        open_dataset(spark, data_dir).feeds(),
        FEEDS,
    )


def stream_unscheduled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the realtime trips that do not match the timetable, with the reason."""
    dataset = open_dataset(spark, data_dir)
    job = UnscheduledTrips(
        Warehouse.scratch(spark), timetable=dataset.timetable().checkpointed()
    )
    return replay(job, dataset.feeds(), FEEDS)
