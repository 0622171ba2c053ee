"""Queries for trip and vehicle operations."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.analytics import adherence, fleet, headways, runs, segments, stops
from stopclock.plans.inputs import open_dataset


def trip_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the initial, peak and final delay for each trip and service date."""
    return runs.summarize_runs(open_dataset(spark, data_dir).facts())


def chronic_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that ended late on three or more consecutive runs."""
    return runs.find_late_streaks(trip_run_summary(spark, data_dir))


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late starts through a vehicle's previous trips to the origin of the delay."""
    return runs.trace_delay_propagation(trip_run_summary(spark, data_dir))


def vehicle_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping trips that the feed assigned to the same vehicle."""
    return runs.find_overlapping_vehicle_runs(trip_run_summary(spark, data_dir))


def peak_vehicle_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scheduled and observed peak number of concurrent trips per route and date."""
    dataset = open_dataset(spark, data_dir)
    return fleet.compute_peak_concurrent_trips(dataset.facts(), dataset.timetable())


def delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each route's end-of-trip delay to late starts, dwell time and running time."""
    return runs.attribute_delay_by_cause(open_dataset(spark, data_dir).facts())


def stop_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell times by stop and hour to identify boarding delays."""
    return stops.compute_dwell_times(open_dataset(spark, data_dir).facts())


def segment_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each route's stop-to-stop segments by time lost or recovered."""
    return segments.rank_segments_by_time_lost(open_dataset(spark, data_dir).facts())


def segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical speed between consecutive stops, by hour."""
    dataset = open_dataset(spark, data_dir)
    return segments.compute_hourly_segment_speeds(
        dataset.facts(), dataset.timetable().placed_stops()
    )


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and scheduled rider wait times at each stop."""
    return headways.compute_wait_times(open_dataset(spark, data_dir).facts())


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop visits where a bus caught up with or overtook the one scheduled ahead of it."""
    return headways.detect_bunching(open_dataset(spark, data_dir).facts())


def running_time_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and scheduled end-to-end running times by route and start hour."""
    dataset = open_dataset(spark, data_dir)
    return adherence.compare_running_times(
        dataset.facts(), dataset.timetable().stop_times()
    )


def trip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled, observed, missed and unscheduled trips per route and date."""
    dataset = open_dataset(spark, data_dir)
    return adherence.compute_trip_coverage(dataset.facts(), dataset.timetable())


def delay_fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the last known delay across every scheduled stop of each observed trip."""
    dataset = open_dataset(spark, data_dir)
    return adherence.forward_fill_delays(
        dataset.facts(), dataset.timetable().stop_times()
    )


def route_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each route's stop patterns (branches and short turns) and their punctuality."""
    dataset = open_dataset(spark, data_dir)
    return adherence.summarize_stop_patterns(dataset.facts(), dataset.timetable())
