"""Queries for feed collection monitoring and data quality checks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stopclock import schemas
from stopclock.analytics import adherence, monitoring, routes
from stopclock.operators.constraints import build_constraint_report
from stopclock.plans.inputs import open_dataset
from stopclock.schedule.quality import find_stop_time_errors, find_missing_ids


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's nulls in required columns, duplicate keys and pass/fail status."""
    dataset = open_dataset(spark, data_dir)
    specs = (
        schemas.FACTS,
        schemas.POLL_LOG,
        *map(schemas.text_spec, schemas.SCHEDULE_FILES),
    )
    return reduce(
        DataFrame.unionByName,
        (build_constraint_report(dataset.read(spec), spec) for spec in specs),
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the fact table and the timetable."""
    dataset = open_dataset(spark, data_dir)
    return find_missing_ids(dataset.facts(), dataset.schedule_text)


def timetable_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop times that are malformed, out of order or missing at a trip's first or last stop."""
    return find_stop_time_errors(open_dataset(spark, data_dir).timetable().stop_times())


def timetable_delay_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed's reported delays with delays derived from the timetable."""
    dataset = open_dataset(spark, data_dir)
    return adherence.audit_delays(dataset.facts(), dataset.timetable().stop_times())


def unconfirmed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each route's daily punctuality is based on predictions no poll confirmed."""
    return routes.compare_confirmed_and_forecast(open_dataset(spark, data_dir).facts())


def poll_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly availability, staleness and fetch latency for feed collection."""
    return monitoring.compute_hourly_uptime(open_dataset(spark, data_dir).poll_log())


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with no successful poll."""
    return monitoring.detect_outages(open_dataset(spark, data_dir).poll_log())


def frozen_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when polls succeeded but the publisher kept serving the same feed."""
    return monitoring.detect_stale_feed_periods(
        open_dataset(spark, data_dir).poll_log()
    )
