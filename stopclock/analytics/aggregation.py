"""Nightly and backfill jobs that refresh the summary tables from the facts."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from stopclock.analytics.summaries import (
    filter_measured_visits,
    build_daily_summary,
    build_hourly_summary,
)
from stopclock.functions.times import explode_dates
from stopclock.settings import DEFAULT_WINDOW, OnTimeWindow
from stopclock.sources.warehouse import Warehouse
from stopclock.workspace import checkpoint, run_concurrently

logger = logging.getLogger(__name__)

ROW_COUNT_COLUMNS = ("daily_route_summaries", "hourly_route_summaries")


def resolve_service_dates(
    today: date,
    target: date | None = None,
    start: date | None = None,
    end: date | None = None,
) -> list[date]:
    """Return the service dates to process.

    Passing ``start`` selects a backfill through ``end`` and overrides ``target``; ``end`` alone is
    ignored. ``target`` and ``end`` default to yesterday. A reversed range returns an empty list.
    """
    yesterday = today - timedelta(days=1)
    if start is None:
        return [target or yesterday]
    num_days = ((end or yesterday) - start).days + 1
    return [start + timedelta(days=offset) for offset in range(num_days)]


def overwrite_summaries(
    warehouse: Warehouse,
    facts: DataFrame,
    service_dates: Sequence[date],
    window: OnTimeWindow = DEFAULT_WINDOW,
) -> None:
    """Overwrite the daily and hourly summary partitions for the given dates, in one job per table.

    Other partitions are untouched. Existing rows are deleted for any given date with no facts.
    """
    visits = filter_measured_visits(facts, service_dates)
    daily_table = warehouse.daily_summary
    hourly_table = warehouse.hourly_summary
    run_concurrently(
        warehouse.spark,
        lambda: daily_table.replace_partitions(
            build_daily_summary(visits, window), service_dates
        ),
        lambda: hourly_table.replace_partitions(
            build_hourly_summary(visits), service_dates
        ),
    )


def aggregate(
    warehouse: Warehouse,
    facts: DataFrame,
    service_dates: Sequence[date],
    window: OnTimeWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Overwrite the summaries for the given dates and return the stored row counts per date."""
    overwrite_summaries(warehouse, facts, service_dates, window)
    daily_counts, hourly_counts = (
        table.read_partitions(service_dates)
        .groupBy("service_date")
        .count()
        .toDF("date", name)
        for table, name in zip(
            (warehouse.daily_summary, warehouse.hourly_summary), ROW_COUNT_COLUMNS
        )
    )
    dates = warehouse.spark.range(1).select(explode_dates(service_dates).alias("date"))
    report = checkpoint(
        dates.join(daily_counts, "date", "left")
        .join(hourly_counts, "date", "left")
        .fillna(0)
    )
    totals = compute_report_totals(report).first()
    logger.info("Aggregated %d days into %d daily and %d hourly rows", *totals)
    return report.orderBy("date")


def compute_report_totals(report: DataFrame) -> DataFrame:
    """Return one row with the total days, daily rows and hourly rows in an ``aggregate`` report."""
    totals = (zeroifnull(F.sum(name)).alias(name) for name in ROW_COUNT_COLUMNS)
    return report.agg(count("*").alias("days_processed"), *totals)
