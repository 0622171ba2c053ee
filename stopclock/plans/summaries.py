"""Queries that build and maintain the route summaries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stopclock.analytics import aggregation, sketches, summaries
from stopclock.ingest.flatten import flatten, get_latest_predictions
from stopclock.ingest.upsert import copy_facts, upsert_predictions
from stopclock.plans.inputs import open_dataset
from stopclock.plans.options import Example
from stopclock.settings import OnTimeWindow
from stopclock.sources.warehouse import Warehouse
from stopclock.workspace import run_concurrently


def daily_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the punctuality summary by route and service date."""
    return _store_daily_summaries(open_dataset(spark, data_dir).facts())


def hourly_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the punctuality summary by route, service date and hour."""
    table = Warehouse.scratch(spark).hourly_summary
    table.overwrite_partitions(
        summaries.build_hourly_summary(open_dataset(spark, data_dir).facts())
    )
    return table.read()


def daily_aggregation(
    spark: SparkSession,
    data_dir: str,
    *,
    today: Example[date] = date(2024, 10, 24),
    target: date | None = None,
) -> DataFrame:
    """Rebuild one date's summaries and return row counts (the nightly job); defaults to yesterday."""
    service_dates = aggregation.resolve_service_dates(today, target)
    return aggregation.aggregate(
        Warehouse.scratch(spark), open_dataset(spark, data_dir).facts(), service_dates
    )


def backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    today: Example[date] = date(2024, 10, 28),
    start: Example[date] = date(2024, 9, 24),
    end: date | None = None,
) -> DataFrame:
    """Rebuild the summaries for a date range and return row counts; ends yesterday by default."""
    service_dates = aggregation.resolve_service_dates(today, start=start, end=end)
    return aggregation.aggregate(
        Warehouse.scratch(spark), open_dataset(spark, data_dir).facts(), service_dates
    )


def backfill_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    today: Example[date] = date(2024, 10, 28),
    start: Example[date] = date(2024, 9, 24),
    end: date | None = None,
) -> DataFrame:
    """Run a backfill and return the total days processed and daily and hourly rows written."""
    return aggregation.compute_report_totals(
        backfill(spark, data_dir, today=today, start=start, end=end)
    )


def route_otp(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Example[date] = date(2024, 9, 30),
    end: Example[date] = date(2024, 10, 20),
    extra_route: Example[str | None] = "no-such-route",
) -> DataFrame:
    """Compute on-time performance over a date range for all observed routes and any extra route."""
    facts_df = open_dataset(spark, data_dir).facts()
    routes_df = (
        facts_df.select("route_id")
        .union(spark.range(1).select(lit(extra_route)))
        .dropna()
    )
    return summaries.compute_route_performance(facts_df, routes_df, start, end)


def threshold_change_impact(
    spark: SparkSession, data_dir: str, *, early: int = -30, late: int = 180
) -> DataFrame:
    """Compute the impact of a different on-time window on each route's daily metrics."""
    return summaries.recompute_punctuality(
        open_dataset(spark, data_dir).facts(), OnTimeWindow(early, late)
    )


def summary_rebuild_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily summaries rebuilt from the raw snapshots alone."""
    feeds_df = open_dataset(spark, data_dir).decoded_snapshots()
    return _store_daily_summaries(get_latest_predictions(flatten(feeds_df)))


def summary_refresh_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving feeds into the fact table and refresh only the affected summary dates."""
    dataset = open_dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    facts_df = dataset.facts()
    run_concurrently(
        spark,
        lambda: copy_facts(warehouse.facts, facts_df),
        lambda: warehouse.daily_summary.append(summaries.build_daily_summary(facts_df)),
        lambda: warehouse.hourly_summary.append(
            summaries.build_hourly_summary(facts_df)
        ),
    )

    affected_dates = upsert_predictions(warehouse.facts, dataset.predictions())
    aggregation.overwrite_summaries(
        warehouse, warehouse.facts.read_partitions(affected_dates), affected_dates
    )
    return warehouse.daily_summary.read().withColumn(
        "refreshed", summaries.is_in_service_dates(affected_dates)
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all-time delay percentiles, per route and overall, from stored daily sketches."""
    return sketches.estimate_delay_percentiles(_store_sketches(spark, data_dir))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly distinct trips, vehicles and stops, per route and overall, from sketches."""
    return sketches.estimate_weekly_distinct_counts(_store_sketches(spark, data_dir))


def _store_daily_summaries(facts: DataFrame) -> DataFrame:
    table = Warehouse.scratch(facts.sparkSession).daily_summary
    table.overwrite_partitions(summaries.build_daily_summary(facts))
    return table.read()


def _store_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    table = Warehouse.scratch(spark).table(sketches.DAILY_SKETCHES)
    table.overwrite_partitions(
        sketches.build_daily_sketches(open_dataset(spark, data_dir).facts())
    )
    return table.read()
