"""Route punctuality aggregated by day, by hour and over a date range.

The denominators differ. The daily and hourly summaries count only visits with an arrival delay.
The range report counts all visits, so an unknown delay lowers its on-time percentage. All three
use the on-time flag stored at ingest, while early and late counts are computed here.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    percentile,
    when,
)

from stopclock.functions.punctuality import (
    has_arrival_delay,
    is_early,
    is_late,
    is_on_time,
    percentage,
    punctuality_measures,
)
from stopclock.functions.times import date_literals
from stopclock.schemas import DAILY_SUMMARY, HOURLY_SUMMARY
from stopclock.settings import DEFAULT_WINDOW, OnTimeWindow


def compute_delay_statistics(
    facts: DataFrame,
    keys: Sequence[str],
    distinct_columns: Mapping[str, str],
    window: OnTimeWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Compute counts, exact percentiles and exact distinct counts for visits with an arrival delay.

    ``distinct_columns`` maps each output column to the input column whose distinct values it
    counts. Grouping keys must not be null.

    The rows of a hot key are never shuffled to a single task. Each map task pre-aggregates its
    delays into a histogram of whole seconds, and only the histograms are merged. Distinct counts
    are partitioned by group and value. The two aggregations run separately because combining them
    would make Spark shuffle a histogram with every distinct value.
    """
    grouped = facts.where(has_arrival_delay()).groupBy(*keys)
    delay = col("arrival_delay")
    delay_stats = grouped.agg(
        *punctuality_measures(),
        *_percentile_measures(),
        count_if(is_early(delay, window)).alias("early_count"),
        count_if(is_late(delay, window)).alias("late_count"),
        F.max(delay).alias("max_delay_seconds"),
        F.min(delay).alias("min_delay_seconds"),
    )
    distinct_counts = grouped.agg(
        *(
            count_distinct(column).alias(name)
            for name, column in distinct_columns.items()
        )
    )
    return delay_stats.join(distinct_counts, list(keys))


def build_daily_summary(
    facts: DataFrame, window: OnTimeWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Aggregate facts into daily summary rows."""
    distinct_columns = {
        "unique_trips": "trip_id",
        "unique_vehicles": "vehicle_id",
        "unique_stops": "stop_id",
    }
    return compute_delay_statistics(
        facts, DAILY_SUMMARY.key, distinct_columns, window
    ).select(*DAILY_SUMMARY.columns)


def build_hourly_summary(facts: DataFrame) -> DataFrame:
    """Aggregate facts into hourly summary rows. Arrivals after midnight keep their service date."""
    grouped = facts.where(has_arrival_delay()).groupBy(*HOURLY_SUMMARY.key)
    return grouped.agg(*punctuality_measures())


def is_in_service_dates(service_dates: Sequence[date]) -> Column:
    """Return whether a row's service date is in ``service_dates``."""
    return col("service_date").isin(date_literals(service_dates))


def filter_measured_visits(
    facts: DataFrame, service_dates: Sequence[date]
) -> DataFrame:
    """Filter to visits on the given service dates that have an arrival delay."""
    return facts.where(is_in_service_dates(service_dates) & has_arrival_delay())


def filter_visits_in_range(
    facts: DataFrame, start: date, end: date, route_ids: Sequence[str] | None = None
) -> DataFrame:
    """Filter visits to an inclusive service date range and, optionally, to the given routes."""
    in_range = facts.where(col("service_date").between(start, end))
    return (
        in_range
        if route_ids is None
        else in_range.where(col("route_id").isin(*route_ids))
    )


def compute_route_performance(
    facts: DataFrame, routes: Sequence[str] | DataFrame, start: date, end: date
) -> DataFrame:
    """Compute on-time performance over a date range for a list or DataFrame of ``route_id`` values.

    Every requested route gets a row. Routes without visits have zeros and null delay statistics.
    """
    if isinstance(routes, DataFrame):
        visits = filter_visits_in_range(facts, start, end)
    else:
        visits = filter_visits_in_range(facts, start, end, routes)
        route_id = explode(lit(list(routes)).cast("array<string>"))
        routes = facts.sparkSession.range(1).select(route_id.alias("route_id"))
    # One route can dominate a long history, so pre-aggregate by route and delay to reduce skew.
    delay_histogram = visits.groupBy("route_id", "arrival_delay").agg(
        count("*").alias("visits"), count_if("is_on_time").alias("on_time")
    )
    weight = when(has_arrival_delay(), col("visits"))
    mean_delay = F.sum(col("arrival_delay").cast("double") * weight) / F.sum(weight)
    route_stats = delay_histogram.groupBy("route_id").agg(
        F.sum("visits").alias("total_observations"),
        F.sum("on_time").alias("on_time_count"),
        percentage(F.sum("on_time"), F.sum("visits")).alias("on_time_percentage"),
        mean_delay.alias("avg_delay_seconds"),
        *_percentile_measures(col("visits")),
    )
    return (
        routes.select("route_id")
        .distinct()
        .join(route_stats, "route_id", "left")
        .fillna(0, ["total_observations", "on_time_count", "on_time_percentage"])
    )


def recompute_punctuality(facts: DataFrame, window: OnTimeWindow) -> DataFrame:
    """Recompute daily route punctuality using ``window``, alongside the values stored at ingest."""
    delay = col("arrival_delay")
    visit_count = count("*")
    stored_count = count_if("is_on_time")
    restated_count = count_if(is_on_time(delay, window))
    return (
        facts.where(has_arrival_delay())
        .groupBy(*DAILY_SUMMARY.key)
        .agg(
            visit_count.alias("total_observations"),
            stored_count.alias("stored_on_time_count"),
            count_if(is_early(delay, window)).alias("early_count"),
            count_if(is_late(delay, window)).alias("late_count"),
            restated_count.alias("restated_on_time_count"),
            percentage(stored_count, visit_count).alias("stored_percentage"),
            percentage(restated_count, visit_count).alias("restated_percentage"),
        )
    )


def _percentile_measures(frequency: Column | int = 1) -> list[Column]:
    percentiles = percentile("arrival_delay", [0.5, 0.95], frequency)
    return [
        percentiles[0].alias("median_delay_seconds"),
        percentiles[1].alias("p95_delay_seconds"),
    ]
