"""On-time predicates and the aggregate measures shared by most reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    try_multiply,
)

from stopclock.settings import DEFAULT_WINDOW, OnTimeWindow


def effective_delay() -> Column:
    """Return the arrival delay, falling back to the departure delay."""
    return coalesce("arrival_delay", "departure_delay")


def effective_time() -> Column:
    """Return the predicted arrival time, falling back to the predicted departure time."""
    return coalesce("predicted_arrival", "predicted_departure")


def has_arrival_delay() -> Column:
    """Return whether a visit has an arrival delay. The summaries include only these visits."""
    return col("arrival_delay").isNotNull()


def is_on_time(delay: Column, window: OnTimeWindow = DEFAULT_WINDOW) -> Column:
    """Return whether a delay is within the on-time window, or null if the delay is null."""
    return delay.between(window.early, window.late)


def is_early(delay: Column, window: OnTimeWindow = DEFAULT_WINDOW) -> Column:
    """Return whether a delay is below the early threshold, or null if the delay is null."""
    return delay < window.early


def is_late(delay: Column, window: OnTimeWindow = DEFAULT_WINDOW) -> Column:
    """Return whether a delay is above the late threshold, or null if the delay is null."""
    return delay > window.late


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a ratio as an unrounded percentage, or null if the denominator is 0."""
    return try_divide(try_multiply(numerator, lit(100.0)), denominator)


def punctuality_measures() -> list[Column]:
    """Return aggregates for visit count, on-time count, mean delay and on-time percentage.

    The on-time measures use the flag stored at ingest.
    """
    visit_count = count("*")
    on_time_count = count_if("is_on_time")
    return [
        visit_count.alias("total_observations"),
        on_time_count.alias("on_time_count"),
        avg("arrival_delay").alias("avg_delay_seconds"),
        percentage(on_time_count, visit_count).alias("on_time_percentage"),
    ]
