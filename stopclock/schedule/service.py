"""Service calendar evaluation and scheduled service level metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    date_from_unix_date,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from stopclock.functions.parsing import parse_clock
from stopclock.functions.times import date_literals
from stopclock.schedule.timetable import Timetable
from stopclock.schemas import WEEKDAYS

# GTFS exception types in calendar_dates.txt.
SERVICE_ADDED = 1
SERVICE_REMOVED = 2


def service_dates(
    timetable: Timetable, from_date: date = date.min, to_date: date = date.max
) -> DataFrame:
    """Return one row per service and active date, from ``from_date`` to ``to_date`` inclusive.

    ``origin`` is "calendar" if the date matches the weekly pattern, otherwise "added".
    """
    lower_bound, upper_bound = date_literals([from_date, to_date])
    start = greatest("start_date", lower_bound)
    end = least("end_date", upper_bound)
    weekly_dates = (
        timetable.calendar()
        .where((col("start_date") <= col("end_date")) & (start <= end))
        .withColumn("day", explode(sequence(unix_date(start), unix_date(end))))
        .withColumn("service_date", date_from_unix_date("day"))
        .where(_runs_on_weekday())
        .select("service_id", "service_date", lit(True).alias("is_weekly"))
    )
    exceptions = _get_calendar_exceptions(timetable).where(
        col("service_date").between(lower_bound, upper_bound)
    )
    return (
        weekly_dates.unionByName(exceptions, allowMissingColumns=True)
        .groupBy("service_id", "service_date")
        .agg(
            bool_or("is_weekly").alias("is_weekly"),
            F.max("exception_type").alias("exception_type"),
        )
        .where(_is_service_running(col("is_weekly")))
        .select(
            "service_id",
            "service_date",
            when(col("is_weekly"), "calendar").otherwise("added").alias("origin"),
        )
    )


def with_schedule(runs: DataFrame, timetable: Timetable) -> DataFrame:
    """Enrich rows with timetable data, looked up by ``trip_id`` and ``service_date``.

    Adds ``is_known`` (the trip exists), ``is_running`` (its service runs on that date) and
    ``scheduled_route_id``. The calendar is evaluated per row rather than expanded into dates.
    """
    trips = timetable.trips().select(
        "trip_id",
        "service_id",
        col("route_id").alias("scheduled_route_id"),
        lit(True).alias("is_known"),
    )
    in_date_range = col("service_date").between(col("start_date"), col("end_date"))
    return (
        runs.join(trips, "trip_id", "left")
        .join(timetable.calendar(), "service_id", "left")
        .join(
            _get_calendar_exceptions(timetable), ["service_id", "service_date"], "left"
        )
        .select(
            *runs.columns,
            col("is_known").isNotNull().alias("is_known"),
            _is_service_running(in_date_range & _runs_on_weekday()).alias("is_running"),
            "scheduled_route_id",
        )
    )


def compute_trip_spans(stop_times: DataFrame) -> DataFrame:
    """Return each trip's number of ``visits`` and its earliest and latest time, in seconds."""
    time_cols = (parse_clock(col("arrival_time")), parse_clock(col("departure_time")))
    return stop_times.groupBy("trip_id").agg(
        count("*").alias("visits"),
        F.min(least(*time_cols)).alias("first_seconds"),
        F.max(greatest(*time_cols)).alias("last_seconds"),
    )


def compute_service_levels(timetable: Timetable) -> DataFrame:
    """Return scheduled trips, stop visits, service time and service span per route and date.

    Trips are pre-aggregated by route and service before the services are expanded into dates.
    """
    trips = (
        timetable.routed_trips()
        .join(compute_trip_spans(timetable.stop_times()), "trip_id", "left")
        .withColumn("scheduled_trips", lit(1))
        .withColumn("scheduled_visits", zeroifnull("visits"))
        .withColumn(
            "service_seconds", zeroifnull(col("last_seconds") - col("first_seconds"))
        )
    )
    agg_exprs = (
        *(
            F.sum(name).alias(name)
            for name in ("scheduled_trips", "scheduled_visits", "service_seconds")
        ),
        F.min("first_seconds").alias("first_seconds"),
        F.max("last_seconds").alias("last_seconds"),
    )
    return (
        trips.groupBy("route_id", "service_id")
        .agg(*agg_exprs)
        .join(service_dates(timetable), "service_id")
        .groupBy("route_id", "service_date")
        .agg(*agg_exprs)
    )


def _get_calendar_exceptions(timetable: Timetable) -> DataFrame:
    return timetable.calendar_dates().withColumnRenamed("date", "service_date")


def _runs_on_weekday() -> Column:
    return get(array(*WEEKDAYS), weekday("service_date"))


def _is_service_running(is_weekly: Column) -> Column:
    exception_type = col("exception_type")
    return (
        when(exception_type == SERVICE_REMOVED, False)
        .when((exception_type == SERVICE_ADDED) | is_weekly, True)
        .otherwise(False)
    )
