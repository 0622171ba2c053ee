"""Export the service that was actually operated as GTFS timetable files."""

import logging
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, explode, greatest, lit, when

from stopclock.functions.parsing import format_clock
from stopclock.functions.times import (
    format_yyyymmdd,
    midnight_epoch_seconds,
    to_seconds,
)
from stopclock.operators.ordered import ordered_groups
from stopclock.schemas import (
    CALENDAR_DATES,
    RUN_KEY,
    RUN_ORDER,
    STOP_TIMES,
    TRIPS,
    VISIT_KEY,
    TableSpec,
)
from stopclock.session import overridden
from stopclock.workspace import checkpoint, run_concurrently, stage

logger = logging.getLogger(__name__)

MAX_CLOCK_SECONDS = 100 * 3600 - 1
SERVICE_ADDED = 1
REJECTED = "rejected"

# Allowing more concurrent writers than output partitions avoids a sort when staging the visits.
UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

# GTFS CSV dialect: quotes are escaped by doubling, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_operated_timetable(facts: DataFrame, folder: str) -> dict[str, int]:
    """Export each run as a trip on a single-date service and return rejected counts by reason.

    ``trips``, ``stop_times`` and ``calendar_dates`` are written as folders of CSV files with
    headers, and ``rejected`` holds the counts by reason. Times are clamped to be non-decreasing
    within each trip, so the exported files pass load validation.
    """
    arrival_seconds, departure_seconds = (
        to_seconds(time_col) - midnight_epoch_seconds("service_date")
        for time_col in ("predicted_arrival", "predicted_departure")
    )
    time_cols = {
        "arrives": coalesce(arrival_seconds, departure_seconds),
        "leaves": coalesce(departure_seconds, arrival_seconds),
    }
    times_df = facts.withColumns(time_cols).select(
        *VISIT_KEY, "route_id", "direction_id", *time_cols
    )
    # Persist so that long-run detection, trip building and reject counts share one scan of facts.
    validated_df = times_df.withColumn("reason", _rejection_reason()).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        staged_visits = _stage_by_file(
            _sequence_trip_visits(validated_df.where("reason IS NULL"))
        )
        single_stop_trips = staged_visits.where(col("file") == REJECTED)
        reasons = (
            validated_df.select("reason")
            .union(single_stop_trips.select("reason"))
            .dropna()
        )
        rejected_counts_df = checkpoint(reasons.groupBy("reason").count())
    finally:
        validated_df.unpersist()

    stop_times = staged_visits.where(col("file") == STOP_TIMES.name)
    trips = staged_visits.where(col("file") == TRIPS.name).withColumn(
        "trip_headsign", lit("")
    )
    calendar_dates = trips.select(
        "service_id",
        col("service_id").alias("date"),
        lit(SERVICE_ADDED).alias("exception_type"),
    )
    outputs = (
        (STOP_TIMES, stop_times),
        (TRIPS, trips),
        (CALENDAR_DATES, calendar_dates.distinct()),
    )
    run_concurrently(
        facts.sparkSession,
        *(
            partial(_write, df.select(*file.columns), folder, file.name)
            for file, df in outputs
        ),
        partial(_write, rejected_counts_df, folder, REJECTED),
    )
    counts = dict(rejected_counts_df.collect())
    logger.info(
        "Exported a timetable to %s; facts rejected, by reason: %s", folder, counts
    )
    return counts


def read_exported(spark: SparkSession, folder: str, file: TableSpec) -> DataFrame:
    """Read an exported file with all columns as strings. Empty fields become null."""
    schema = ", ".join(f"{name} string" for name in file.columns)
    return spark.read.options(**CSV_OPTIONS).csv(
        f"{folder}/{file.name}", schema, multiLine=True
    )


def read_exported_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported stop times, joined with each trip's service and route."""
    stop_times, trips = (
        read_exported(spark, folder, file) for file in (STOP_TIMES, TRIPS)
    )
    return stop_times.join(trips, "trip_id").select(
        "trip_id",
        col("stop_sequence").cast("int"),
        "service_id",
        "route_id",
        "stop_id",
        "arrival_time",
        "departure_time",
    )


def _rejection_reason() -> Column:
    in_range = col("arrives").between(0, MAX_CLOCK_SECONDS) & col("leaves").between(
        0, MAX_CLOCK_SECONDS
    )
    return (
        when(col("trip_id") == "", "no_trip_id")
        .when(col("route_id") == "", "no_route_id")
        .when(col("stop_id") == "", "no_stop_id")
        .when(col("arrives").isNull(), "no_times")
        .when(~in_range, "time_off_the_clock")
    )


def _sequence_trip_visits(visits: DataFrame) -> DataFrame:
    service_id = format_yyyymmdd("service_date")
    is_only_stop = col("previous").isNull() & col("next").isNull()
    return (
        ordered_groups(visits, RUN_KEY, RUN_ORDER)
        .with_running_max("departure", greatest("arrives", "leaves"))
        .with_previous("previous", "departure")
        .with_next("next", "stop_id")
        .with_rank("position")
        .rows.select(
            concat_ws(":", service_id, "trip_id").alias("trip_id"),
            col("position").alias("stop_sequence"),
            service_id.alias("service_id"),
            "route_id",
            "direction_id",
            "stop_id",
            format_clock(greatest("arrives", "previous.departure")).alias(
                "arrival_time"
            ),
            format_clock(col("departure")).alias("departure_time"),
            when(is_only_stop, "only_stop_of_trip").alias("reason"),
        )
    )


def _stage_by_file(visits: DataFrame) -> DataFrame:
    """Stage visits partitioned by target ``file``, so each output reads only its own partition."""
    target_files = (
        when(col("reason").isNotNull(), lit([REJECTED]))
        .when(col("stop_sequence") == 1, lit([TRIPS.name, STOP_TIMES.name]))
        .otherwise(lit([STOP_TIMES.name]))
    )
    with overridden(visits.sparkSession, UNSORTED_WRITE_CONF):
        return stage(visits.withColumn("file", explode(target_files)), "calls", "file")


def _write(rows: DataFrame, folder: str, name: str) -> None:
    rows.write.options(**CSV_OPTIONS).csv(f"{folder}/{name}", quoteAll=True)
