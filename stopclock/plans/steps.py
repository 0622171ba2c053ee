"""Queries that expose intermediate ingestion, loading and aggregation steps for debugging."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, date_add, zeroifnull

from stopclock.analytics.summaries import filter_measured_visits, filter_visits_in_range
from stopclock.functions import punctuality
from stopclock.functions.parsing import parse_date
from stopclock.functions.times import format_yyyymmdd, to_local_time
from stopclock.ingest import flatten
from stopclock.ingest.validation import deduplicate_polls
from stopclock.plans.inputs import open_dataset
from stopclock.plans.options import Example
from stopclock.schedule.checks import readings, typed_rows
from stopclock.schemas import CALENDAR, FACTS, SCHEDULE_FILES, VISIT_KEY, WEEKDAYS
from stopclock.sources.snapshot_files import build_file_name

ENTITY_KEY = ("snapshot_id", "entity_pos")
STOP_UPDATE_KEY = (*ENTITY_KEY, "update_pos")
DELAY_COLUMNS = ("arrival_delay", "departure_delay")
PREDICTED_TIME_COLUMNS = ("predicted_arrival", "predicted_departure")


def trip_update_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip update entities from accepted polls, with their raw trip fields."""
    stop_update_count = zeroifnull(array_size("trip_update.stop_time_update")).alias(
        "stop_updates"
    )
    return _read_trip_updates(spark, data_dir).select(
        *ENTITY_KEY, "trip_update.trip.*", stop_update_count
    )


def service_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip update's raw and parsed start date; ingestion drops trips with a null date."""
    raw_date = col("trip_update.trip.start_date")
    return _read_trip_updates(spark, data_dir).select(
        *ENTITY_KEY, raw_date, parse_date(raw_date).alias("service_date")
    )


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip updates that have a route ID and a valid service date."""
    return _read_valid_trips(spark, data_dir).select(
        *ENTITY_KEY, "trip_id", "route_id", "direction_id", "service_date"
    )


def vehicle_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip update's vehicle ID, falling back to the vehicle label."""
    return _read_valid_trips(spark, data_dir).select(
        *ENTITY_KEY, "trip_id", "vehicle_id"
    )


def valid_stop_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop updates from valid trips that have a stop ID and a stop sequence."""
    return flatten.extract_valid_stop_updates(
        _read_valid_trips(spark, data_dir)
    ).select(*STOP_UPDATE_KEY, *VISIT_KEY)


def stop_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delays and predicted times of each valid stop update."""
    return (
        open_dataset(spark, data_dir)
        .predictions()
        .select(*STOP_UPDATE_KEY, *DELAY_COLUMNS, *PREDICTED_TIME_COLUMNS)
    )


def effective_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's effective delay: arrival delay, falling back to departure delay."""
    delay = punctuality.effective_delay().alias("effective_delay")
    return (
        open_dataset(spark, data_dir)
        .predictions()
        .select(*STOP_UPDATE_KEY, *DELAY_COLUMNS, delay)
    )


def on_time_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's on-time flag, which is null if the delay is missing."""
    return (
        open_dataset(spark, data_dir)
        .predictions()
        .select(*STOP_UPDATE_KEY, *DELAY_COLUMNS, "is_on_time")
    )


def local_timestamps(
    spark: SparkSession, data_dir: str, *, time_zone: Example[str] = "Europe/London"
) -> DataFrame:
    """Return each prediction's four timestamps as local times in the given time zone."""
    predictions_df = open_dataset(spark, data_dir).predictions(time_zone)
    return predictions_df.select(
        *STOP_UPDATE_KEY, "observed_at", *PREDICTED_TIME_COLUMNS, "feed_timestamp"
    )


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's hour, derived from the arrival time with poll time as a fallback."""
    predictions_df = open_dataset(spark, data_dir).predictions()
    return predictions_df.select(
        *STOP_UPDATE_KEY, "observed_at", "predicted_arrival", "hour_of_day"
    )


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's weekday, derived from the poll time (Monday is 0)."""
    predictions_df = open_dataset(spark, data_dir).predictions()
    return predictions_df.select(
        *STOP_UPDATE_KEY, "observed_at", "service_date", "day_of_week"
    )


def stop_delay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows built from the decoded feeds, before deduplication by visit key."""
    return open_dataset(spark, data_dir).predictions().select(*FACTS.columns)


def archive_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw snapshot's archive date directory and file name from its poll time."""
    polled_at = to_local_time("observed_ts")
    return deduplicate_polls(open_dataset(spark, data_dir).snapshots()).select(
        "snapshot_id",
        format_yyyymmdd(polled_at).alias("archive_date"),
        build_file_name(polled_at).alias("archive_name"),
    )


def early_late_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return early and late arrival flags for each visit in the fact table."""
    delay = col("arrival_delay")
    flags = (
        punctuality.is_early(delay).alias("is_early"),
        punctuality.is_late(delay).alias("is_late"),
    )
    return open_dataset(spark, data_dir).facts().select(*VISIT_KEY, delay, *flags)


def service_day_slice(
    spark: SparkSession, data_dir: str, *, day: Example[date] = date(2024, 10, 23)
) -> DataFrame:
    """Return the visits aggregated into one service date's summaries."""
    return filter_measured_visits(open_dataset(spark, data_dir).facts(), [day])


def route_range_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    route_id: str | None = None,
    start: Example[date] = date(2024, 9, 30),
    end: Example[date] = date(2024, 10, 20),
) -> DataFrame:
    """Return the visits included in a date range report, optionally filtered to one route."""
    route_ids = None if route_id is None else [route_id]
    return filter_visits_in_range(
        open_dataset(spark, data_dir).facts(), start, end, route_ids
    )


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service date's nightly run date and the count of visits written after it."""
    written_date = col("observed_at").cast("date")
    nightly_run_date = date_add("service_date", 1)
    facts_by_date = open_dataset(spark, data_dir).facts().groupBy("service_date")
    return facts_by_date.agg(
        nightly_run_date.alias("nightly_run_date"),
        F.min(written_date).alias("first_written_date"),
        F.max(written_date).alias("last_written_date"),
        count_if(written_date > nightly_run_date).alias("visits_written_later"),
    )


def schedule_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timetable date string and its parsed value; a null result fails the load."""
    return _parse_timetable_values(spark, data_dir, ("date",))


def numeric_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timetable numeric string and its parsed value; a null result fails the load."""
    return _parse_timetable_values(spark, data_dir, ("tinyint", "int", "double"))


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed weekday flags of each calendar row; only 1 parses as true."""
    raw_df = open_dataset(spark, data_dir).schedule_text(CALENDAR)
    return typed_rows(raw_df, CALENDAR).select("service_id", *WEEKDAYS)


def _read_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.trip_updates(
        deduplicate_polls(open_dataset(spark, data_dir).feeds())
    )


def _read_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.extract_valid_trips(_read_trip_updates(spark, data_dir))


def _parse_timetable_values(
    spark: SparkSession, data_dir: str, kinds: tuple[str, ...]
) -> DataFrame:
    dataset = open_dataset(spark, data_dir)
    parsed_dfs = (
        readings(dataset.schedule_text(file_spec), file_spec, column_name)
        for file_spec in SCHEDULE_FILES
        for column_name, data_type in file_spec.columns.items()
        if data_type in kinds
    )
    return reduce(DataFrame.unionByName, parsed_dfs)
