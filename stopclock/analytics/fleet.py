"""Peak concurrent trips, which determine the required fleet size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from stopclock.analytics.adherence import get_service_date_range
from stopclock.analytics.runs import summarize_runs
from stopclock.functions.times import from_seconds, midnight_epoch_seconds, to_seconds
from stopclock.operators.ordered import ordered_groups
from stopclock.schedule.service import service_dates, compute_trip_spans
from stopclock.schedule.timetable import Timetable
from stopclock.workspace import checkpoint

ROUTE_DAY_KEYS = ("service_date", "route_id")


def compute_peak_concurrent_trips(facts: DataFrame, timetable: Timetable) -> DataFrame:
    """Compute the scheduled and observed peak number of concurrent trips per route and date.

    A trip is active over the half-open interval [start, end). Concurrency is a running sum over
    start and end events, which avoids a self-join of trips. The ``peak_at`` columns hold the
    earliest time at which each peak was reached.
    """
    observed_intervals = summarize_runs(facts).select(
        *ROUTE_DAY_KEYS,
        lit("observed").alias("basis"),
        to_seconds("start_time").alias("starts"),
        to_seconds("end_time").alias("ends"),
    )
    midnight = midnight_epoch_seconds("service_date")
    scheduled_intervals = (
        timetable.routed_trips()
        .join(compute_trip_spans(timetable.stop_times()), "trip_id")
        .join(service_dates(timetable, *get_service_date_range(facts)), "service_id")
        .select(
            *ROUTE_DAY_KEYS,
            lit("scheduled").alias("basis"),
            (midnight + col("first_seconds")).alias("starts"),
            (midnight + col("last_seconds")).alias("ends"),
        )
    )
    deltas = checkpoint(
        observed_intervals.unionByName(scheduled_intervals)
        .where("starts < ends")
        .unpivot([*ROUTE_DAY_KEYS, "basis"], ["starts", "ends"], "event", "second")
        .groupBy(*ROUTE_DAY_KEYS, "basis", "second")
        .agg(F.sum(when(col("event") == "starts", 1).otherwise(-1)).alias("change"))
    )
    first_peak_time = max_by("second", struct("under_way", -col("second")))
    return (
        ordered_groups(deltas, [*ROUTE_DAY_KEYS, "basis"], ["second"])
        .with_running_sum("under_way", col("change"))
        .rows.groupBy(*ROUTE_DAY_KEYS)
        .pivot("basis", ["scheduled", "observed"])
        .agg(
            F.max("under_way").alias("peak"),
            from_seconds(first_peak_time).alias("peak_at"),
        )
        .fillna(0, ["scheduled_peak", "observed_peak"])
    )
