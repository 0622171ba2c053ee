"""Run analytics. A run is one trip's visits on one service date, ordered by stop sequence and stop id.

Visits without a trip id are not part of any run.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    max_by,
    min_by,
    struct,
    when,
)

from stopclock.functions.parsing import is_non_empty
from stopclock.functions.punctuality import effective_delay, effective_time, is_late
from stopclock.functions.times import to_seconds
from stopclock.operators.intervals import find_overlapping_periods
from stopclock.operators.ordered import OrderedGroups, ordered_groups
from stopclock.schemas import RUN_KEY, RUN_ORDER
from stopclock.settings import DEFAULT_WINDOW, OnTimeWindow
from stopclock.workspace import checkpoint


def filter_run_visits(facts: DataFrame) -> DataFrame:
    """Keep the visits that have a non-empty trip id."""
    return facts.where(col("trip_id") != "")


def group_visits_by_run(facts: DataFrame) -> OrderedGroups:
    """Group visits by run, in stop order, for use with window functions."""
    return ordered_groups(filter_run_visits(facts), RUN_KEY, RUN_ORDER)


def summarize_runs(facts: DataFrame) -> DataFrame:
    """Return one row per run with its first visit's ids and its start, maximum and end delays."""
    delay = effective_delay()
    position = struct(*RUN_ORDER)
    measured_position = when(delay.isNotNull(), position)
    id_columns = ("route_id", "direction_id", "vehicle_id")
    first_visit = min_by(struct(*id_columns), position)
    return (
        filter_run_visits(facts)
        .groupBy(*RUN_KEY)
        .agg(
            *(first_visit[name].alias(name) for name in id_columns),
            count("*").alias("visits"),
            count_if("is_on_time").alias("on_time_count"),
            min_by(delay, measured_position).alias("start_delay"),
            max_by(delay, measured_position).alias("end_delay"),
            F.max(delay).alias("max_delay"),
            F.min(effective_time()).alias("start_time"),
            F.max(effective_time()).alias("end_time"),
        )
    )


def attribute_delay_by_cause(facts: DataFrame) -> DataFrame:
    """Break down each route's mean end-of-run delay into late start, dwell time and running time.

    A run's non-null delays form one series: each stop's arrival, then its departure. The first value
    is the late start, changes from arrival to departure are dwell delay, and the rest is running
    delay. Each suggests a different remedy: more layover, faster boarding or traffic priority.
    """
    arrival_delay = effective_delay().cast("bigint")
    departure_delay = coalesce("departure_delay", "arrival_delay").cast("bigint")
    position = struct(*RUN_ORDER)
    running_delay = col("finish") - col("late_start") - col("at_stops")
    return (
        filter_run_visits(facts)
        .where(arrival_delay.isNotNull())
        .groupBy(*RUN_KEY)
        .agg(
            min_by("route_id", position).alias("route_id"),
            min_by(arrival_delay, position).alias("late_start"),
            F.sum(departure_delay - arrival_delay).alias("at_stops"),
            max_by(departure_delay, position).alias("finish"),
        )
        .groupBy("route_id")
        .agg(
            count("*").alias("runs"),
            avg("finish").alias("avg_finish_delay"),
            avg("late_start").alias("from_late_start"),
            avg("at_stops").alias("from_stops"),
            avg(running_delay).alias("from_running"),
        )
    )


def find_late_streaks(
    runs: DataFrame, min_runs: int = 3, window: OnTimeWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find each trip's streaks of runs that ended late. Dates without a run don't break a streak."""
    ended_late = is_late(col("end_delay"), window)
    # A trip has at most one run per day, so the window partitions stay small.
    by_date = Window.partitionBy("trip_id").orderBy("service_date")
    streak_id = count_if(~ended_late).over(by_date)
    return (
        runs.where(col("end_delay").isNotNull())
        .withColumn("streak", streak_id)
        .where(ended_late)
        .groupBy("trip_id", "streak")
        .agg(
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
            count("*").alias("runs"),
            avg("end_delay").alias("avg_end_delay"),
        )
        .where(col("runs") >= min_runs)
        .drop("streak")
    )


def filter_vehicle_runs(runs: DataFrame) -> DataFrame:
    """Keep the runs that have both a vehicle id and a start time."""
    return runs.where(is_non_empty(col("vehicle_id")) & col("start_time").isNotNull())


def trace_delay_propagation(
    runs: DataFrame,
    late_start: int = 60,
    max_layover: int = 900,
    window: OnTimeWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Trace each run's delay back to the run where it originated, per vehicle and service date.

    A run has a knock-on delay if it starts more than ``late_start`` seconds late and within
    ``max_layover`` seconds of the vehicle ending its previous run late.
    """
    vehicle_runs = filter_vehicle_runs(runs).select(
        *RUN_KEY, "vehicle_id", "start_time", "end_time", "start_delay", "end_delay"
    )
    layover = to_seconds("start_time") - to_seconds("previous.end_time")
    is_knock_on = (
        is_late(col("previous.end_delay"), window)
        & (col("start_delay") > late_start)
        & layover.between(0, max_layover)
    ).eqNullSafe(True)
    return (
        ordered_groups(
            checkpoint(vehicle_runs),
            ["vehicle_id", "service_date"],
            ["start_time", "trip_id"],
        )
        .with_previous("previous", "trip_id", "end_time", "end_delay")
        .with_rank("position")
        .with_last_known("root", when(~is_knock_on, struct("trip_id", "position")))
        .rows.select(
            *RUN_KEY,
            "vehicle_id",
            col("previous.trip_id").alias("previous_trip_id"),
            layover.alias("layover_seconds"),
            is_knock_on.alias("knock_on"),
            col("root.trip_id").alias("root_trip_id"),
            (col("position") - col("root.position")).cast("int").alias("chain_depth"),
        )
    )


def find_overlapping_vehicle_runs(runs: DataFrame) -> DataFrame:
    """Find pairs of runs of the same vehicle that overlap in time, including across service dates."""
    periods = filter_vehicle_runs(runs).select(
        "vehicle_id",
        struct("service_date", "trip_id").alias("id"),
        to_seconds("start_time").alias("start"),
        to_seconds("end_time").alias("end"),
    )
    id_columns = (
        col(f"{side}.{name}").alias(f"{name}_{side}")
        for side in ("a", "b")
        for name in ("service_date", "trip_id")
    )
    return find_overlapping_periods(checkpoint(periods), ["vehicle_id"]).select(
        "vehicle_id", *id_columns, col("overlap").alias("overlap_seconds")
    )
