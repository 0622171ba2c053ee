"""Schedule adherence reports that compare observed service with the timetable."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    max_by,
    min_by,
    percentile,
    struct,
    when,
    zeroifnull,
)

from stopclock.analytics.runs import filter_run_visits
from stopclock.functions.digests import set_digest
from stopclock.functions.parsing import parse_clock
from stopclock.functions.punctuality import (
    effective_delay,
    has_arrival_delay,
    is_on_time,
    percentage,
)
from stopclock.functions.times import (
    midnight_epoch_seconds,
    seconds_between,
    to_seconds,
)
from stopclock.operators.ordered import ordered_groups
from stopclock.schedule.service import service_dates, with_schedule
from stopclock.schedule.timetable import Timetable
from stopclock.schemas import RUN_KEY, RUN_ORDER, VISIT_KEY
from stopclock.settings import DEFAULT_WINDOW, OnTimeWindow

# Join keys between facts and scheduled stop times.
STOP_TIME_JOIN_KEYS = ["trip_id", "stop_sequence", "stop_id"]


def compare_running_times(
    facts: DataFrame, stop_times: DataFrame, overrun_threshold: int = 300
) -> DataFrame:
    """Compare observed and scheduled end-to-end running times by route and scheduled start hour."""
    first_stop = F.min(
        struct("stop_sequence", "stop_id", col("departure_time").alias("clock"))
    )
    last_stop = F.max(
        struct("stop_sequence", "stop_id", col("arrival_time").alias("clock"))
    )
    scheduled_start = parse_clock(col("first.clock"))
    scheduled_end = parse_clock(col("last.clock"))
    terminal_stops = (
        stop_times.groupBy("trip_id")
        .agg(first_stop.alias("first"), last_stop.alias("last"))
        .where(col("first.stop_sequence") < col("last.stop_sequence"))
        .withColumn("start_hour", floor(scheduled_start / 3600).cast("int"))
        .withColumn("scheduled", scheduled_end - scheduled_start)
        .where(col("scheduled").isNotNull())
        .unpivot(
            ["trip_id", "start_hour", "scheduled"], ["first", "last"], "end", "stop"
        )
        .select("*", "stop.stop_sequence", "stop.stop_id")
    )
    is_first_stop = col("end") == "first"
    observed_start = F.max(when(is_first_stop, col("predicted_departure")))
    observed_end = F.max(when(~is_first_stop, col("predicted_arrival")))
    runs = (
        facts.join(terminal_stops, STOP_TIME_JOIN_KEYS)
        .groupBy(*RUN_KEY, "start_hour", "scheduled")
        .agg(
            F.max(when(is_first_stop, col("route_id"))).alias("route_id"),
            seconds_between(observed_start, observed_end).alias("observed"),
        )
        .where(col("observed") > 0)
    )
    percentiles = percentile("observed", [0.5, 0.95])
    return runs.groupBy("route_id", "start_hour").agg(
        count("*").alias("runs"),
        count_if(col("observed") > col("scheduled") + overrun_threshold).alias(
            "overruns"
        ),
        avg("scheduled").alias("avg_scheduled_seconds"),
        percentiles[0].alias("median_observed_seconds"),
        percentiles[1].alias("p95_observed_seconds"),
    )


def compute_trip_coverage(facts: DataFrame, timetable: Timetable) -> DataFrame:
    """Count scheduled, observed, missed and unscheduled trips per route and service date.

    Covers every date in the facts' date range. A missed trip produces no facts, so on-time
    metrics alone never reveal it.
    """
    by_service = timetable.routed_trips().groupBy("route_id", "service_id")
    trip_counts = by_service.agg(count("*").alias("scheduled"))
    daily_trip_counts = trip_counts.join(
        service_dates(timetable, *get_service_date_range(facts)), "service_id"
    )
    runs = (
        filter_run_visits(facts)
        .groupBy(*RUN_KEY)
        .agg(min_by("route_id", struct(*RUN_ORDER)).alias("route_id"))
    )
    is_scheduled = col("is_running") & col("scheduled_route_id").isNotNull()
    route_id = when(is_scheduled, col("scheduled_route_id")).otherwise(col("route_id"))
    observed_runs = with_schedule(runs, timetable).select(
        "service_date", route_id.alias("route_id"), is_scheduled.alias("is_scheduled")
    )
    scheduled_count = zeroifnull(F.sum("scheduled"))
    observed_count = count_if("is_scheduled")
    return (
        daily_trip_counts.unionByName(observed_runs, allowMissingColumns=True)
        .groupBy("service_date", "route_id")
        .agg(
            scheduled_count.alias("scheduled_trips"),
            observed_count.alias("observed_trips"),
            (scheduled_count - observed_count).alias("missed_trips"),
            count_if(~col("is_scheduled")).alias("unscheduled_trips"),
            percentage(observed_count, scheduled_count).alias("coverage_percentage"),
        )
    )


def get_service_date_range(facts: DataFrame) -> tuple[date, date]:
    """Return the min and max service dates, or a reversed (empty) range if there are no facts."""
    min_date, max_date = facts.agg(F.min("service_date"), F.max("service_date")).first()
    return min_date or date.max, max_date or date.min


def audit_delays(
    facts: DataFrame,
    stop_times: DataFrame,
    tolerance: int = 30,
    window: OnTimeWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Compare the feed's arrival delays with derived delays (predicted minus scheduled arrival)."""
    arrival_times = stop_times.select(
        *STOP_TIME_JOIN_KEYS, parse_clock(col("arrival_time")).alias("clock")
    )
    scheduled_arrival = midnight_epoch_seconds("service_date") + col("clock")
    derived_delay = col("derived")
    return (
        facts.where(col("predicted_arrival").isNotNull())
        .join(arrival_times.where(col("clock").isNotNull()), STOP_TIME_JOIN_KEYS)
        .withColumn("derived", to_seconds("predicted_arrival") - scheduled_arrival)
        .groupBy("service_date", "route_id")
        .agg(
            count("*").alias("matched"),
            count_if(~has_arrival_delay()).alias("delay_missing"),
            count_if(F.abs(col("arrival_delay") - derived_delay) > tolerance).alias(
                "disagreeing"
            ),
            count_if(is_on_time(derived_delay, window)).alias("derived_on_time_count"),
            avg(derived_delay).alias("avg_derived_delay"),
        )
    )


def forward_fill_delays(facts: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return every scheduled stop of each observed run, with missing delays forward-filled."""
    runs = facts.select(*RUN_KEY).distinct()
    reported_delays = facts.select(*VISIT_KEY, effective_delay().alias("delay")).dropna(
        subset="delay"
    )

    def join_runs_and_delays(stops: DataFrame) -> DataFrame:
        return stops.join(runs, "trip_id").join(
            reported_delays, list(VISIT_KEY), "left"
        )

    is_reported = col("delay").isNotNull()
    delay_origin = when(is_reported, "reported").when(
        col("known").isNotNull(), "carried"
    )
    return (
        ordered_groups(
            stop_times.select(STOP_TIME_JOIN_KEYS), ["trip_id"], ["stop_sequence"]
        )
        .subdivide(join_runs_and_delays, "service_date")
        .with_last_known("known", when(is_reported, struct("delay", "stop_sequence")))
        .rows.select(
            *RUN_KEY,
            "stop_sequence",
            "stop_id",
            col("known.delay").alias("delay_seconds"),
            delay_origin.otherwise("unknown").alias("origin"),
            col("known.stop_sequence").alias("source_sequence"),
        )
    )


def summarize_stop_patterns(facts: DataFrame, timetable: Timetable) -> DataFrame:
    """Group each route's trips by exact stop pattern and report on-time performance per pattern.

    A pattern is identified by its stop count, its first and last stops, and a 128-bit digest of its
    (position, stop) pairs. The digest supports partial aggregation, so the stop list itself is
    never collected.
    """
    stops = timetable.stop_times().select(STOP_TIME_JOIN_KEYS)
    patterns = (
        ordered_groups(stops, ["trip_id"], ["stop_sequence"])
        .with_rank("position")
        .rows.groupBy("trip_id")
        .agg(
            set_digest("position", "stop_id").alias("digest"),
            count("*").cast("int").alias("stop_count"),
            min_by("stop_id", "position").alias("first_stop_id"),
            max_by("stop_id", "position").alias("last_stop_id"),
        )
    )
    visit_counts = (
        facts.where(has_arrival_delay())
        .groupBy("trip_id")
        .agg(count("*").alias("visits"), count_if("is_on_time").alias("on_time"))
    )
    pattern_columns = ("stop_count", "first_stop_id", "last_stop_id")
    return (
        patterns.join(timetable.routed_trips(), "trip_id")
        .join(visit_counts, "trip_id", "left")
        .groupBy("route_id", "digest", *pattern_columns)
        .agg(
            F.min("trip_id").alias("first_trip_id"),
            count("*").alias("trips"),
            zeroifnull(F.sum("visits")).alias("total_observations"),
            percentage(F.sum("on_time"), F.sum("visits")).alias("on_time_percentage"),
        )
        .select(
            "route_id",
            "first_trip_id",
            *pattern_columns,
            "trips",
            "total_observations",
            "on_time_percentage",
        )
    )
