"""Propose stop times that improve on-time performance without requiring more vehicles."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from stopclock.analytics.adherence import STOP_TIME_JOIN_KEYS
from stopclock.analytics.runs import summarize_runs
from stopclock.functions.parsing import format_clock, is_non_empty, parse_clock
from stopclock.functions.punctuality import is_on_time
from stopclock.functions.times import midnight_epoch_seconds, to_seconds
from stopclock.operators.ordered import ordered_groups
from stopclock.operators.sizing import prepare_lookup_table, get_task_count
from stopclock.schedule.quality import find_stop_time_errors
from stopclock.schedule.timetable import Timetable
from stopclock.settings import DEFAULT_WINDOW, OnTimeWindow
from stopclock.workspace import checkpoint

ORDERING_ERRORS = ("runs_backwards", "leaves_before_arrival")
SCORE_COLUMNS = ["observations", "on_time_count", "proposed_on_time_count"]


@dataclass(frozen=True)
class RetimingSettings:
    """Observation thresholds for retiming a stop, and the minimum layover between trips."""

    window: OnTimeWindow = DEFAULT_WINDOW
    min_observations: int = 5
    min_supporters: int = 2
    min_layover_seconds: int = 120
    step_seconds: int = 30
    soft_edge_seconds: int = 120


DEFAULT_RETIMING_SETTINGS = RetimingSettings()


def propose_stop_times(
    facts: DataFrame,
    timetable: Timetable,
    blocks: DataFrame,
    settings: RetimingSettings = DEFAULT_RETIMING_SETTINGS,
) -> DataFrame:
    """Return every scheduled stop time with a proposed arrival, departure and ``status``.

    Each stop time is shifted so that as many of its observed arrivals as possible would be on
    time. A trip keeps its start time, and its times never decrease. It ends at most
    ``spare_seconds`` later: the layover slack before the next trip in its block, and before every
    trip that its vehicle was observed to run next. All planned and observed vehicle duties
    therefore remain feasible without extra vehicles. ``spare_seconds`` is null for a trip that is
    always its vehicle's last of the day, and 0 for one whose vehicle is unknown.

    The status is retimed, unchanged, untimed (no scheduled time), or disordered. A disordered
    trip has out-of-order times that must be repaired first, so they are left unchanged.
    """
    stop_times = checkpoint(
        _get_stop_times_with_slack(facts, timetable, blocks, settings)
    )
    shifts = _best_shifts(facts, stop_times.where("NOT is_disordered"), settings)
    shifted = checkpoint(
        stop_times.join(shifts, STOP_TIME_JOIN_KEYS, "left").fillna({"shift": 0})
    )
    is_timed = col("arrives").isNotNull()
    is_disordered = col("is_disordered")
    old_arrival = col("arrives")
    old_departure = col("leaves")
    clamped_arrival = greatest(old_arrival + col("shift"), "previous.departure")
    new_arrival = when(is_disordered, old_arrival).when(is_timed, clamped_arrival)
    new_departure = when(is_disordered, old_departure).when(is_timed, col("departure"))
    status = (
        when(is_disordered, "disordered")
        .when(~is_timed, "untimed")
        .when(
            (new_arrival == old_arrival) & (new_departure == old_departure), "unchanged"
        )
        .otherwise("retimed")
    )
    return (
        ordered_groups(shifted, ["trip_id"], ["stop_sequence"])
        .with_running_max("departure", col("leaves") + col("shift"))
        .with_previous("previous", "departure")
        .rows.join(timetable.trips(), "trip_id", "left")
        .select(
            *STOP_TIME_JOIN_KEYS,
            "route_id",
            "arrival_time",
            "departure_time",
            format_clock(new_arrival).alias("proposed_arrival_time"),
            format_clock(new_departure).alias("proposed_departure_time"),
            (new_arrival - old_arrival).alias("shift_seconds"),
            "spare_seconds",
            status.alias("status"),
        )
    )


def score_proposal(
    proposal: DataFrame, facts: DataFrame, window: OnTimeWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Add each stop time's observation count and its current and proposed on-time counts."""
    proposed = proposal.withColumn("arrives", parse_clock(col("proposed_arrival_time")))
    offset = col("offset")
    counts = (
        F.count("*"),
        count_if(is_on_time(offset + col("shift_seconds"), window)),
        count_if(is_on_time(offset, window)),
    )
    scores = (
        _compute_arrival_offsets(facts, proposed)
        .groupBy(STOP_TIME_JOIN_KEYS)
        .agg(*(count.alias(name) for count, name in zip(counts, SCORE_COLUMNS)))
    )
    return proposal.join(scores, STOP_TIME_JOIN_KEYS, "left").fillna(0, SCORE_COLUMNS)


def _get_stop_times_with_slack(
    facts: DataFrame,
    timetable: Timetable,
    blocks: DataFrame,
    settings: RetimingSettings,
) -> DataFrame:
    arrival = parse_clock(col("arrival_time"))
    departure = parse_clock(col("departure_time"))
    time_cols = {
        "arrives": coalesce(arrival, departure),
        "leaves": coalesce(departure, arrival),
    }
    raw_stop_times = checkpoint(timetable.stop_times())
    ordering_errors = find_stop_time_errors(raw_stop_times).where(
        col("fault").isin(*ORDERING_ERRORS)
    )
    stop_times = raw_stop_times.withColumns(time_cols)
    spans = stop_times.groupBy("trip_id").agg(
        F.min(when(col("arrives").isNotNull(), col("stop_sequence"))).alias(
            "first_sequence"
        ),
        F.min("arrives").alias("starts"),
        F.max("leaves").alias("ends"),
    )
    slack = col("layover") - settings.min_layover_seconds
    has_no_slack = col("duties").isNull() | (slack < 0)
    trips = (
        spans.join(_compute_min_layovers(facts, blocks, spans), "trip_id", "left")
        .join(ordering_errors.groupBy("trip_id").count(), "trip_id", "left")
        .select(
            "trip_id",
            "first_sequence",
            when(has_no_slack, 0).otherwise(slack).alias("spare_seconds"),
            col("count").isNotNull().alias("is_disordered"),
        )
    )
    return stop_times.join(prepare_lookup_table(trips), "trip_id")


def _compute_min_layovers(
    facts: DataFrame, blocks: DataFrame, spans: DataFrame
) -> DataFrame:
    """Return each trip's minimum scheduled layover before the next trip in any of its duties.

    A duty is a block, or the trips that one vehicle was observed on in a day. Overlapping trips
    in a duty can't be run by the same vehicle anyway, so they don't constrain each other.
    """
    observed_runs = summarize_runs(facts).where(is_non_empty(col("vehicle_id")))
    duties = observed_runs.select(
        concat_ws("/", "service_date", "vehicle_id").alias("duty"), "trip_id"
    )
    duties = duties.union(
        blocks.select(col("block_id").cast("string"), "trip_id").distinct()
    )
    endpoints = stack(lit(2), lit(False), -col("starts"), lit(True), -col("ends"))
    events = duties.join(spans.dropna(subset="starts"), "trip_id").select(
        "duty", "trip_id", endpoints.alias("is_end", "countdown")
    )
    return (
        ordered_groups(checkpoint(events), ["duty"], ["countdown", "is_end", "trip_id"])
        .with_last_known("next_start", when(~col("is_end"), col("countdown")))
        .rows.where("is_end")
        .groupBy("trip_id")
        .agg(
            F.min(col("countdown") - col("next_start")).alias("layover"),
            F.count("*").alias("duties"),
        )
    )


def _compute_arrival_offsets(facts: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return observed arrivals with their ``offset`` in seconds from the stop time's ``arrives``.

    Both inputs are repartitioned by stop time, with a partition count based on their row counts.
    Spark would otherwise size partitions by the small shuffle input, ignoring that each row is
    later exploded into many votes.
    """
    observed_arrival = to_seconds("predicted_arrival") - midnight_epoch_seconds(
        "service_date"
    )
    num_partitions = get_task_count(
        facts.sparkSession, facts.count() + stop_times.count()
    )
    facts, stop_times = (
        df.repartition(num_partitions, *STOP_TIME_JOIN_KEYS)
        for df in (facts, stop_times)
    )
    matched = facts.join(stop_times, STOP_TIME_JOIN_KEYS)
    return matched.withColumn("offset", observed_arrival - col("arrives")).dropna(
        subset="offset"
    )


def _best_shifts(
    facts: DataFrame, stop_times: DataFrame, settings: RetimingSettings
) -> DataFrame:
    """Select each stop time's shift by weighted vote, breaking ties by the smallest change.

    Each observed arrival votes for the shifts that would make it on time.
    """
    step = settings.step_seconds
    offsets = _compute_arrival_offsets(
        facts, stop_times.where(col("stop_sequence") > col("first_sequence"))
    )
    rounded_offset = (F.round(col("offset") / step).cast("bigint") * step).alias(
        "offset"
    )
    offset_counts = offsets.groupBy(
        *STOP_TIME_JOIN_KEYS, "spare_seconds", rounded_offset
    ).count()
    # A stop time has at most one arrival per date, so the window partitions stay small.
    observation_count = F.sum("count").over(Window.partitionBy(STOP_TIME_JOIN_KEYS))
    shift = col("shift")
    return (
        offset_counts.withColumn("evidence", observation_count)
        .where(col("evidence") >= settings.min_observations)
        .select("*", inline(_build_vote_weights(settings)))
        .withColumn("shift", col("offset") - col("remaining"))
        .where(shift <= coalesce("spare_seconds", shift))
        .groupBy(*STOP_TIME_JOIN_KEYS, shift)
        .agg(
            F.sum(col("vote") * col("count")).alias("votes"),
            F.sum("count").alias("supporters"),
        )
        .where(col("supporters") >= settings.min_supporters)
        .groupBy(STOP_TIME_JOIN_KEYS)
        .agg(max_by(shift, struct("votes", -F.abs(shift), shift)).alias("shift"))
    )


def _build_vote_weights(settings: RetimingSettings) -> Column:
    """Build an array of vote weights, one for each possible residual delay after a shift.

    Weights taper linearly across the boundaries of the on-time window. This favours shifts that
    leave a margin and therefore generalize to other days.
    """
    window = settings.window
    soft_edge = settings.soft_edge_seconds
    step = settings.step_seconds
    weights = {
        residual: min(residual - window.early, window.late - residual, soft_edge)
        + soft_edge
        for residual in range(
            (window.early - soft_edge) // step * step, window.late + soft_edge, step
        )
    }
    return array(
        *(
            struct(lit(residual).alias("remaining"), lit(weight).alias("vote"))
            for residual, weight in weights.items()
            if weight > 0
        )
    )
