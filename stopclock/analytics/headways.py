"""Stop-level service metrics: wait times, bus bunching and transfer reliability.

A visit's planned time is its predicted time minus its delay, so no timetable is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, try_divide, when

from stopclock.analytics.runs import filter_run_visits
from stopclock.functions.punctuality import percentage
from stopclock.functions.times import MICROS_PER_SECOND, floor_div, to_micros
from stopclock.operators.intervals import join_points_to_ranges
from stopclock.operators.ordered import ordered_groups
from stopclock.schemas import VISIT_KEY
from stopclock.workspace import checkpoint

# Headways are measured between buses of the same route and direction at the same stop.
HEADWAY_KEYS = ("route_id", "direction_id", "stop_id")


def compute_wait_times(facts: DataFrame, max_headway: int = 3600) -> DataFrame:
    """Compute the actual and planned mean wait time for a rider who arrives at a random time.

    The mean wait is the sum of squared headways divided by twice the sum of headways. Headways
    above ``max_headway`` seconds are treated as service breaks and excluded.
    """
    # The tie-breaker lets many rows with the same time be split up; their order doesn't affect gaps.
    arrivals = _select_event_times(facts, "arrival").withColumn(
        "tie", F.hash("trip_id", "stop_sequence")
    )
    daily_keys = [*HEADWAY_KEYS, "service_date"]
    arrival_times = arrivals.unpivot(
        [*daily_keys, "tie"], ["actual", "planned"], "basis", "time"
    )
    headways = (
        ordered_groups(arrival_times, [*daily_keys, "basis"], ["time", "tie"])
        .with_previous("previous", "time")
        .rows.withColumn(
            "gap", (col("time") - col("previous.time")) / MICROS_PER_SECOND
        )
        .where(col("gap") <= max_headway)
    )
    actual_headway, planned_headway = (
        when(col("basis") == basis, col("gap")) for basis in ("actual", "planned")
    )
    return (
        headways.groupBy(*HEADWAY_KEYS)
        .agg(
            count(actual_headway).alias("headways"),
            avg(actual_headway).alias("avg_headway_seconds"),
            _mean_wait_time(actual_headway).alias("actual_wait_seconds"),
            _mean_wait_time(planned_headway).alias("planned_wait_seconds"),
        )
        .where(col("headways") > 0)
    )


def detect_bunching(
    facts: DataFrame, max_planned_headway: int = 1800, bunching_ratio: float = 0.25
) -> DataFrame:
    """Return visits whose actual headway is below ``bunching_ratio`` times the planned headway.

    Both headways are measured to the preceding bus in planned order.
    """

    def headway_seconds(time_column: str) -> Column:
        return floor_div(col(time_column), MICROS_PER_SECOND) - floor_div(
            col(f"leader.{time_column}"), MICROS_PER_SECOND
        )

    arrivals = _select_event_times(filter_run_visits(facts), "arrival")
    planned_headway = col("planned_gap_seconds")
    actual_headway = col("actual_gap_seconds")
    return (
        ordered_groups(
            arrivals,
            [*HEADWAY_KEYS, "service_date"],
            ["planned", "trip_id", "stop_sequence"],
        )
        .with_previous("leader", "trip_id", "planned", "actual")
        .rows.select(
            *VISIT_KEY,
            "route_id",
            col("leader.trip_id").alias("leader_trip_id"),
            headway_seconds("planned").alias("planned_gap_seconds"),
            headway_seconds("actual").alias("actual_gap_seconds"),
        )
        .where(col("leader_trip_id") != col("trip_id"))
        .where(
            planned_headway.between(1, max_planned_headway)
            & (actual_headway < bunching_ratio * planned_headway)
        )
        .withColumn("overtook", actual_headway < 0)
    )


def compute_transfer_reliability(
    facts: DataFrame,
    min_planned_gap: int = 120,
    max_planned_gap: int = 900,
    min_actual_gap: int = 60,
) -> DataFrame:
    """Compute the success rate of planned transfers between routes at the same stop.

    Each arrival is matched to the first departure of every other route that is planned between
    ``min_planned_gap`` and ``max_planned_gap`` seconds later. The transfer succeeds if that bus
    actually departs at least ``min_actual_gap`` seconds after the arrival.

    Each departure is the first match for one range of arrival times, which ends where the range
    of the route's next departure begins. A range join on these yields the transfers directly,
    without generating all pairs of buses at a stop. Departures with the same planned time produce
    only one non-empty range, which bounds the join fan-out per arrival even on a very busy route.
    """
    stop_day_keys = ["stop_id", "service_date"]
    departures = _select_event_times(facts, "departure").select(
        *stop_day_keys,
        "route_id",
        "planned",
        "actual",
        F.hash("trip_id", "stop_sequence").alias("tie"),
    )
    planned_time = col("planned")
    after_previous_range = (
        col("previous.planned") - min_planned_gap * MICROS_PER_SECOND + 1
    )
    transfer_ranges = (
        ordered_groups(
            departures, [*stop_day_keys, "route_id"], ["planned", "actual", "tie"]
        )
        .with_previous("previous", "planned")
        .rows.select(
            *stop_day_keys,
            col("route_id").alias("to_route_id"),
            col("actual").alias("leaves"),
            greatest(
                planned_time - max_planned_gap * MICROS_PER_SECOND, after_previous_range
            ).alias("low"),
            (planned_time - min_planned_gap * MICROS_PER_SECOND).alias("high"),
        )
    )
    arrivals = _select_event_times(facts, "arrival").select(
        *stop_day_keys,
        col("route_id").alias("from_route_id"),
        col("actual").alias("arrives"),
        planned_time.alias("at"),
    )
    transfer_ranges = checkpoint(transfer_ranges)
    success_count = count_if(
        col("leaves") - col("arrives") >= min_actual_gap * MICROS_PER_SECOND
    )
    return (
        join_points_to_ranges(
            arrivals,
            transfer_ranges,
            stop_day_keys,
            longest=(max_planned_gap - min_planned_gap) * MICROS_PER_SECOND,
        )
        .where(col("from_route_id") != col("to_route_id"))
        .groupBy("stop_id", "from_route_id", "to_route_id")
        .agg(count("*").alias("connections"), success_count.alias("held"))
        .withColumn("held_percentage", percentage("held", "connections"))
    )


def _select_event_times(facts: DataFrame, event_type: str) -> DataFrame:
    """Keep visits with an event time and delay, and add ``actual`` and ``planned`` microseconds."""
    time_column = f"predicted_{event_type}"
    delay_column = f"{event_type}_delay"
    return (
        facts.where(col(time_column).isNotNull() & col(delay_column).isNotNull())
        .withColumn("actual", to_micros(time_column))
        .withColumn(
            "planned",
            col("actual") - col(delay_column).cast("bigint") * MICROS_PER_SECOND,
        )
    )


def _mean_wait_time(headway: Column) -> Column:
    return try_divide(F.sum(headway * headway), 2 * F.sum(headway))
