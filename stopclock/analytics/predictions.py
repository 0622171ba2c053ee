"""Analytics on prediction history, which the fact table drops. Inputs are flattened feed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    percentile,
    struct,
    when,
)

from stopclock.analytics.runs import filter_run_visits
from stopclock.functions.times import (
    MICROS_PER_SECOND,
    floor_div,
    from_micros,
    seconds_between,
    to_micros,
)
from stopclock.operators.ordered import OrderedGroups, ordered_groups
from stopclock.operators.ranking import latest_per_key, top_per_group
from stopclock.schemas import FACTS, PREDICTION_ORDER, VISIT_KEY, TableSpec
from stopclock.workspace import stage

HORIZON_BOUNDS_MINUTES = (0, 3, 6, 10, 15, 30)

PREDICTION_HISTORY = TableSpec(
    "prediction_history",
    {
        **{name: FACTS.columns[name] for name in VISIT_KEY},
        "version": "int",
        "arrival_delay": "int",
        "departure_delay": "int",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "polls": "bigint",
    },
    key=(*VISIT_KEY, "version"),
    partition_by="service_date",
)


def compute_accuracy_by_horizon(predictions: DataFrame) -> DataFrame:
    """Compute arrival prediction error against each visit's final prediction, by route and horizon.

    A positive error means the bus arrived later than predicted.
    """
    lead_seconds = seconds_between("observed_at", "predicted_arrival")
    horizons = [
        when(lead_seconds >= 60 * minutes, minutes)
        for minutes in reversed(HORIZON_BOUNDS_MINUTES)
    ]
    errors = (
        _deduplicate_per_poll(filter_run_visits(predictions))
        .with_final("final", "snapshot_id", "route_id", "predicted_arrival")
        .rows.where(col("snapshot_id") != col("final.snapshot_id"))
        .select(
            "final.route_id",
            coalesce(*horizons).alias("horizon_minutes"),
            seconds_between("predicted_arrival", "final.predicted_arrival").alias(
                "error"
            ),
        )
        .dropna()
    )
    abs_error = F.abs("error")
    return errors.groupBy("route_id", "horizon_minutes").agg(
        count("*").alias("predictions"),
        count_if(abs_error <= 60).alias("within_minute"),
        avg("error").alias("mean_error"),
        avg(abs_error).alias("mean_abs_error"),
        percentile(abs_error, 0.95).alias("p95_abs_error"),
    )


def build_delay_history(predictions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each visit's arrival and departure delays."""
    delay_columns = ("arrival_delay", "departure_delay")
    is_new_version = ~struct(*delay_columns).eqNullSafe(col("previous"))
    is_current = bool_or(col("next").isNull())
    return (
        _deduplicate_per_poll(predictions)
        .with_previous("previous", *delay_columns)
        .with_next("next", "observed_at")
        .with_running_sum("version", is_new_version.cast("int"))
        .rows.groupBy(
            *VISIT_KEY, col("version").cast("int").alias("version"), *delay_columns
        )
        .agg(
            F.min("observed_at").alias("valid_from"),
            when(~is_current, F.max("next.observed_at")).alias("valid_to"),
            count("*").alias("polls"),
        )
    )


def build_arrival_boards(
    predictions: DataFrame, every_minutes: int = 15, max_arrivals: int = 3
) -> DataFrame:
    """Reconstruct each stop's arrival board at fixed intervals, from the preceding interval's polls."""
    interval_micros = every_minutes * 60 * MICROS_PER_SECOND
    board_time = from_micros(
        floor_div(to_micros("observed_at") + interval_micros - 1, interval_micros)
        * interval_micros
    )
    with_board_time = predictions.withColumn("board_time", board_time)
    latest = latest_per_key(
        with_board_time, ["board_time", *VISIT_KEY], PREDICTION_ORDER
    )
    upcoming = latest.where(col("predicted_arrival") >= col("board_time"))
    board_keys = ["board_time", "stop_id"]
    visit_keys = ["trip_id", "service_date", "stop_sequence"]
    next_arrivals = top_per_group(
        upcoming,
        board_keys,
        ["predicted_arrival", *visit_keys],
        max_arrivals,
        "board_position",
    )
    return next_arrivals.select(
        *board_keys,
        "board_position",
        *visit_keys,
        "route_id",
        "predicted_arrival",
        "arrival_delay"
    )


def _deduplicate_per_poll(predictions: DataFrame) -> OrderedGroups:
    """Group predictions by visit in poll order, keeping only the last row per visit and poll."""
    return (
        ordered_groups(stage(predictions, "predictions"), VISIT_KEY, PREDICTION_ORDER)
        .with_next("following", "snapshot_id")
        .where(~col("snapshot_id").eqNullSafe(col("following.snapshot_id")))
    )
