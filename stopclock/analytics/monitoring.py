"""Feed collection health metrics from the poll log. A poll succeeded if it has no error message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    percentile,
    when,
    zeroifnull,
)

from stopclock.functions.punctuality import percentage
from stopclock.functions.times import (
    MICROS_PER_SECOND,
    epoch,
    floor_div,
    from_seconds,
    seconds_between,
    to_micros,
    to_seconds,
)
from stopclock.operators.ordered import ordered_groups
from stopclock.settings import MAX_FEED_AGE_SECONDS
from stopclock.workspace import checkpoint


def compute_hourly_uptime(
    poll_log: DataFrame, max_feed_age: int = MAX_FEED_AGE_SECONDS
) -> DataFrame:
    """Compute hourly availability, plus row counts, staleness and latency of successful polls."""
    hour_start = from_seconds(floor_div(to_seconds("polled_at"), 3600) * 3600)
    age_micros = to_seconds("polled_at") * MICROS_PER_SECOND - to_micros(
        "trip_feed_timestamp"
    )
    stop_rows = when(_is_successful_poll(), col("trip_updates_count"))
    latencies = percentile(
        when(_is_successful_poll(), col("fetch_duration_ms")), [0.5, 0.95]
    )
    return poll_log.groupBy(hour_start.alias("hour_start")).agg(
        count("*").alias("polls"),
        count("error_message").alias("failed_polls"),
        percentage(count_if(_is_successful_poll()), count("*")).alias(
            "success_percentage"
        ),
        count_if(stop_rows == 0).alias("empty_polls"),
        zeroifnull(F.sum(stop_rows)).alias("stop_rows"),
        count_if(
            _has_feed_time() & (age_micros > max_feed_age * MICROS_PER_SECOND)
        ).alias("stale_polls"),
        latencies[0].alias("median_fetch_ms"),
        latencies[1].alias("p95_fetch_ms"),
    )


def detect_outages(poll_log: DataFrame, min_gap: int = 300) -> DataFrame:
    """Find gaps longer than ``min_gap`` seconds between consecutive successful polls.

    ``cause`` is "failing" if polls were attempted during the gap, and "silent" otherwise.
    """
    polls_by_time = poll_log.groupBy("polled_at").agg(
        bool_or(_is_successful_poll()).alias("succeeded"),
        count("error_message").alias("failed"),
    )
    failures_in_gap = (
        col("failed_so_far") - col("failed") - col("previous.failed_so_far")
    )
    return (
        ordered_groups(checkpoint(polls_by_time), [], ["polled_at"])
        .with_running_sum("failed_so_far", col("failed"))
        .where(col("succeeded"))
        .with_previous("previous", "polled_at", "failed_so_far")
        .rows.select(
            col("previous.polled_at").alias("gap_start"),
            col("polled_at").alias("gap_end"),
            seconds_between("previous.polled_at", "polled_at").alias("gap_seconds"),
            failures_in_gap.alias("failed_polls"),
            when(failures_in_gap > 0, "failing").otherwise("silent").alias("cause"),
        )
        .where(col("gap_seconds") > min_gap)
    )


def detect_stale_feed_periods(poll_log: DataFrame, min_seconds: int = 300) -> DataFrame:
    """Find feed header timestamps that the publisher served for longer than ``min_seconds``."""
    return (
        poll_log.where(_has_feed_time())
        .groupBy("trip_feed_timestamp")
        .agg(
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
            count("*").alias("polls"),
        )
        .withColumn("frozen_seconds", seconds_between("first_seen", "last_seen"))
        .where(col("frozen_seconds") > min_seconds)
    )


def _is_successful_poll() -> Column:
    return col("error_message").isNull()


def _has_feed_time() -> Column:
    """Match successful polls with a header timestamp. A missing timestamp is logged as epoch 0."""
    return _is_successful_poll() & (col("trip_feed_timestamp") != epoch())
