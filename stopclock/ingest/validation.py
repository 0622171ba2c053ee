"""Validation rules and rejection reasons for decoded feeds.

Each poll is validated within its own row using array functions, so rejecting it needs no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    exists,
    lit,
    posexplode_outer,
    when,
)

from stopclock.functions.parsing import is_non_empty, parse_date
from stopclock.functions.times import is_in_timestamp_range
from stopclock.operators.sieve import sieve

NO_POSITION = -1


def deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate redelivered polls by snapshot id.

    Duplicates are detected from the id column alone, so full rows are shuffled only for repeated
    ids. All other rows, including those with a null id, pass through unchanged.
    """
    key = ["snapshot_id"]
    duplicate_polls, unique_polls = sieve(
        polls, polls.groupBy(key).count().where("count > 1").select(key)
    )
    return unique_polls.union(duplicate_polls.dropDuplicates(key))


def trip_rejection_reason(trip_update: Column) -> Column:
    """Return an entity's rejection reason, or null if it is valid."""
    trip = trip_update["trip"]
    return (
        when(trip_update.isNull(), "no_trip_update")
        .when(parse_date(trip["start_date"]).isNull(), "bad_service_date")
        .when(~is_non_empty(trip["route_id"]), "no_route")
    )


def stop_rejection_reason(stop: Column) -> Column:
    """Return a stop update's rejection reason, or null if it is valid. Sequence 0 is valid."""
    is_stop_id_missing = ~is_non_empty(stop["stop_id"])
    return when(is_stop_id_missing, "no_stop_id").when(
        stop["stop_sequence"].isNull(), "no_stop_sequence"
    )


def poll_rejection_reason() -> Column:
    """Return the reason for rejecting an entire poll, or null if it is valid."""
    has_out_of_range_stop = _any_valid_stop(
        lambda trip, stop: _is_time_out_of_range(stop)
        | _is_number_out_of_range(trip, stop)
    )
    is_decode_error = col("decode_error").isNotNull()
    return when(is_decode_error, "decode_error").when(
        _is_header_out_of_range() | has_out_of_range_stop, "out_of_range"
    )


def has_out_of_range_time() -> Column:
    """Check whether the header or a valid stop update has a time outside the years 1 to 9999."""
    return _is_header_out_of_range() | _any_valid_stop(
        lambda _, stop: _is_time_out_of_range(stop)
    )


def valid_stop_count() -> Column:
    """Count the valid stop updates in a poll's valid trips."""

    def add_entity_count(acc: Column, entity: Column) -> Column:
        update = entity["trip_update"]
        valid_stops = F.filter(
            update["stop_time_update"],
            lambda stop: stop_rejection_reason(stop).isNull(),
        )
        stop_count = when(
            trip_rejection_reason(update).isNull(), array_size(valid_stops)
        )
        return acc + coalesce(stop_count, lit(0))

    return coalesce(aggregate("entity", lit(0), add_entity_count), lit(0))


def collect_rejected_items(feeds: DataFrame) -> DataFrame:
    """Return one row per rejected poll, entity or stop update, with the first matching reason.

    Children of a rejected item aren't listed separately; its lower-level positions are -1.
    """
    is_valid = col("reason").isNull()
    update = col("item.trip_update")
    polls = feeds.select(
        "snapshot_id", "entity", poll_rejection_reason().alias("reason")
    )
    entities = polls.select(
        "snapshot_id",
        "reason",
        posexplode_outer(when(is_valid, col("entity"))).alias("entity_pos", "item"),
    ).withColumn(
        "reason", _rejection_reason_at("entity_pos", trip_rejection_reason(update))
    )
    stops = entities.select(
        "snapshot_id",
        "entity_pos",
        "reason",
        update["trip"]["trip_id"].alias("trip_id"),
        posexplode_outer(when(is_valid, update["stop_time_update"])).alias(
            "update_pos", "stop"
        ),
    ).withColumn(
        "reason", _rejection_reason_at("update_pos", stop_rejection_reason(col("stop")))
    )
    return (
        stops.where(~is_valid)
        .select("snapshot_id", "entity_pos", "update_pos", "reason", "trip_id")
        .fillna(NO_POSITION, ["entity_pos", "update_pos"])
    )


def _rejection_reason_at(position_col: str, reason: Column) -> Column:
    return when(col(position_col).isNotNull(), reason).otherwise(col("reason"))


def _is_header_out_of_range() -> Column:
    return ~is_in_timestamp_range(coalesce("header.timestamp", lit(0)))


def _is_time_out_of_range(stop: Column) -> Column:
    return ~is_in_timestamp_range(stop["arrival"]["time"]) | ~is_in_timestamp_range(
        stop["departure"]["time"]
    )


def _is_number_out_of_range(trip: Column, stop: Column) -> Column:
    fits_tinyint = trip["direction_id"].between(-(2**7), 2**7 - 1)
    fits_int = stop["stop_sequence"].between(-(2**31), 2**31 - 1)
    return ~fits_tinyint | ~fits_int


def _any_valid_stop(predicate: Callable[[Column, Column], Column]) -> Column:
    # The rarely true predicate goes first, so valid polls short-circuit the costlier checks.
    def entity_matches(entity: Column) -> Column:
        update = entity["trip_update"]
        has_matching_stop = exists(
            update["stop_time_update"],
            lambda stop: predicate(update["trip"], stop).eqNullSafe(True)
            & stop_rejection_reason(stop).isNull(),
        )
        return has_matching_stop & trip_rejection_reason(update).isNull()

    return coalesce(exists("entity", entity_matches), lit(False))
