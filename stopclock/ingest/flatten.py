"""Flatten nested feeds to one row per prediction. Flattening needs no shuffle and supports streams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    hour,
    lit,
    posexplode,
    posexplode_outer,
    weekday,
)

from stopclock.functions.parsing import parse_date
from stopclock.functions.punctuality import effective_delay, is_on_time
from stopclock.functions.times import from_seconds, to_local_time
from stopclock.ingest.validation import (
    NO_POSITION,
    poll_rejection_reason,
    stop_rejection_reason,
    trip_rejection_reason,
)
from stopclock.operators.ranking import latest_per_key
from stopclock.schemas import FACTS, PREDICTION_ORDER, VISIT_KEY
from stopclock.settings import DEFAULT_INGEST, IngestSettings


def flatten(feeds: DataFrame, settings: IngestSettings = DEFAULT_INGEST) -> DataFrame:
    """Return one classified row per valid stop update, with its ordering and fact columns.

    Stale feeds are included, delays aren't clipped, and visits aren't deduplicated.
    """
    time_zone = settings.time_zone
    predictions = build_stop_predictions(
        extract_valid_stop_updates(extract_valid_trips(trip_updates(feeds, time_zone))),
        time_zone,
    )
    return predictions.withColumns(
        {
            "hour_of_day": hour(coalesce("predicted_arrival", "observed_at")).cast(
                "tinyint"
            ),
            "day_of_week": weekday("observed_at").cast("tinyint"),
            "is_on_time": is_on_time(effective_delay(), settings.window),
        }
    ).select(*PREDICTION_ORDER, *FACTS.columns)


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per visit, by poll time, snapshot id, then feed position."""
    return latest_per_key(predictions, VISIT_KEY, PREDICTION_ORDER)


def trip_updates(feeds: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Explode valid polls to one row per trip update. A missing header time defaults to epoch 0."""
    header_seconds = coalesce("header.timestamp", lit(0))
    polls = feeds.where(poll_rejection_reason().isNull()).select(
        "observed_ts",
        "snapshot_id",
        to_local_time("observed_ts", time_zone).alias("observed_at"),
        from_seconds(header_seconds, time_zone).alias("feed_timestamp"),
        col("entity.trip_update").alias("updates"),
    )
    entities = polls.select(
        "*", posexplode("updates").alias("entity_pos", "trip_update")
    )
    return entities.drop("updates").where(col("trip_update").isNotNull())


def extract_valid_trips(updates: DataFrame) -> DataFrame:
    """Keep trip updates with a route and a valid service date, and extract trip and vehicle fields.

    A missing trip id becomes ''. The vehicle id falls back to the label if null, but not if empty.
    """
    update = col("trip_update")
    trip, vehicle = update["trip"], update["vehicle"]
    trip_columns = {
        "trip_id": coalesce(trip["trip_id"], lit("")),
        "route_id": trip["route_id"],
        "direction_id": trip["direction_id"].try_cast("tinyint"),
        "service_date": parse_date(trip["start_date"]),
        "vehicle_id": coalesce(vehicle["id"], vehicle["label"]),
        "stops": update["stop_time_update"],
    }
    return (
        updates.where(trip_rejection_reason(update).isNull())
        .withColumns(trip_columns)
        .drop("trip_update")
    )


def extract_valid_stop_updates(trips: DataFrame) -> DataFrame:
    """Explode trips to one row per stop update that has a stop id and a stop sequence."""
    stop = col("stop")
    return (
        trips.select("*", posexplode("stops").alias("update_pos", "stop"))
        .drop("stops")
        .where(stop_rejection_reason(stop).isNull())
        .withColumn("stop_id", stop["stop_id"])
        .withColumn("stop_sequence", stop["stop_sequence"].try_cast("int"))
    )


def build_stop_predictions(
    stop_updates: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Add arrival and departure delays and local times; each is independently nullable."""
    return stop_updates.withColumns(
        {
            "arrival_delay": col("stop.arrival.delay"),
            "departure_delay": col("stop.departure.delay"),
            "predicted_arrival": from_seconds(col("stop.arrival.time"), time_zone),
            "predicted_departure": from_seconds(col("stop.departure.time"), time_zone),
        }
    ).drop("stop")


def flatten_raw_fields(feeds: DataFrame) -> DataFrame:
    """Return the raw, unvalidated feed fields, one row per stop update.

    A poll without entities or an entity without stop updates yields one row, with position -1.
    """
    entities = feeds.select(
        "*", posexplode_outer("entity.trip_update").alias("entity_pos", "trip_update")
    )
    stops = entities.select(
        "*",
        posexplode_outer("trip_update.stop_time_update").alias("update_pos", "stop"),
    )
    return stops.select(
        "snapshot_id",
        "entity_pos",
        "update_pos",
        col("decode_error").isNull().alias("decoded"),
        col("header.timestamp").alias("header_timestamp"),
        col("trip_update").isNotNull().alias("has_trip_update"),
        "trip_update.trip.*",
        col("trip_update.vehicle.id").alias("vehicle_id"),
        col("trip_update.vehicle.label").alias("vehicle_label"),
        "stop.stop_sequence",
        "stop.stop_id",
        col("stop.arrival.delay").alias("arrival_delay"),
        col("stop.arrival.time").alias("arrival_time"),
        col("stop.departure.delay").alias("departure_delay"),
        col("stop.departure.time").alias("departure_time"),
    ).fillna(NO_POSITION, ["entity_pos", "update_pos"])
