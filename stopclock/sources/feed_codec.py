"""Decoding of GTFS-Realtime payloads into nested feeds."""

import gzip
import time
import zlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros, unix_micros

from stopclock.schemas import FEEDS
from stopclock.sources.tasks import Records, map_records

GZIP_MAGIC = b"\x1f\x8b"
GZIP_ERRORS = (OSError, EOFError, zlib.error)
FEEDS_PER_BATCH = 64
MAX_BIGINT = 2**63 - 1

# The GTFS-Realtime fields that trip updates need: name, field number and type.
PROTO_MESSAGE_FIELDS = {
    "FeedMessage": (("header", 1, "FeedHeader"), ("entity", 2, "FeedEntity")),
    "FeedHeader": (("timestamp", 3, "uint64"),),
    "FeedEntity": (("trip_update", 3, "TripUpdate"),),
    "TripUpdate": (
        ("trip", 1, "TripDescriptor"),
        ("stop_time_update", 2, "StopTimeUpdate"),
        ("vehicle", 3, "VehicleDescriptor"),
    ),
    "TripDescriptor": (
        ("trip_id", 1, "string"),
        ("start_date", 3, "string"),
        ("route_id", 5, "string"),
        ("direction_id", 6, "uint32"),
    ),
    "VehicleDescriptor": (("id", 1, "string"), ("label", 2, "string")),
    "StopTimeUpdate": (
        ("stop_sequence", 1, "uint32"),
        ("arrival", 2, "StopTimeEvent"),
        ("departure", 3, "StopTimeEvent"),
        ("stop_id", 4, "string"),
    ),
    "StopTimeEvent": (("delay", 1, "int32"), ("time", 2, "int64")),
}
REPEATED_FIELDS = ("entity", "stop_time_update")

DECODED_SCHEMA = (
    "snapshot_id bigint, observed_ts bigint, fetch_duration_ms int, process_duration_ms int, "
    f"decode_error string, header {FEEDS.columns['header']}, entity {FEEDS.columns['entity']}"
)


def decode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Decode each snapshot into one feed row, with fetch and decode durations in milliseconds.

    Unset fields are null rather than protobuf defaults. A missing, truncated or malformed payload
    produces a row with a ``decode_error`` and no content instead of failing the job.
    """
    payloads = snapshots.select(
        "snapshot_id", unix_micros("observed_ts"), "fetch_duration_ms", "payload"
    )
    feeds = map_records(payloads, _decode_payloads, DECODED_SCHEMA, FEEDS_PER_BATCH)
    return feeds.withColumn("observed_ts", timestamp_micros("observed_ts"))


def _decode_payloads(snapshots: Records) -> Records:
    feed_message_cls, decode_error_cls = _load_protobuf()
    for *metadata, payload in snapshots:
        if payload is None:
            yield (*metadata, None, "no payload", None, None)
            continue
        start_time = time.perf_counter()
        try:
            proto_bytes = (
                gzip.decompress(payload) if payload.startswith(GZIP_MAGIC) else payload
            )
            feed = feed_message_cls.FromString(proto_bytes)
        except (decode_error_cls, *GZIP_ERRORS) as error:
            yield (*metadata, None, f"{type(error).__name__}: {error}", None, None)
            continue
        header = _decode_header(feed.header)
        entities = [_decode_entity(entity) for entity in feed.entity]
        yield (
            *metadata,
            int((time.perf_counter() - start_time) * 1000),
            None,
            header,
            entities,
        )


def _load_protobuf() -> tuple[type, type[Exception]]:
    """Return the ``FeedMessage`` class and the exception type it raises for malformed input."""
    try:
        from google.protobuf import (
            descriptor_pb2,
            descriptor_pool,
            message,
            message_factory,
        )
    except ImportError as error:
        raise ImportError(
            "decoding feeds needs the protobuf package on the executors"
        ) from error

    # Edition 2023 tracks presence for every field and rejects strings that aren't valid UTF-8.
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="trip_updates.proto", syntax="editions", edition="EDITION_2023"
    )
    for message_name, fields in PROTO_MESSAGE_FIELDS.items():
        message_proto = file_proto.message_type.add(name=message_name)
        for name, number, kind in fields:
            message_proto.field.add(
                name=name,
                number=number,
                label="LABEL_REPEATED" if name in REPEATED_FIELDS else "LABEL_OPTIONAL",
                type=(
                    "TYPE_MESSAGE"
                    if kind in PROTO_MESSAGE_FIELDS
                    else f"TYPE_{kind.upper()}"
                ),
                type_name=f".{kind}" if kind in PROTO_MESSAGE_FIELDS else None,
            )
    message_classes = message_factory.GetMessages(
        [file_proto], descriptor_pool.DescriptorPool()
    )
    return message_classes["FeedMessage"], message.DecodeError


def _get_optional_fields(message, *names: str) -> tuple:
    return tuple(
        [getattr(message, name) if message.HasField(name) else None for name in names]
    )


def _decode_header(header) -> tuple:
    # Clamp the uint64 timestamp so it stays out of range instead of overflowing to a past time.
    return (
        min(header.timestamp, MAX_BIGINT) if header.HasField("timestamp") else None,
    )


def _decode_entity(entity) -> tuple:
    if not entity.HasField("trip_update"):
        return (None,)
    update = entity.trip_update
    trip = _get_optional_fields(
        update.trip, "trip_id", "route_id", "direction_id", "start_date"
    )
    stops = [
        (
            stop.stop_sequence if stop.HasField("stop_sequence") else None,
            stop.stop_id if stop.HasField("stop_id") else None,
            _decode_event(stop.arrival),
            _decode_event(stop.departure),
        )
        for stop in update.stop_time_update
    ]
    return ((trip, _get_optional_fields(update.vehicle, "id", "label"), stops),)


def _decode_event(event) -> tuple:
    return (
        event.delay if event.HasField("delay") else None,
        event.time if event.HasField("time") else None,
    )
