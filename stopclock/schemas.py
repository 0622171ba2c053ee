"""Schemas, keys and storage layout of the tables that the library reads and writes."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

# A visit is a single stop made by a trip; a run is all visits of a trip on one service date.
VISIT_KEY = ("trip_id", "stop_id", "stop_sequence", "service_date")
RUN_KEY = ("trip_id", "service_date")
RUN_ORDER = ("stop_sequence", "stop_id")

# Order polls by absolute fetch timestamp, since local times repeat when daylight saving ends.
POLL_ORDER = ("observed_ts", "snapshot_id")
PREDICTION_ORDER = (*POLL_ORDER, "entity_pos", "update_pos")
FACT_LINEAGE_COLUMNS = (*POLL_ORDER, "collector")

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints, partitioning and sort order."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def required(self) -> tuple[str, ...]:
        """The non-nullable columns, including the key."""
        return self.key + self.not_null

    def with_columns(self, **columns: str) -> Self:
        """Return a copy of this spec with additional columns."""
        return replace(self, columns={**self.columns, **columns})


SNAPSHOTS = TableSpec(
    "feed_snapshots",
    {
        "snapshot_id": "bigint",
        "observed_ts": "timestamp",
        "payload": "binary",
        "fetch_duration_ms": "int",
    },
    key=("snapshot_id",),
)

# Null means that the field was absent. direction_id and stop_sequence are bigint, so that values
# that would overflow the fact table's types can be detected before downcasting.
FEEDS = TableSpec(
    "feed_messages",
    {
        "snapshot_id": "bigint",
        "observed_ts": "timestamp",
        "decode_error": "string",
        "header": "struct<timestamp: bigint>",
        "entity": """array<struct<trip_update: struct<
            trip: struct<
                trip_id: string, route_id: string, direction_id: bigint, start_date: string>,
            vehicle: struct<id: string, label: string>,
            stop_time_update: array<struct<
                stop_sequence: bigint,
                stop_id: string,
                arrival: struct<delay: int, time: bigint>,
                departure: struct<delay: int, time: bigint>>>>>>""",
    },
    key=("snapshot_id",),
)

FACTS = TableSpec(
    "stop_delay_events",
    {
        "observed_at": "timestamp_ntz",
        "trip_id": "string",
        "stop_id": "string",
        "stop_sequence": "int",
        "service_date": "date",
        "route_id": "string",
        "direction_id": "tinyint",
        "vehicle_id": "string",
        "arrival_delay": "int",
        "departure_delay": "int",
        "predicted_arrival": "timestamp_ntz",
        "predicted_departure": "timestamp_ntz",
        "feed_timestamp": "timestamp_ntz",
        "hour_of_day": "tinyint",
        "day_of_week": "tinyint",
        "is_on_time": "boolean",
    },
    key=VISIT_KEY,
    not_null=(
        "observed_at",
        "route_id",
        "feed_timestamp",
        "hour_of_day",
        "day_of_week",
    ),
)

# Stored facts add lineage columns identifying the source poll; these are null for imported history.
STORED_FACTS = replace(
    FACTS.with_columns(
        observed_ts="timestamp", snapshot_id="bigint", collector="string"
    ),
    partition_by="service_date",
    sort_by=("route_id", "trip_id", "stop_sequence"),
)

POLL_LOG = TableSpec(
    "poll_log",
    {
        "poll_id": "bigint",
        "polled_at": "timestamp_ntz",
        "trip_updates_count": "int",
        "fetch_duration_ms": "int",
        "process_duration_ms": "int",
        "error_message": "string",
        "trip_feed_timestamp": "timestamp_ntz",
    },
    key=("poll_id",),
    not_null=("polled_at",),
)

STORED_POLL_LOG = replace(
    POLL_LOG.with_columns(snapshot_id="bigint", collector="string", poll_week="date"),
    partition_by="poll_week",
)

DAILY_SUMMARY = TableSpec(
    "daily_route_summary",
    {
        "service_date": "date",
        "route_id": "string",
        "total_observations": "bigint",
        "on_time_count": "bigint",
        "early_count": "bigint",
        "late_count": "bigint",
        "avg_delay_seconds": "double",
        "median_delay_seconds": "double",
        "p95_delay_seconds": "double",
        "max_delay_seconds": "int",
        "min_delay_seconds": "int",
        "on_time_percentage": "double",
        "unique_trips": "bigint",
        "unique_vehicles": "bigint",
        "unique_stops": "bigint",
    },
    key=("service_date", "route_id"),
    not_null=(
        "total_observations",
        "on_time_count",
        "early_count",
        "late_count",
        "on_time_percentage",
    ),
    partition_by="service_date",
    sort_by=("route_id",),
)

HOURLY_SUMMARY = TableSpec(
    "hourly_route_summary",
    {
        "service_date": "date",
        "route_id": "string",
        "hour_of_day": "tinyint",
        "total_observations": "bigint",
        "on_time_count": "bigint",
        "avg_delay_seconds": "double",
        "on_time_percentage": "double",
    },
    key=("service_date", "route_id", "hour_of_day"),
    not_null=("total_observations", "on_time_count", "on_time_percentage"),
    partition_by="service_date",
    sort_by=("route_id", "hour_of_day"),
)

SCHEDULE_ARCHIVES = TableSpec(
    "schedule_archives",
    {
        "archive_id": "bigint",
        "agency_id": "string",
        "downloaded_ts": "timestamp",
        "payload": "binary",
    },
    key=("archive_id",),
)

# Tracks the source download of each stored table, per agency.
SCHEDULE_SOURCES = TableSpec(
    "gtfs_sources",
    {
        "agency_id": "string",
        "table_name": "string",
        "archive_id": "bigint",
        "downloaded_ts": "timestamp",
    },
    key=("agency_id", "table_name"),
)

# Daily origin-destination demand. start_seconds is measured from midnight of the service date.
RIDER_JOURNEYS = TableSpec(
    "rider_journeys",
    {
        "journey_id": "bigint",
        "origin_stop_id": "string",
        "destination_stop_id": "string",
        "start_seconds": "int",
        "riders": "int",
    },
    key=("journey_id",),
)

# A block is the set of trips that one vehicle is scheduled to operate in a day.
TRIP_BLOCKS = TableSpec(
    "trip_blocks", {"block_id": "bigint", "trip_id": "string"}, ("trip_id",)
)

ROUTES = TableSpec(
    "routes",
    {
        "route_id": "string",
        "route_short_name": "string",
        "route_long_name": "string",
        "route_type": "int",
    },
    key=("route_id",),
)

STOPS = TableSpec(
    "stops",
    {
        "stop_id": "string",
        "stop_name": "string",
        "stop_lat": "double",
        "stop_lon": "double",
    },
    key=("stop_id",),
)

TRIPS = TableSpec(
    "trips",
    {
        "trip_id": "string",
        "route_id": "string",
        "service_id": "string",
        "trip_headsign": "string",
        "direction_id": "tinyint",
    },
    key=("trip_id",),
)

# Times remain strings because they are offsets from the service date's start and can exceed 24:00.
STOP_TIMES = TableSpec(
    "stop_times",
    {
        "trip_id": "string",
        "stop_sequence": "int",
        "stop_id": "string",
        "arrival_time": "string",
        "departure_time": "string",
    },
    key=("trip_id", "stop_sequence"),
    not_null=("stop_id",),
)

CALENDAR = TableSpec(
    "calendar",
    {
        "service_id": "string",
        **dict.fromkeys(WEEKDAYS, "boolean"),
        "start_date": "date",
        "end_date": "date",
    },
    key=("service_id",),
)

CALENDAR_DATES = TableSpec(
    "calendar_dates",
    {"service_id": "string", "date": "date", "exception_type": "int"},
    key=("service_id", "date"),
)

# The files of a GTFS timetable, in load order.
SCHEDULE_FILES = (ROUTES, STOPS, TRIPS, STOP_TIMES, CALENDAR, CALENDAR_DATES)


def text_spec(file: TableSpec) -> TableSpec:
    """Return the spec of a timetable file's raw table, in which every column is a string."""
    return replace(
        file, name=f"{file.name}_txt", columns=dict.fromkeys(file.columns, "string")
    )
