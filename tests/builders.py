"""Builders for small test rows, payloads and files."""

import io
import warnings
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopclock import schemas
from stopclock.schemas import TableSpec, text_spec

MONDAY = date(2024, 10, 7)
EIGHT_AM = datetime(2024, 10, 7, 8)
EIGHT_AM_EPOCH = 1_728_288_000

INPUT_TABLES = (
    schemas.FACTS,
    schemas.POLL_LOG,
    schemas.SNAPSHOTS,
    schemas.FEEDS,
    schemas.SCHEDULE_ARCHIVES,
    schemas.RIDER_JOURNEYS,
    schemas.TRIP_BLOCKS,
    *map(text_spec, schemas.SCHEDULE_FILES),
)

TIMETABLE_FILES = {
    "routes.txt": "route_id,route_short_name,route_long_name,route_type\n007,7,Harbour,3\n",
    "stops.txt": "stop_id,stop_name,stop_lat,stop_lon\nA,Quay,1.5,2.5\nB,Hill,1.6,2.6\n",
    "trips.txt": "trip_id,route_id,service_id,trip_headsign,direction_id\nT1,007,WK,Hill,0\n",
    "stop_times.txt": (
        "trip_id,stop_sequence,stop_id,arrival_time,departure_time\n"
        "T1,1,A,25:00:00,25:00:00\nT1,2,B,25:10:00,25:10:00\n"
    ),
    "calendar.txt": (
        "service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date\n"
        "WK,1,1,1,1,1,0,0,20241001,20241031\n"
    ),
    "calendar_dates.txt": "service_id,date,exception_type\nWK,20241014,2\n",
}


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(spec.ddl))
    )


def frame(spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def write_dataset(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    for spec in INPUT_TABLES:
        table = make_arrow_table(spec, tables.get(spec.name, []))
        parquet.write_table(table, data_dir / f"{spec.name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, spec: TableSpec) -> list[dict]:
    return parquet.read_table(f"{data_dir}/{spec.name}.parquet").to_pylist()


def make_fact(
    trip_id: str = "T1", stop_id: str = "A", stop_sequence: int = 1, **values
) -> dict:
    defaults = {
        "observed_at": EIGHT_AM,
        "service_date": MONDAY,
        "route_id": "R1",
        "feed_timestamp": EIGHT_AM,
        "hour_of_day": 8,
        "day_of_week": 0,
    }
    key = {"trip_id": trip_id, "stop_id": stop_id, "stop_sequence": stop_sequence}
    return defaults | key | values


def run(
    trip_id: str, stop_times: Sequence[tuple[str, float]], day: date = MONDAY, **values
) -> list[dict]:
    """Build the fact rows for one trip run from (stop_id, minutes after 08:00) pairs."""
    base_time = datetime.combine(day, EIGHT_AM.time())
    return [
        make_fact(trip_id, stop_id, sequence, service_date=day, **values)
        | dict.fromkeys(
            ("predicted_arrival", "predicted_departure"),
            base_time + timedelta(minutes=minutes),
        )
        for sequence, (stop_id, minutes) in enumerate(stop_times, start=1)
    ]


def make_journey(
    journey_id: int, origin: str | None, destination: str | None, minutes: int
) -> dict:
    """Build a rider journey row that starts the given number of minutes after 08:00."""
    values = journey_id, origin, destination, 8 * 3600 + 60 * minutes, 1
    return dict(zip(schemas.RIDER_JOURNEYS.columns, values))


def make_stop_update(
    stop_id: str | None = "A", sequence: int | None = 1, delay: int | None = 0, **events
) -> dict:
    return {
        "stop_id": stop_id,
        "stop_sequence": sequence,
        "arrival": {"delay": delay},
        **events,
    }


def entity(*stops: dict, vehicle: dict | None = None, **trip) -> dict:
    trip = {"trip_id": "T1", "route_id": "R1", "start_date": "20241007", **trip}
    return {
        "trip_update": {
            "trip": trip,
            "vehicle": vehicle,
            "stop_time_update": list(stops),
        }
    }


def make_feed(
    snapshot_id: int, *entities: dict, at: float = EIGHT_AM_EPOCH, **values
) -> dict:
    """Build a decoded feed snapshot. ``at`` is the fetch time in epoch seconds."""
    return {
        "snapshot_id": snapshot_id,
        "observed_ts": datetime.fromtimestamp(at, UTC),
        "header": {"timestamp": int(at)},
        "entity": list(entities),
        **values,
    }


def make_zip(
    members: Mapping[str, str | bytes] | Sequence[tuple[str, str | bytes]],
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in (
            members.items() if isinstance(members, Mapping) else members
        ):
            archive.writestr(name, content)
    return buffer.getvalue()


def make_download(
    archive_id: int, payload: bytes | None, agency_id: str = "north", day: int = 0
) -> dict:
    downloaded_ts = datetime(2024, 10, 1, tzinfo=UTC) + timedelta(
        days=day or archive_id
    )
    return {
        "archive_id": archive_id,
        "agency_id": agency_id,
        "downloaded_ts": downloaded_ts,
        "payload": payload,
    }


def timetable_text(
    trips: Mapping[str, Sequence[tuple[str, int]]], latitudes: Mapping[str, float]
) -> dict[str, list[dict]]:
    """Build the GTFS text tables for one daily route, with stop times given as in ``run``."""
    daily_service = dict.fromkeys(schemas.WEEKDAYS, "1") | {
        "start_date": "20240101",
        "end_date": "20241231",
    }
    return {
        "stops_txt": [
            {
                "stop_id": stop_id,
                "stop_lat": str(lat),
                "stop_lon": "20",
            }
            for stop_id, lat in latitudes.items()
        ],
        "trips_txt": [
            {"trip_id": trip_id, "route_id": "R1", "service_id": "daily"}
            for trip_id in trips
        ],
        "stop_times_txt": [
            {"trip_id": trip_id, "stop_sequence": str(sequence), "stop_id": stop_id}
            | dict.fromkeys(
                ("arrival_time", "departure_time"),
                str(timedelta(hours=8, minutes=minutes)),
            )
            for trip_id, stop_times in trips.items()
            for sequence, (stop_id, minutes) in enumerate(stop_times, start=1)
        ],
        "calendar_txt": [{"service_id": "daily", **daily_service}],
    }
