"""A single agency's timetable as typed tables with unique keys, used as input to the reports."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stopclock import schemas
from stopclock.functions.geo import is_valid_position
from stopclock.schedule.checks import filter_valid_rows
from stopclock.schemas import TableSpec
from stopclock.sources.warehouse import Warehouse, agency_key
from stopclock.workspace import checkpoint


@dataclass(frozen=True)
class Timetable:
    """Accessors for the six GTFS tables. ``load`` returns the typed rows of a given table."""

    load: Callable[[TableSpec], DataFrame]

    @classmethod
    def from_text(cls, read_raw: Callable[[TableSpec], DataFrame]) -> Self:
        """Build a timetable from each file's raw rows, dropping invalid rows."""
        return cls(lambda file: filter_valid_rows(read_raw(file), file))

    @classmethod
    def stored(cls, warehouse: Warehouse, agency_id: str) -> Self:
        """Read an agency's most recently loaded timetable from the warehouse."""
        partitions = [
            warehouse.spark.range(1).select(agency_key(lit(agency_id))).first()[0]
        ]
        return cls(
            lambda file: warehouse.schedule(file)
            .read_partitions(partitions)
            .select(*file.columns)
        )

    def checkpointed(self) -> Self:
        """Return a copy that checkpoints each table on first use, for jobs that reuse tables."""
        cache: dict[str, DataFrame] = {}

        def load_cached(file: TableSpec) -> DataFrame:
            if file.name not in cache:
                cache[file.name] = checkpoint(self.load(file))
            return cache[file.name]

        return replace(self, load=load_cached)

    def routes(self) -> DataFrame:
        """Return one row per route."""
        return self.load(schemas.ROUTES)

    def stops(self) -> DataFrame:
        """Return one row per stop."""
        return self.load(schemas.STOPS)

    def placed_stops(self) -> DataFrame:
        """Return the stops with valid coordinates."""
        return self.stops().where(is_valid_position(col("stop_lat"), col("stop_lon")))

    def trips(self) -> DataFrame:
        """Return one row per trip."""
        return self.load(schemas.TRIPS)

    def routed_trips(self) -> DataFrame:
        """Return the trips with a non-null ``route_id``."""
        return self.trips().where(col("route_id").isNotNull())

    def stop_times(self) -> DataFrame:
        """Return one row per trip and stop sequence."""
        return self.load(schemas.STOP_TIMES)

    def calendar(self) -> DataFrame:
        """Return one row per service that has a weekly pattern."""
        return self.load(schemas.CALENDAR)

    def calendar_dates(self) -> DataFrame:
        """Return one row per service and exception date."""
        return self.load(schemas.CALENDAR_DATES)
