"""Streaming jobs that monitor feed health and consistency with the timetable."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    when,
    zeroifnull,
)

from stopclock.analytics.runs import filter_run_visits
from stopclock.functions.times import to_local_time
from stopclock.ingest.flatten import flatten
from stopclock.ingest.health import is_stale
from stopclock.schedule.service import with_schedule
from stopclock.schedule.timetable import Timetable
from stopclock.schemas import RUN_KEY, TableSpec
from stopclock.sources.layers import LayeredTable
from stopclock.streaming.job import StreamJob

HEALTH_WINDOWS = TableSpec(
    "feed_health_windows",
    {
        "window_start": "timestamp_ntz",
        "polls": "bigint",
        "failed_polls": "bigint",
        "stale_polls": "bigint",
        "empty_polls": "bigint",
        "entities": "bigint",
    },
    key=("window_start",),
)

UNEXPLAINED_TRIPS = TableSpec(
    "unexplained_trips",
    {
        "trip_id": "string",
        "service_date": "date",
        "reason": "string",
        "snapshot_id": "bigint",
        "observed_at": "timestamp_ntz",
        "stop_rows": "bigint",
    },
    key=(*RUN_KEY, "reason", "snapshot_id"),
    partition_by="service_date",
)


@dataclass(frozen=True)
class FeedHealth(StreamJob):
    """Counts failed, stale and empty polls in sliding windows. Window start times are in UTC."""

    name = "feed_health"

    window: str = "15 minutes"
    slide: str = "5 minutes"

    @cached_property
    def windows(self) -> LayeredTable:
        """The sink table for per-window health metrics."""
        return self.warehouse.layered(HEALTH_WINDOWS, HEALTH_WINDOWS.key)

    def transform(self, polls_df: DataFrame) -> DataFrame:
        is_decoded = col("decode_error").isNull()
        outcomes_df = polls_df.select(
            "snapshot_id",
            "observed_ts",
            (is_decoded & is_stale(self.settings.max_feed_age)).alias("is_stale"),
            when(is_decoded, zeroifnull(array_size("entity"))).alias("entities"),
        )
        return (
            outcomes_df.dropDuplicates(["snapshot_id"])
            .groupBy(F.window("observed_ts", self.window, self.slide))
            .agg(
                count("*").alias("polls"),
                count_if(col("entities").isNull()).alias("failed_polls"),
                count_if("is_stale").alias("stale_polls"),
                count_if(col("entities") == 0).alias("empty_polls"),
                zeroifnull(F.sum("entities")).alias("entities"),
            )
            .withColumn("window_start", to_local_time("window.start"))
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.commit(batch_df)

    def result(self) -> DataFrame:
        return self.windows.read()


@dataclass(frozen=True)
class UnscheduledTrips(StreamJob):
    """Flags live trips that don't match the timetable: unknown_trip, not_running or other_route.

    Mismatches are recorded per poll. A redelivered poll upserts the same rows, so the job needs
    no state. Trips that match the timetable are not recorded.
    """

    name = "unscheduled_trips"

    timetable: Timetable = field(kw_only=True)

    @cached_property
    def findings(self) -> LayeredTable:
        """The timetable mismatches found in each poll."""
        return self.warehouse.layered(UNEXPLAINED_TRIPS, UNEXPLAINED_TRIPS.key)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        group_keys = (*RUN_KEY, "snapshot_id", "observed_at")
        # Count distinct feed positions so duplicate polls aren't double-counted.
        stop_row_count = count_distinct("entity_pos", "update_pos").alias("count")
        predictions_df = filter_run_visits(flatten(batch_df, self.settings))
        reason = (
            when(~col("is_known"), "unknown_trip")
            .when(~col("is_running"), "not_running")
            .when(~col("route_id").eqNullSafe(col("scheduled_route_id")), "other_route")
        )
        mismatches_df = (
            with_schedule(
                predictions_df.groupBy(*group_keys, "route_id").agg(stop_row_count),
                self.timetable,
            )
            .where(reason.isNotNull())
            .groupBy(*group_keys, reason.alias("reason"))
            .agg(F.sum("count").alias("stop_rows"))
        )
        self.findings.commit(mismatches_df)

    def result(self) -> DataFrame:
        mismatches_df = self.findings.read()
        return mismatches_df.groupBy(*RUN_KEY, "reason").agg(
            F.sum("stop_rows").alias("stop_rows"),
            F.min("observed_at").alias("first_seen"),
            F.max("observed_at").alias("last_seen"),
        )
