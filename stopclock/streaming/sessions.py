"""Sessionize vehicle observations from the feed into periods of service."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lag, unix_micros

from stopclock.functions.parsing import is_non_empty
from stopclock.functions.punctuality import is_late
from stopclock.functions.times import MICROS_PER_SECOND, floor_div, from_micros
from stopclock.ingest.flatten import flatten
from stopclock.schemas import TableSpec
from stopclock.sources.layers import LayeredTable
from stopclock.streaming.job import StreamJob

COUNT_COLUMNS = ("polls", "stop_rows", "late_rows")

SIGHTINGS = TableSpec(
    "vehicle_sightings",
    {
        "vehicle_id": "string",
        "slot": "bigint",
        "first_micros": "bigint",
        "last_micros": "bigint",
        **dict.fromkeys(COUNT_COLUMNS, "bigint"),
    },
    key=("vehicle_id", "slot"),
)


@dataclass(frozen=True)
class VehicleSessions(StreamJob):
    """Builds vehicle sessions that end after more than ``max_gap_seconds`` of inactivity.

    Without a watermark, Spark's session window would re-emit all sessions with every batch.
    Instead, each batch aggregates observations into time slots as long as the gap. A slot can't
    contain a session break, so sessions are sequences of slots. A late poll can merge two sessions.
    """

    name = "vehicle_sessions"

    max_gap_seconds: int = 1800

    @cached_property
    def sightings(self) -> LayeredTable:
        """Partial aggregates from each batch, by vehicle and time slot."""
        return self.warehouse.layered(SIGHTINGS)

    def transform(self, polls_df: DataFrame) -> DataFrame:
        return polls_df.dropDuplicates(["snapshot_id"])

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.has_stored(self.sightings, batch_id):
            # The batch must still be consumed so its polls are added to the deduplication state.
            batch_df.write.format("noop").mode("append").save()
            return
        observed_micros = unix_micros("observed_ts")
        is_delayed = is_late(col("arrival_delay"), self.settings.window)
        slots_df = (
            flatten(batch_df, self.settings)
            .where(is_non_empty(col("vehicle_id")))
            .groupBy(
                "vehicle_id",
                floor_div(
                    observed_micros, self.max_gap_seconds * MICROS_PER_SECOND
                ).alias("slot"),
            )
            .agg(
                F.min(observed_micros).alias("first_micros"),
                F.max(observed_micros).alias("last_micros"),
                count_distinct("snapshot_id").alias("polls"),
                count("*").alias("stop_rows"),
                count_if(is_delayed).alias("late_rows"),
            )
        )
        self.sightings.commit(slots_df, notes=self.note(batch_id))

    def result(self) -> DataFrame:
        slots_df = self.sightings.read().groupBy(*SIGHTINGS.key).agg(*_merged())
        # The window holds one row per slot, regardless of how often a vehicle is observed.
        vehicle_window = Window.partitionBy("vehicle_id").orderBy("slot")
        gap_micros = col("first_micros") - lag("last_micros").over(vehicle_window)
        return (
            slots_df.withColumn(
                "is_break", gap_micros > self.max_gap_seconds * MICROS_PER_SECOND
            )
            .withColumn("session", count_if("is_break").over(vehicle_window))
            .groupBy("vehicle_id", "session")
            .agg(*_merged())
            .select(
                "vehicle_id",
                from_micros(col("first_micros"), self.settings.time_zone).alias(
                    "session_start"
                ),
                from_micros(col("last_micros"), self.settings.time_zone).alias(
                    "session_end"
                ),
                *COUNT_COLUMNS,
            )
        )


def _merged() -> list[Column]:
    return [
        F.min("first_micros").alias("first_micros"),
        F.max("last_micros").alias("last_micros"),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
    ]
