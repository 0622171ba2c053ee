"""Delay alerts: one for each streak of consecutive polls that predicted a run to be late."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct

from stopclock.analytics.runs import filter_run_visits
from stopclock.functions.punctuality import effective_delay, is_late
from stopclock.ingest.flatten import flatten
from stopclock.operators.ordered import ordered_groups
from stopclock.operators.sizing import prepare_lookup_table
from stopclock.schemas import POLL_ORDER, RUN_KEY, TableSpec
from stopclock.settings import DEFAULT_WINDOW, OnTimeWindow
from stopclock.sources.layers import LayeredTable
from stopclock.sources.tables import get_partitions
from stopclock.streaming.job import StreamJob
from stopclock.workspace import checkpoint, run_concurrently

READINGS = TableSpec(
    "delay_readings",
    {
        "trip_id": "string",
        "service_date": "date",
        "observed_ts": "timestamp",
        "snapshot_id": "bigint",
        "observed_at": "timestamp_ntz",
        "delay": "int",
    },
    key=(*RUN_KEY, "snapshot_id"),
    partition_by="service_date",
)

ALERTS = TableSpec(
    "delay_alerts",
    {
        "trip_id": "string",
        "service_date": "date",
        "raised_snapshot_id": "bigint",
        "raised_at": "timestamp_ntz",
        "cleared_at": "timestamp_ntz",
        "readings": "bigint",
        "peak_delay": "int",
    },
    key=(*RUN_KEY, "raised_snapshot_id"),
    partition_by="service_date",
)


def delay_readings(predictions_df: DataFrame) -> DataFrame:
    """Return the maximum predicted delay per run and poll."""
    with_delay_df = filter_run_visits(predictions_df).where(
        effective_delay().isNotNull()
    )
    return with_delay_df.groupBy(*RUN_KEY, *POLL_ORDER, "observed_at").agg(
        F.max(effective_delay()).alias("delay")
    )


def build_alerts(
    readings_df: DataFrame, window: OnTimeWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Build one alert per streak of late readings, cleared by the next reading if there is one."""
    is_late_reading = is_late(col("delay"), window)
    poll_order = struct(*POLL_ORDER)
    return (
        ordered_groups(readings_df, RUN_KEY, POLL_ORDER)
        .with_next("next", "observed_at")
        .with_running_sum("stretch", (~is_late_reading).cast("int"))
        .rows.where(is_late_reading)
        .groupBy(*RUN_KEY, "stretch")
        .agg(
            min_by("snapshot_id", poll_order).alias("raised_snapshot_id"),
            min_by("observed_at", poll_order).alias("raised_at"),
            max_by("next.observed_at", poll_order).alias("cleared_at"),
            count("*").alias("readings"),
            F.max("delay").alias("peak_delay"),
        )
        .drop("stretch")
    )


class DelayAlerts(StreamJob):
    """Maintains the alert table from decoded feeds.

    A late-arriving poll can split an alert of any age. All readings are therefore stored in a table
    rather than in per-run state, and alerts are recomputed from it for the runs in each batch.
    """

    name = "delay_alerts"

    @cached_property
    def readings(self) -> LayeredTable:
        """The full history of readings, which may contain duplicates."""
        return self.warehouse.layered(READINGS)

    @cached_property
    def alerts(self) -> LayeredTable:
        """Alerts, replaced per run. A run that has had an alert always retains at least one."""
        return self.warehouse.layered(ALERTS, RUN_KEY)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(delay_readings(flatten(batch_df, self.settings)))
        existing_df = self.readings.read_partitions(
            get_partitions(incoming_df, READINGS)
        )

        def recompute_alerts() -> None:
            affected_runs_df = prepare_lookup_table(
                incoming_df.select(*RUN_KEY).distinct()
            )
            previous_df = existing_df.join(affected_runs_df, list(RUN_KEY), "left_semi")
            # Drop exact duplicates caused by redelivered polls or retried batches.
            history_df = checkpoint(previous_df.unionByName(incoming_df).distinct())
            self.alerts.commit(build_alerts(history_df, self.settings.window))

        run_concurrently(
            self.warehouse.spark,
            lambda: self.readings.commit(incoming_df),
            recompute_alerts,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
