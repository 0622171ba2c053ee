"""Streaming jobs that maintain the latest prediction per stop visit and an hourly summary."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, zeroifnull

from stopclock.functions.punctuality import has_arrival_delay, percentage
from stopclock.ingest.archive import FeedArchive
from stopclock.ingest.cycle import run_ingest_cycle
from stopclock.ingest.flatten import flatten, get_latest_predictions
from stopclock.ingest.health import find_unlogged_polls
from stopclock.ingest.upsert import upsert_predictions
from stopclock.ingest.validation import deduplicate_polls
from stopclock.operators.ranking import latest_per_key
from stopclock.operators.sizing import measure_size
from stopclock.schemas import (
    FACTS,
    HOURLY_SUMMARY,
    POLL_ORDER,
    PREDICTION_ORDER,
    STORED_FACTS,
    VISIT_KEY,
    TableSpec,
)
from stopclock.sources.feed_codec import decode_snapshots
from stopclock.sources.layers import LayeredTable
from stopclock.sources.tables import Partitions, get_partitions
from stopclock.streaming.job import StreamJob
from stopclock.workspace import checkpoint

VISIT_UPDATES = TableSpec(
    "visit_updates",
    {**FACTS.columns, "snapshot_id": "bigint"},
    VISIT_KEY,
    partition_by="service_date",
)

COUNTED_VISIT_COLUMNS = (
    *VISIT_KEY,
    *POLL_ORDER,
    "route_id",
    "hour_of_day",
    "arrival_delay",
    "is_on_time",
)
COUNTED_VISITS = TableSpec(
    "live_hourly_visits",
    {name: STORED_FACTS.columns[name] for name in COUNTED_VISIT_COLUMNS},
    VISIT_KEY,
    partition_by="service_date",
)

SUM_COLUMNS = ("total_observations", "on_time_count", "delay_seconds")
HOURLY_TOTALS = TableSpec(
    "live_hourly_summary",
    {name: FACTS.columns[name] for name in HOURLY_SUMMARY.key}
    | dict.fromkeys(SUM_COLUMNS, "bigint"),
    HOURLY_SUMMARY.key,
    partition_by="service_date",
)


@dataclass(frozen=True)
class LiveIngest(StreamJob):
    """Runs the ingest cycle on raw snapshots, using the fact table as its state.

    A late-arriving poll doesn't overwrite newer data. Each poll is applied exactly once, so
    restarts and redeliveries never undo a correction. If ``archive`` is set, payloads are archived
    before they are decoded.
    """

    name = "ingest"

    archive: FeedArchive | None = None

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        fact_table = self.warehouse.facts
        poll_log = self.warehouse.poll_log
        commit_metadata = self.note(batch_id)

        def upsert_batch(predictions_df: DataFrame) -> Partitions:
            if self.has_stored(fact_table, batch_id):
                return []
            return upsert_predictions(
                fact_table,
                predictions_df,
                True,
                self.settings.collector,
                commit_metadata,
            )

        if self.archive:
            self.archive.add(batch_df)
        polls_df = find_unlogged_polls(
            poll_log, deduplicate_polls(batch_df), self.settings
        )
        run_ingest_cycle(
            decode_snapshots(polls_df), upsert_batch, poll_log, self.settings
        )

    def result(self) -> DataFrame:
        return self.warehouse.facts.read().select(*FACTS.columns)


class LatestState(StreamJob):
    """Tracks the latest prediction per visit from decoded feeds in keyed state.

    Each batch emits only the visits that appear in it.
    """

    name = "latest_state"

    @cached_property
    def visits(self) -> LayeredTable:
        """The sink table for visit updates."""
        return self.warehouse.layered(VISIT_UPDATES, VISIT_KEY)

    def transform(self, polls_df: DataFrame) -> DataFrame:
        value_cols = [name for name in VISIT_UPDATES.columns if name not in VISIT_KEY]
        latest_prediction = max_by(
            struct(*value_cols), struct(*PREDICTION_ORDER)
        ).alias("latest")
        visits_df = (
            flatten(polls_df, self.settings).groupBy(*VISIT_KEY).agg(latest_prediction)
        )
        return visits_df.select(*VISIT_KEY, "latest.*")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.visits.commit(batch_df)

    def result(self) -> DataFrame:
        return self.visits.read()


class LiveHourlySummary(StreamJob):
    """Incrementally maintains an hourly summary of decoded feeds as predictions are revised.

    A revision can move a visit to another route or hour. The job therefore stores each visit's
    last aggregated row, so a batch can retract the old contribution and add the new one.
    """

    name = "hourly_summary"

    @cached_property
    def visits(self) -> LayeredTable:
        """The version of each visit currently included in the totals."""
        return self.warehouse.layered(COUNTED_VISITS, VISIT_KEY)

    @cached_property
    def totals(self) -> LayeredTable:
        """Totals by service date, route and hour."""
        return self.warehouse.layered(HOURLY_TOTALS, HOURLY_TOTALS.key)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(
            get_latest_predictions(flatten(batch_df, self.settings)).select(
                *COUNTED_VISIT_COLUMNS
            )
        )
        dates = get_partitions(incoming_df, COUNTED_VISITS)
        keys_df = measure_size(incoming_df.select(*VISIT_KEY)).rows
        previous_df = checkpoint(
            self.visits.read_partitions(dates).join(keys_df, [*VISIT_KEY], "left_semi")
        )
        latest_df = latest_per_key(
            incoming_df.unionByName(previous_df), VISIT_KEY, POLL_ORDER
        )

        # Commit the totals first: committing the visits replaces the rows needed for retraction.
        if not self.has_stored(self.totals, batch_id):
            join_keys = list(HOURLY_TOTALS.key)
            deltas_df = _aggregate_hourly_totals(
                _get_signed_contributions(latest_df, 1).union(
                    _get_signed_contributions(previous_df, -1)
                )
            )
            existing_totals_df = self.totals.read_partitions(dates).join(
                deltas_df, join_keys, "left_semi"
            )
            self.totals.commit(
                _aggregate_hourly_totals(deltas_df.unionByName(existing_totals_df)),
                notes=self.note(batch_id),
            )
        self.visits.commit(latest_df)

    def result(self) -> DataFrame:
        visit_count = col("total_observations")
        on_time_count = col("on_time_count")
        metrics = {
            "avg_delay_seconds": col("delay_seconds") / visit_count,
            "on_time_percentage": percentage(on_time_count, visit_count),
        }
        non_empty_totals_df = self.totals.read().where(visit_count > 0)
        return non_empty_totals_df.withColumns(metrics).select(*HOURLY_SUMMARY.columns)


def _get_signed_contributions(visits_df: DataFrame, sign: int) -> DataFrame:
    measures = lit(1), zeroifnull(col("is_on_time").cast("int")), col("arrival_delay")
    signed_measures = (
        (sign * measure.cast("bigint")).alias(name)
        for name, measure in zip(SUM_COLUMNS, measures)
    )
    return visits_df.where(has_arrival_delay()).select(
        *HOURLY_TOTALS.key, *signed_measures
    )


def _aggregate_hourly_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(*HOURLY_TOTALS.key).agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )
