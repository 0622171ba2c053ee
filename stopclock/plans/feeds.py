"""Queries for realtime feed ingestion."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopclock.analytics import predictions
from stopclock.ingest import health, upsert
from stopclock.ingest.archive import FeedArchive
from stopclock.ingest.cycle import ingest, ingest_decoded
from stopclock.ingest.flatten import get_latest_predictions, flatten_raw_fields
from stopclock.ingest.validation import deduplicate_polls, collect_rejected_items
from stopclock.plans.inputs import open_dataset
from stopclock.plans.options import Example
from stopclock.schemas import FACTS, VISIT_KEY
from stopclock.settings import DEFAULT_INGEST, IngestSettings, OnTimeWindow
from stopclock.sources.snapshot_files import (
    inspect_snapshot_files,
    write_snapshot_files,
)
from stopclock.sources.warehouse import Warehouse
from stopclock.streaming.replay import split_into_batches
from stopclock.workspace import checkpoint, make_unique_path, run_concurrently

POLL_RESULT_COLUMNS = (
    "trip_updates_count",
    "fetch_duration_ms",
    "error_message",
    "trip_feed_timestamp",
)


def ingest_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    early: int = DEFAULT_INGEST.window.early,
    late: int = DEFAULT_INGEST.window.late,
    max_feed_age: int = DEFAULT_INGEST.max_feed_age,
    time_zone: str = DEFAULT_INGEST.time_zone,
) -> DataFrame:
    """Decode, upsert and log the raw snapshots, then return the updated fact table."""
    dataset = open_dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    upsert.copy_facts(warehouse.facts, dataset.facts())
    settings = IngestSettings(OnTimeWindow(early, late), max_feed_age, time_zone)
    ingest(warehouse, dataset.snapshots(), settings)
    return warehouse.facts.read().select(*FACTS.columns)


def event_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the decoded feeds into the fact table and return the inserted or updated visits."""
    dataset = open_dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    fact_table = warehouse.facts
    _, staged_visits = run_concurrently(
        spark,
        lambda: upsert.copy_facts(fact_table, dataset.facts()),
        lambda: upsert.stage_incoming_visits(dataset.predictions()),
    )
    return upsert.upsert_with_changes(fact_table, staged_visits)


def concurrent_ingest(
    spark: SparkSession, data_dir: str, *, batches: int = 3
) -> DataFrame:
    """Ingest raw and decoded polls concurrently into one warehouse and return the poll log."""
    dataset = open_dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    health.import_poll_log(warehouse.poll_log, dataset.poll_log())

    def run_collector(name: str, ingest_fn: Callable, polls_df: DataFrame) -> None:
        collector_warehouse = Warehouse(spark, warehouse.root)
        settings = IngestSettings(collector=name)
        for batch_df in split_into_batches(polls_df, batches):
            ingest_fn(collector_warehouse, batch_df, settings, keep_newer=True)

    run_concurrently(
        spark,
        lambda: run_collector("raw", ingest, dataset.snapshots()),
        lambda: run_collector("decoded", ingest_decoded, dataset.feeds()),
    )
    return health.count_visits_per_poll(
        warehouse.poll_log.read(), warehouse.facts.read()
    )


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshots as gzip files in date directories and read them back as a DataFrame."""
    output_dir = make_unique_path(spark, "snapshots")
    write_snapshot_files(
        deduplicate_polls(open_dataset(spark, data_dir).snapshots()), output_dir
    )
    return inspect_snapshot_files(spark, output_dir)


def feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw snapshots and return their unmodified fields, one row per stop update."""
    return flatten_raw_fields(open_dataset(spark, data_dir).decoded_snapshots())


def feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the decoded feeds to one fact row per valid prediction, with its feed position."""
    return open_dataset(spark, data_dir).predictions().drop("observed_ts")


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that ingestion rejects from the decoded feeds, with the reason."""
    return collect_rejected_items(
        deduplicate_polls(open_dataset(spark, data_dir).feeds())
    )


def feed_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decoded feed's age at fetch time and whether it was stale."""
    return health.compute_feed_ages(open_dataset(spark, data_dir).feeds()).distinct()


def local_time_dimensions(
    spark: SparkSession, data_dir: str, *, time_zone: Example[str] = "Europe/London"
) -> DataFrame:
    """Return the timestamps, hour and weekday of each visit's latest prediction in a time zone."""
    predictions_df = open_dataset(spark, data_dir).predictions(time_zone)
    timestamp_columns = (
        "observed_at",
        "predicted_arrival",
        "predicted_departure",
        "feed_timestamp",
    )
    return get_latest_predictions(predictions_df).select(
        *VISIT_KEY, "snapshot_id", *timestamp_columns, "hour_of_day", "day_of_week"
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each raw snapshot: ok, fetch_failed or out_of_range."""
    outcomes_df = health.build_poll_outcomes(
        open_dataset(spark, data_dir).decoded_snapshots()
    )
    return outcomes_df.select(
        "snapshot_id", "polled_at", "outcome", *POLL_RESULT_COLUMNS
    )


def poll_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one row per raw snapshot to the poll log and return the updated log."""
    dataset = open_dataset(spark, data_dir)
    poll_log = Warehouse.scratch(spark).poll_log
    health.import_poll_log(poll_log, dataset.poll_log())
    health.append_polls(
        poll_log, checkpoint(health.build_poll_outcomes(dataset.decoded_snapshots()))
    )
    return poll_log.read().select(
        "poll_id", "snapshot_id", "polled_at", *POLL_RESULT_COLUMNS
    )


def feed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every fetched payload by poll date and return the archive manifest."""
    return _build_archive(spark, data_dir).manifest()


def archive_expiry(
    spark: SparkSession, data_dir: str, *, today: Example[date] = date(2025, 1, 24)
) -> DataFrame:
    """Archive the payloads, delete dates past the retention period and return a per-date report."""
    return _build_archive(spark, data_dir).expire(today)


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival prediction error against the final prediction, by route and horizon."""
    return predictions.compute_accuracy_by_horizon(
        open_dataset(spark, data_dir).predictions()
    )


def prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each visit's delays with its validity period."""
    history_table = Warehouse.scratch(spark).table(predictions.PREDICTION_HISTORY)
    history_table.overwrite_partitions(
        predictions.build_delay_history(open_dataset(spark, data_dir).predictions())
    )
    return history_table.read()


def arrival_board_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop's next three predicted arrivals as of every quarter hour."""
    return predictions.build_arrival_boards(open_dataset(spark, data_dir).predictions())


def _build_archive(spark: SparkSession, data_dir: str) -> FeedArchive:
    archive = FeedArchive(spark, make_unique_path(spark, "archive"))
    archive.add(open_dataset(spark, data_dir).snapshots())
    return archive
