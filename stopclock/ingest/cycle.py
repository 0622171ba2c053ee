"""The ingest cycle for a batch of snapshots: decode, flatten, upsert and log."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from stopclock.ingest.flatten import flatten
from stopclock.ingest.health import build_poll_outcomes, prepare_append
from stopclock.ingest.upsert import upsert_predictions
from stopclock.ingest.validation import deduplicate_polls
from stopclock.settings import DEFAULT_INGEST, IngestSettings
from stopclock.sources.feed_codec import decode_snapshots
from stopclock.sources.layers import LayeredTable
from stopclock.sources.tables import Partitions
from stopclock.sources.warehouse import Warehouse
from stopclock.workspace import checkpoint, run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Metrics for one ingested batch. The summaries for ``service_dates`` need to be rebuilt."""

    polls: int
    failed_polls: int
    stale_polls: int
    stop_rows: int
    service_dates: Partitions


def ingest(
    warehouse: Warehouse,
    snapshots: DataFrame,
    settings: IngestSettings = DEFAULT_INGEST,
    keep_newer: bool = False,
) -> IngestReport:
    """Upsert raw snapshots into the fact table and record each one in the poll log.

    ``keep_newer`` is passed to ``upsert_predictions``. Collectors with different names can ingest
    into the same warehouse concurrently.
    """
    return _ingest(
        warehouse, decode_snapshots(deduplicate_polls(snapshots)), settings, keep_newer
    )


def ingest_decoded(
    warehouse: Warehouse,
    feeds: DataFrame,
    settings: IngestSettings = DEFAULT_INGEST,
    keep_newer: bool = False,
) -> IngestReport:
    """Ingest polls that are already decoded and have no duration metrics. See ``ingest``."""
    null_durations = dict.fromkeys(
        ("fetch_duration_ms", "process_duration_ms"), lit(None).cast("int")
    )
    return _ingest(
        warehouse,
        deduplicate_polls(feeds).withColumns(null_durations),
        settings,
        keep_newer,
    )


def run_ingest_cycle(
    feeds: DataFrame,
    write_predictions: Callable[[DataFrame], Partitions],
    poll_log: LayeredTable,
    settings: IngestSettings,
) -> IngestReport:
    """Checkpoint deduplicated, decoded polls, write their predictions and then log the polls.

    A bad payload is recorded in the poll log and never fails the job. Polls are logged only after
    their facts are written, and both writes are idempotent, so a failed batch can be retried.
    """
    feeds = checkpoint(feeds)

    def prepare_poll_log() -> list:
        outcomes = checkpoint(build_poll_outcomes(feeds, settings))
        return run_concurrently(
            poll_log.spark,
            lambda: _totals(outcomes),
            lambda: prepare_append(poll_log, outcomes, settings),
        )

    service_dates, (totals, commit_poll_log) = run_concurrently(
        poll_log.spark,
        lambda: write_predictions(flatten(feeds, settings)),
        prepare_poll_log,
    )
    commit_poll_log()

    report = IngestReport(**totals.asDict(), service_dates=service_dates)
    if report.stale_polls:
        logger.warning(
            "%d feeds were over %d seconds old",
            report.stale_polls,
            settings.max_feed_age,
        )
    logger.info(
        "Ingested %(polls)d polls with %(stop_rows)d stop rows; %(failed_polls)d failed",
        totals.asDict(),
    )
    return report


def _ingest(
    warehouse: Warehouse, feeds: DataFrame, settings: IngestSettings, keep_newer: bool
) -> IngestReport:
    upsert = partial(
        upsert_predictions,
        warehouse.facts,
        keep_newer=keep_newer,
        collector=settings.collector,
    )
    return run_ingest_cycle(feeds, upsert, warehouse.poll_log, settings)


def _totals(outcomes: DataFrame) -> Row:
    is_ok = col("outcome") == "ok"
    return outcomes.agg(
        count("*").alias("polls"),
        count_if(~is_ok).alias("failed_polls"),
        count_if("is_stale").alias("stale_polls"),
        zeroifnull(F.sum(when(is_ok, col("trip_updates_count")))).alias("stop_rows"),
    ).first()
