"""Compute poll outcomes and feed ages, and maintain the poll log."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    explode,
    lit,
    try_subtract,
    unix_seconds,
    when,
    zeroifnull,
)

from stopclock.functions.times import from_seconds, to_local_time, week_start
from stopclock.ingest.validation import (
    has_out_of_range_time,
    valid_stop_count,
    poll_rejection_reason,
)
from stopclock.operators.constraints import require_constraints
from stopclock.operators.ordered import ordered_groups
from stopclock.schemas import POLL_LOG, POLL_ORDER
from stopclock.settings import DEFAULT_INGEST, MAX_FEED_AGE_SECONDS, IngestSettings
from stopclock.sources.layers import Commit, LayeredTable, WriteConflict
from stopclock.sources.tables import get_partitions
from stopclock.workspace import checkpoint

# Poll log error messages. A payload that can't be decoded counts as a failed fetch.
FETCH_FAILED_MESSAGE = "Failed to fetch feed"
OUT_OF_RANGE_MESSAGE = "A time, direction or stop sequence in the feed is out of range"

# Commit metadata key under which each poll log commit records the highest poll id so far.
LAST_POLL_ID_KEY = "last_poll_id"


def is_stale(max_age: int = MAX_FEED_AGE_SECONDS) -> Column:
    """Check whether a feed was over ``max_age`` seconds old; false if it has no header time."""
    stale_cutoff = unix_seconds("observed_ts") - max_age
    return coalesce(col("header.timestamp") < stale_cutoff, lit(False))


def compute_feed_ages(
    feeds: DataFrame, settings: IngestSettings = DEFAULT_INGEST
) -> DataFrame:
    """Return each decoded feed's age at fetch time; negative if its header time is in the future."""
    return feeds.where(col("decode_error").isNull()).select(
        "snapshot_id",
        to_local_time("observed_ts", settings.time_zone).alias("observed_at"),
        try_subtract(unix_seconds("observed_ts"), "header.timestamp").alias(
            "age_seconds"
        ),
        is_stale(settings.max_feed_age).alias("is_stale"),
    )


def build_poll_outcomes(
    feeds: DataFrame, settings: IngestSettings = DEFAULT_INGEST
) -> DataFrame:
    """Return one health row per row of ``decode_snapshots``, including failed and empty polls.

    ``trip_updates_count`` is the number of stop rows before visits are deduplicated. It is
    null if the poll couldn't be decoded or has an out-of-range timestamp.
    """
    rejection_reason = col("fault")
    is_ok = rejection_reason.isNull()
    is_decode_error = rejection_reason.eqNullSafe("decode_error")
    is_countable = is_ok | (~is_decode_error & ~has_out_of_range_time())
    header_time = from_seconds(coalesce("header.timestamp", lit(0)), settings.time_zone)
    return feeds.withColumn("fault", poll_rejection_reason()).select(
        "observed_ts",
        "snapshot_id",
        to_local_time("observed_ts", settings.time_zone).alias("polled_at"),
        when(is_ok, "ok")
        .when(is_decode_error, "fetch_failed")
        .otherwise(rejection_reason)
        .alias("outcome"),
        when(is_countable, valid_stop_count()).alias("trip_updates_count"),
        when(is_ok, col("fetch_duration_ms")).alias("fetch_duration_ms"),
        when(is_ok, col("process_duration_ms")).alias("process_duration_ms"),
        when(is_decode_error, FETCH_FAILED_MESSAGE)
        .when(~is_ok, OUT_OF_RANGE_MESSAGE)
        .alias("error_message"),
        when(~is_decode_error, header_time).alias("trip_feed_timestamp"),
        is_stale(settings.max_feed_age).alias("is_stale"),
    )


def find_unlogged_polls(
    log: LayeredTable,
    polls: DataFrame,
    settings: IngestSettings,
    as_of: Commit | None = None,
) -> DataFrame:
    """Return the collector's polls missing from the log, reading only nearby week partitions."""
    poll_date = to_local_time("observed_ts").cast("date")
    # Look one day either side, since a poll may have been logged in any time zone.
    week = explode(
        array(*(week_start(date_add(poll_date, offset)) for offset in (-1, 1)))
    )
    week_partitions = get_partitions(polls.select(week.alias("poll_week")), log.spec)
    logged = log.read_partitions(week_partitions, as_of)
    logged_ids = logged.where(col("collector") == settings.collector).select(
        "snapshot_id"
    )
    return polls.join(logged_ids, "snapshot_id", "left_anti")


def append_polls(
    log: LayeredTable, outcomes: DataFrame, settings: IngestSettings = DEFAULT_INGEST
) -> None:
    """Append the polls that aren't in the log yet, so retries are idempotent.

    Ids continue from the highest stored id, in poll order, and are reassigned after a write
    conflict. ``outcomes`` is read several times, so checkpoint it first.
    """
    prepare_append(log, outcomes, settings)()


def prepare_append(
    log: LayeredTable, outcomes: DataFrame, settings: IngestSettings
) -> Callable[[], None]:
    """Run the read-only phase of ``append_polls`` and return a function that commits the rows."""

    def assign_poll_ids() -> tuple[Commit, DataFrame, int]:
        base_commit = log.latest()
        unlogged = checkpoint(find_unlogged_polls(log, outcomes, settings, base_commit))
        ranked = ordered_groups(unlogged, [], POLL_ORDER).with_rank("rank").rows
        poll_id = col("rank") + base_commit.notes.get(LAST_POLL_ID_KEY, 0)
        rows = ranked.withColumns(
            {"poll_id": poll_id, "collector": lit(settings.collector)}
        )
        return base_commit, _with_poll_week(rows), require_constraints(rows, log.spec)

    def commit_with_retry(base_commit: Commit, rows: DataFrame, row_count: int) -> None:
        while row_count:
            try:
                log.commit(
                    rows,
                    notes={
                        LAST_POLL_ID_KEY: base_commit.notes.get(LAST_POLL_ID_KEY, 0)
                        + row_count
                    },
                    based_on=base_commit,
                )
                return
            except WriteConflict:
                base_commit, rows, row_count = assign_poll_ids()

    return partial(commit_with_retry, *assign_poll_ids())


def import_poll_log(log: LayeredTable, history: DataFrame) -> None:
    """Import externally logged health rows with their original ids, which must not be in use."""
    base_commit = log.latest()
    null_lineage = dict.fromkeys(("snapshot_id", "collector"), lit(None))
    rows = _with_poll_week(history.select(*POLL_LOG.columns).withColumns(null_lineage))
    combined = log.read().unionByName(rows)
    require_constraints(combined, log.spec)
    log.commit(
        rows,
        notes={LAST_POLL_ID_KEY: combined.agg(F.max("poll_id")).first()[0]},
        based_on=base_commit,
    )


def count_visits_per_poll(log: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each logged poll with the number of stored facts that it wrote.

    Imported polls get the collector ``stored`` and use their poll id as ``source_id``.
    """
    join_keys = ["collector", "snapshot_id"]
    return log.join(facts.groupBy(join_keys).count(), join_keys, "left").select(
        coalesce("collector", lit("stored")).alias("collector"),
        coalesce("snapshot_id", "poll_id").alias("source_id"),
        "poll_id",
        "polled_at",
        col("error_message").isNotNull().alias("failed"),
        zeroifnull("count").alias("visits_held"),
    )


def _with_poll_week(df: DataFrame) -> DataFrame:
    return df.withColumn("poll_week", week_start("polled_at"))
