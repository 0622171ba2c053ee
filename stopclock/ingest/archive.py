"""Archive of every raw, undecoded feed payload, from which history can be rebuilt."""

import logging
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2

from stopclock.functions.times import date_literals, format_yyyymmdd, to_local_time
from stopclock.ingest.validation import deduplicate_polls
from stopclock.schemas import SNAPSHOTS
from stopclock.settings import ARCHIVE_RETENTION_DAYS
from stopclock.sources.files import ManagedFolder
from stopclock.sources.snapshot_files import build_file_name
from stopclock.sources.tables import Table, get_partitions
from stopclock.workspace import checkpoint

logger = logging.getLogger(__name__)

ARCHIVE = replace(
    SNAPSHOTS,
    name="feed_archive",
    columns={**SNAPSHOTS.columns, "archive_date": "date"},
    partition_by="archive_date",
    sort_by=("observed_ts",),
)


class FeedArchive:
    """Raw payloads stored as compressed Parquet, partitioned by local poll date."""

    def __init__(self, spark: SparkSession, root: str, time_zone: str = "UTC") -> None:
        self._table = Table(spark, root, ARCHIVE, compression="zstd")
        self._time_zone = time_zone
        self._own_folders: dict[date, ManagedFolder] = {}

    def add(self, snapshots: DataFrame) -> None:
        """Append payloads that are not yet archived, including corrupt and empty ones."""
        table = self._table
        poll_date = to_local_time("observed_ts", self._time_zone).cast("date")
        fetched = snapshots.dropna(subset="payload").withColumn(
            "archive_date", poll_date
        )
        dates = get_partitions(fetched, ARCHIVE)
        archived_ids = table.read_partitions(dates).select("snapshot_id")
        for day in set(dates).difference(table.stored_among(dates)):
            self._own_folders[day] = ManagedFolder(
                table.spark, table.partition_path(day)
            )
        table.append(
            deduplicate_polls(fetched).join(archived_ids, "snapshot_id", "left_anti")
        )

    def compact(self, day: date) -> None:
        """Compact the small files that streaming writes leave in a date partition."""
        self._table.compact([day])

    def snapshots(self) -> DataFrame:
        """Return the archived snapshots, ready for re-ingestion."""
        return self._table.read().select(*SNAPSHOTS.columns)

    def manifest(self) -> DataFrame:
        """Return the date, file name, size and hash of each archived snapshot."""
        polled_at = to_local_time("observed_ts", self._time_zone)
        return self._table.read().select(
            "snapshot_id",
            format_yyyymmdd("archive_date").alias("archive_date"),
            build_file_name(polled_at).alias("archive_name"),
            length("payload").cast("bigint").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_sha256"),
        )

    def expire(
        self, today: date, retention_days: int = ARCHIVE_RETENTION_DAYS
    ) -> DataFrame:
        """Apply the retention policy and report each partition's size before and after.

        Only partitions created by this instance are deleted. Expired partitions from earlier runs
        are logged and left to the storage lifecycle policy, so a wrong path or date can't
        destroy the only copy of the history.
        """
        table = self._table
        stats_before = checkpoint(
            table.read()
            .groupBy("archive_date")
            .agg(
                count("*").alias("snapshots"),
                F.sum(length("payload")).alias("payload_bytes"),
            )
        )
        cutoff_date = today - timedelta(days=retention_days)
        deleted_dates = []
        for day in get_partitions(
            stats_before.where(col("archive_date") < cutoff_date), ARCHIVE
        ):
            if day in self._own_folders:
                self._own_folders.pop(day).remove()
                deleted_dates.append(day)
            else:
                logger.warning(
                    "%s is past retention and can be deleted", table.partition_path(day)
                )
        stats_after = (
            table.read().groupBy("archive_date").agg(count("*").alias("snapshots_left"))
        )
        return (
            stats_before.withColumn(
                "expired", col("archive_date").isin(date_literals(deleted_dates))
            )
            .join(stats_after, "archive_date", "left")
            .fillna({"snapshots_left": 0})
        )
