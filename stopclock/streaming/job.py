"""Shared support for streaming jobs: file source, query lifecycle and idempotent batch writes."""

import json
import signal
import time
from abc import ABC, abstractmethod
from dataclasses import dataclass
from threading import Event, Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stopclock.schemas import TableSpec
from stopclock.session import overridden
from stopclock.settings import DEFAULT_INGEST, POLL_INTERVAL_SECONDS, IngestSettings
from stopclock.sources.files import Location
from stopclock.sources.layers import LayeredTable
from stopclock.sources.warehouse import Warehouse

# A query copies its session's config on startup, so queries must start one at a time.
_query_start_lock = Lock()


def read_table_stream(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that land in ``path`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(spec.ddl)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def run_until_signalled(query: StreamingQuery) -> None:
    """Await query termination. On SIGINT or SIGTERM, stop after the current batch commits."""
    stop_requested = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(1) and not stop_requested.is_set():
            pass
        last_progress = str(query.lastProgress)
        while (
            query.status["isTriggerActive"] and str(query.lastProgress) == last_progress
        ):
            time.sleep(0.1)
        query.stop()
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for jobs that stream polls into a warehouse, which also holds their checkpoints.

    A failed batch is retried after a restart, so ``write`` must be idempotent.
    """

    name: ClassVar[str]

    warehouse: Warehouse
    settings: IngestSettings = DEFAULT_INGEST

    def start(
        self,
        polls_df: DataFrame,
        interval_seconds: int | None = POLL_INTERVAL_SECONDS,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. With no interval, it processes available polls and stops.

        The number of state partitions is fixed on the first start and defaults to the session's
        number of shuffle partitions.
        """
        trigger = {"processingTime": f"{interval_seconds} seconds"}
        writer = (
            self.transform(polls_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.write)
            .option("checkpointLocation", self._progress_folder())
            .trigger(
                **({"availableNow": True} if interval_seconds is None else trigger)
            )
        )
        conf_overrides = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with _query_start_lock, overridden(polls_df.sparkSession, conf_overrides):
            return writer.start()

    def transform(self, polls_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful ones, before the sink."""
        return polls_df

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of ``transform``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last batch."""

    def note(self, batch_id: int) -> dict[str, str]:
        """Return the commit metadata that serves as a batch's idempotency key.

        It includes the query ID, since batch IDs restart from 0 if the checkpoint is lost.
        """
        metadata_file = Location(
            self.warehouse.spark, f"{self._progress_folder()}/metadata"
        )
        query_id = json.loads(metadata_file.read_text())["id"]
        return {f"{self.name}/{self.settings.collector}": f"{query_id}/{batch_id}"}

    def has_stored(self, table: LayeredTable, batch_id: int) -> bool:
        """Return whether a previous attempt already committed this batch with its ``note``."""
        return self.note(batch_id).items() <= table.latest().notes.items()

    def _progress_folder(self) -> str:
        return f"{self.warehouse.root}/_progress/{self.name}/{self.settings.collector}"
