"""Input datasets for the built-in queries, backed by a Parquet directory or a warehouse."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stopclock import schemas
from stopclock.ingest.archive import FeedArchive
from stopclock.ingest.flatten import flatten
from stopclock.ingest.validation import deduplicate_polls
from stopclock.schedule.downloads import DEFAULT_AGENCY
from stopclock.schedule.timetable import Timetable
from stopclock.schemas import TableSpec, text_spec
from stopclock.settings import IngestSettings
from stopclock.sources.feed_codec import decode_snapshots
from stopclock.sources.files import Location
from stopclock.sources.tables import create_empty_df
from stopclock.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dataset:
    """Tables stored as NAME.parquet. Schemas are explicit, so opening one triggers no Spark job."""

    spark: SparkSession
    folder: str

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table described by ``spec`` from the dataset directory."""
        df = self.spark.read.schema(spec.ddl).parquet(
            f"{self.folder}/{spec.name}.parquet"
        )
        return df.selectExpr(*spec.columns)

    def facts(self) -> DataFrame:
        """Read the delay fact table, one row per stop visit."""
        return self.read(schemas.FACTS)

    def poll_log(self) -> DataFrame:
        """Read the poll health log, one row per poll."""
        return self.read(schemas.POLL_LOG)

    def snapshots(self) -> DataFrame:
        """Read the raw polls, which may contain duplicates."""
        return self.read(schemas.SNAPSHOTS)

    def feeds(self) -> DataFrame:
        """Read the decoded polls, which may contain duplicates."""
        return self.read(schemas.FEEDS)

    def decoded_snapshots(self) -> DataFrame:
        """Deduplicate and decode the raw polls."""
        return decode_snapshots(deduplicate_polls(self.snapshots()))

    def predictions(self, time_zone: str = "UTC") -> DataFrame:
        """Deduplicate the decoded polls and flatten them into prediction rows."""
        return flatten(
            deduplicate_polls(self.feeds()), IngestSettings(time_zone=time_zone)
        )

    def schedule_archives(self) -> DataFrame:
        """Read the downloaded timetable zip archives."""
        return self.read(schemas.SCHEDULE_ARCHIVES)

    def rider_journeys(self) -> DataFrame:
        """Read the riders' requested journeys."""
        return self.read(schemas.RIDER_JOURNEYS)

    def trip_blocks(self) -> DataFrame:
        """Read the vehicle block assignments, or return an empty DataFrame if the table is missing."""
        spec = schemas.TRIP_BLOCKS
        table_exists = Location(
            self.spark, f"{self.folder}/{spec.name}.parquet"
        ).exists()
        return self.read(spec) if table_exists else create_empty_df(self.spark, spec)

    def schedule_text(self, file_spec: TableSpec) -> DataFrame:
        """Read one timetable file's records as unparsed strings."""
        return self.read(text_spec(file_spec))

    def timetable(self) -> Timetable:
        """Load the timetable that corresponds to the fact table."""
        return Timetable.from_text(self.schedule_text)


class WarehouseDataset(Dataset):
    """A dataset backed by warehouse tables. Polls are read from the raw feed archive."""

    def facts(self) -> DataFrame:
        return self._warehouse().facts.read().select(*schemas.FACTS.columns)

    def poll_log(self) -> DataFrame:
        return self._warehouse().poll_log.read().select(*schemas.POLL_LOG.columns)

    def snapshots(self) -> DataFrame:
        return FeedArchive(self.spark, self.folder).snapshots()

    def feeds(self) -> DataFrame:
        return decode_snapshots(self.snapshots()).select(*schemas.FEEDS.columns)

    def timetable(self) -> Timetable:
        return Timetable.stored(self._warehouse(), DEFAULT_AGENCY)

    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.folder)


def open_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Open a directory as a dataset, treating it as a warehouse if it has a stored fact table."""
    is_warehouse = Location(spark, f"{data_dir}/{schemas.STORED_FACTS.name}").exists()
    return (
        WarehouseDataset(spark, data_dir) if is_warehouse else Dataset(spark, data_dir)
    )
