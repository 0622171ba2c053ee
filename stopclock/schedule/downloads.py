"""Parse downloaded timetables once and determine the load status of each file."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    get,
    lit,
    timestamp_millis,
    when,
)

from stopclock.schedule.checks import parse_values, get_value_error
from stopclock.schemas import SCHEDULE_FILES, TableSpec
from stopclock.sources.files import Location
from stopclock.sources.schedule_files import (
    ABSENT,
    MALFORMED,
    UNREADABLE,
    read_folder_records,
    read_zip_records,
)
from stopclock.sources.schedule_zips import read_zip_files
from stopclock.workspace import checkpoint, stage, store_report

logger = logging.getLogger(__name__)

DEFAULT_AGENCY = "default"
DOWNLOAD_ORDER = ("downloaded_ts", "archive_id")
UNPACKED_ARCHIVE_ID = 0


def get_record_columns(file: TableSpec) -> dict[str, Column]:
    """Map each column name to its element of a parsed record's ``fields`` array."""
    return {name: get("fields", index) for index, name in enumerate(file.columns)}


def dispatch_by_file(
    build_expr: Callable[[TableSpec], Column],
    files: Sequence[TableSpec] = SCHEDULE_FILES,
) -> Column:
    """Select an expression by the row's ``table_name``, so all files are handled in one pass."""
    return coalesce(
        *(when(col("table_name") == file.name, build_expr(file)) for file in files)
    )


@dataclass(frozen=True)
class Downloads:
    """Download metadata (``editions``: ID, agency, timestamp) and parsed files (``records``)."""

    editions: DataFrame
    records: DataFrame

    @classmethod
    def from_archives(cls, archives: DataFrame) -> Self:
        """Parse a DataFrame of zip archives."""
        records = read_zip_records(archives, SCHEDULE_FILES)
        return cls(archives.drop("payload"), stage(records, "timetables", "table_name"))

    @classmethod
    def from_location(
        cls, spark: SparkSession, location: str, agency_id: str | None = None
    ) -> Self:
        """Parse a zip, a folder of zips or an unpacked timetable, timestamped by file mtime."""
        Location(spark, location).require()
        members = (
            Location(spark, f"{location}/{file.name}.txt") for file in SCHEDULE_FILES
        )
        modified_times = [
            member.modified_millis() for member in members if member.exists()
        ]
        if not modified_times:
            return cls.from_archives(read_zip_files(spark, location, agency_id))
        metadata_df = spark.range(1).select(
            lit(UNPACKED_ARCHIVE_ID).cast("bigint").alias("archive_id"),
            lit(agency_id or DEFAULT_AGENCY).alias("agency_id"),
            timestamp_millis(lit(max(modified_times))).alias("downloaded_ts"),
        )
        records = read_folder_records(
            spark, location, SCHEDULE_FILES, UNPACKED_ARCHIVE_ID
        )
        return cls(metadata_df, stage(records, "timetables", "table_name"))

    @cached_property
    def statuses(self) -> DataFrame:
        """One row per download and file, with its ``status`` and, if loaded, its ``row_count``.

        Statuses in order of precedence: unreadable (not a valid zip); not_reached (an earlier
        file failed); absent; failed (the file is malformed, is missing a column or has an
        invalid row); loaded.
        """
        load_order = dispatch_by_file(lambda file: lit(SCHEDULE_FILES.index(file)))
        preceding_files_window = (
            Window.partitionBy("archive_id")
            .orderBy(load_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        status = (
            when(col("is_unreadable"), "unreadable")
            .when(bool_or("is_failed").over(preceding_files_window), "not_reached")
            .when(col("is_absent"), "absent")
            .when(col("is_failed"), "failed")
            .otherwise("loaded")
        )
        status_df = (
            self._findings()
            .withColumn("status", status)
            .join(self.editions, "archive_id")
        )
        row_count = when(col("status") == "loaded", col("records")).alias("row_count")
        return checkpoint(
            status_df.select(
                "archive_id",
                "table_name",
                "agency_id",
                "downloaded_ts",
                "status",
                row_count,
            )
        )

    def loaded_files(self) -> DataFrame:
        """Return the rows of ``statuses`` for files that are eligible to be stored."""
        return self.statuses.where(col("status") == "loaded")

    def typed_rows(self, file: TableSpec) -> DataFrame:
        """Return a file's typed records and ``archive_id`` from all downloads, in any status."""
        is_record = (col("table_name") == file.name) & col("verdict").isNull()
        parsed_cols = parse_values(file, get_record_columns(file))
        return self.records.where(is_record).select("archive_id", *parsed_cols.values())

    def _findings(self) -> DataFrame:
        def build_key(file: TableSpec) -> Column:
            parsed_cols = parse_values(file, get_record_columns(file))
            return array(*(parsed_cols[name].cast("string") for name in file.key))

        read_error = col("verdict")
        value_error = dispatch_by_file(
            lambda file: get_value_error(file, get_record_columns(file))
        )
        key_stats = self.records.groupBy(
            "archive_id", "table_name", "verdict", dispatch_by_file(build_key)
        ).agg(
            count_if(read_error.isNull()).alias("records"),
            bool_or(read_error.isNull() & value_error.isNotNull()).alias("has_problem"),
        )
        is_invalid = (
            read_error.eqNullSafe(MALFORMED) | col("has_problem") | (col("records") > 1)
        )
        return key_stats.groupBy("archive_id", "table_name").agg(
            F.sum("records").alias("records"),
            bool_or(read_error.eqNullSafe(UNREADABLE)).alias("is_unreadable"),
            bool_or(read_error.eqNullSafe(ABSENT)).alias("is_absent"),
            bool_or(is_invalid).alias("is_failed"),
        )


def scan_text(
    archives: DataFrame, file: TableSpec, report_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read one file from each zip as strings, and return its records and the rejected files.

    The list of rejected files is also written to ``report_dir``, which defaults to a new folder.
    """
    records = stage(read_zip_records(archives, [file]), "timetable-text")
    errors_df = records.where(col("verdict").isin(MALFORMED, UNREADABLE))
    detail = F.min(coalesce("detail", lit("the zip is not intact"))).alias("detail")
    rejected_df, report_dir = store_report(
        errors_df.groupBy("archive_id").agg(detail), "refused", report_dir
    )
    if count := rejected_df.count():
        logger.warning(
            "Refused %s.txt of %d archives, all listed in %s",
            file.name,
            count,
            report_dir,
        )
    raw_cols = (value.alias(name) for name, value in get_record_columns(file).items())
    accepted_df = records.where(col("verdict").isNull()).join(
        errors_df, "archive_id", "left_anti"
    )
    return accepted_df.select("archive_id", *raw_cols), rejected_df
