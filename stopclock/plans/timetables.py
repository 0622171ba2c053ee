"""Queries that load, compare and expand timetables."""

from pyspark.sql import DataFrame, SparkSession

from stopclock import schemas
from stopclock.plans.inputs import open_dataset
from stopclock.schedule import export, refresh, service
from stopclock.schedule.diff import diff_editions
from stopclock.schedule.downloads import Downloads, scan_text
from stopclock.schemas import TableSpec
from stopclock.sources.schedule_zips import unpack_archives
from stopclock.sources.warehouse import Warehouse
from stopclock.workspace import checkpoint, make_unique_path


def schedule_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all downloaded timetables into the six typed tables and return each file's status."""
    downloads = Downloads.from_archives(
        open_dataset(spark, data_dir).schedule_archives()
    )
    return refresh.refresh_schedule(Warehouse.scratch(spark), downloads)


def schedule_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all downloads and return the row count and source archive per agency and table."""
    warehouse = Warehouse.scratch(spark)
    downloads = Downloads.from_archives(
        open_dataset(spark, data_dir).schedule_archives()
    )
    refresh.refresh_schedule(warehouse, downloads)
    return refresh.count_stored_rows(warehouse, downloads)


def schedule_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each downloaded zip into a separate folder and list its members."""
    archives = open_dataset(spark, data_dir).schedule_archives()
    return checkpoint(unpack_archives(archives, make_unique_path(spark, "unpacked")))


def schedule_csv_scan(
    spark: SparkSession, data_dir: str, *, report: str | None = None
) -> DataFrame:
    """Read stops.txt from each zip as strings. Rejected files are listed in ``report``."""
    records, _ = scan_text(
        open_dataset(spark, data_dir).schedule_archives(), schemas.STOPS, report
    )
    return records


def operated_timetable_export(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Export the operated service as GTFS files and return the exported stop times."""
    folder = folder or make_unique_path(spark, "operated-timetable")
    export.export_operated_timetable(open_dataset(spark, data_dir).facts(), folder)
    return export.read_exported_stop_times(spark, folder)


def schedule_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities added, removed or changed in each version of an agency's timetable."""
    return diff_editions(
        Downloads.from_archives(open_dataset(spark, data_dir).schedule_archives())
    )


def load_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate routes.txt, and store it if all rows are valid."""
    return _load_timetable_file(spark, data_dir, schemas.ROUTES)


def load_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate stops.txt, and store it if all rows are valid."""
    return _load_timetable_file(spark, data_dir, schemas.STOPS)


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate trips.txt, and store it if all rows are valid."""
    return _load_timetable_file(spark, data_dir, schemas.TRIPS)


def load_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate stop_times.txt, and store it if all rows are valid."""
    return _load_timetable_file(spark, data_dir, schemas.STOP_TIMES)


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate calendar.txt, and store it if all rows are valid."""
    return _load_timetable_file(spark, data_dir, schemas.CALENDAR)


def load_calendar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate calendar_dates.txt, and store it if all rows are valid."""
    return _load_timetable_file(spark, data_dir, schemas.CALENDAR_DATES)


def service_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each service runs."""
    return service.service_dates(open_dataset(spark, data_dir).timetable())


def scheduled_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled trips, stop visits, service time and service span per route and date."""
    return service.compute_service_levels(open_dataset(spark, data_dir).timetable())


def _load_timetable_file(
    spark: SparkSession, data_dir: str, file: TableSpec
) -> DataFrame:
    raw_df = open_dataset(spark, data_dir).schedule_text(file)
    return refresh.load_text_rows(Warehouse.scratch(spark), file, raw_df)
