"""Change detection between consecutive versions of each agency's timetable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_or, col, explode, when

from stopclock.operators.ordered import ordered_groups
from stopclock.schedule.checks import parse_values
from stopclock.schedule.downloads import (
    DOWNLOAD_ORDER,
    Downloads,
    dispatch_by_file,
    get_record_columns,
)
from stopclock.schemas import ROUTES, STOP_TIMES, STOPS, TRIPS, TableSpec

COMPARED_FILES = (ROUTES, STOPS, TRIPS, STOP_TIMES)


def diff_editions(downloads: Downloads) -> DataFrame:
    """Return the routes, stops, trips and per-trip stop times each file added, removed or changed.

    Rows are compared after parsing, so differences in layout or quoting are ignored. Comparing
    row by row avoids hashing or collecting each trip's stop times into a list.
    """
    is_compared = col("table_name").isin([file.name for file in COMPARED_FILES])
    records = downloads.records.where(col("verdict").isNull() & is_compared).select(
        col("archive_id").alias("file_id"),
        "table_name",
        dispatch_by_file(
            lambda file: get_record_columns(file)[file.key[0]], COMPARED_FILES
        ).alias("entity_id"),
        dispatch_by_file(_canonical_row, COMPARED_FILES).alias("content"),
    )
    entity_key = (
        "archive_id",
        "table_name",
        "entity_id",
        "agency_id",
        "previous_archive_id",
    )
    is_new = col("file_id") == col("archive_id")
    presence_df = (
        records.join(_pair_successive_files(downloads), ["file_id", "table_name"])
        .groupBy(*entity_key, "content")
        .agg(bool_or(is_new).alias("in_new"), bool_or(~is_new).alias("in_old"))
    )
    change_type = (
        when(~bool_or("in_old"), "added")
        .when(~bool_or("in_new"), "removed")
        .when(bool_or(col("in_old") != col("in_new")), "changed")
    )
    return (
        presence_df.groupBy(*entity_key)
        .agg(change_type.alias("change"))
        .where(col("change").isNotNull())
    )


def _pair_successive_files(downloads: Downloads) -> DataFrame:
    """Return two rows per pair of consecutive loaded files, one with each archive's ``file_id``."""
    return (
        ordered_groups(
            downloads.loaded_files(), ["agency_id", "table_name"], DOWNLOAD_ORDER
        )
        .with_previous("previous", "archive_id")
        .rows.where(col("previous").isNotNull())
        .select(
            "archive_id",
            "table_name",
            "agency_id",
            col("previous.archive_id").alias("previous_archive_id"),
            explode(array("previous.archive_id", "archive_id")).alias("file_id"),
        )
    )


def _canonical_row(file: TableSpec) -> Column:
    # Adding zero normalizes -0.0 to 0.0, which would otherwise cast to different strings.
    values = (
        (value + 0.0).alias(name) if file.columns[name] == "double" else value
        for name, value in parse_values(file, get_record_columns(file)).items()
    )
    return array(*(value.cast("string") for value in values))
