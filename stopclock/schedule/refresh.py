"""Refresh stored timetables, validating first so an invalid file never overwrites a table."""

import logging
from contextlib import AbstractContextManager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, explode, lit, struct, zeroifnull

from stopclock.operators.ranking import latest_per_key
from stopclock.operators.sizing import measure_size
from stopclock.schedule.checks import validate_rows
from stopclock.schedule.downloads import DEFAULT_AGENCY, DOWNLOAD_ORDER, Downloads
from stopclock.schemas import SCHEDULE_FILES, TableSpec
from stopclock.session import overridden
from stopclock.sources.tables import get_partitions
from stopclock.sources.warehouse import Warehouse, agency_key
from stopclock.workspace import checkpoint, run_concurrently

logger = logging.getLogger(__name__)


def refresh_schedule(
    warehouse: Warehouse, downloads: Downloads, roll_back: bool = False
) -> DataFrame:
    """Apply downloads in chronological order and return each file's status and row count.

    A loaded file overwrites its agency's partition of the table; any other status leaves it
    unchanged. Only the latest loaded file per agency and table is therefore written. It is skipped
    if the stored data comes from a newer download, unless ``roll_back`` is set. Other agencies'
    files are not modified.
    """
    sources = _get_latest_loaded_files(downloads)
    if not roll_back:
        sources = _drop_superseded(sources, warehouse.schedule_sources.read())
    sources = checkpoint(sources.withColumn("agency_key", agency_key("agency_id")))
    # Commit sources first, so after a failure this download can be retried but older ones skip.
    warehouse.schedule_sources.commit(sources)
    sized_sources = measure_size(sources).rows
    agency_keys_by_table = dict(
        sources.groupBy("table_name").agg(collect_list("agency_key")).collect()
    )

    def write_table(file: TableSpec) -> None:
        table_sources = sized_sources.where(col("table_name") == file.name)
        df = downloads.typed_rows(file).join(table_sources, "archive_id")
        warehouse.schedule(file).replace_partitions(
            df, agency_keys_by_table.get(file.name, [])
        )

    run_concurrently(
        warehouse.spark, *(partial(write_table, file) for file in SCHEDULE_FILES)
    )
    return downloads.statuses.drop("downloaded_ts")


def load_text_rows(
    warehouse: Warehouse,
    file: TableSpec,
    raw_df: DataFrame,
    agency_id: str = DEFAULT_AGENCY,
) -> DataFrame:
    """Overwrite an agency's table if all rows are valid. Return all rows with ``problem`` added."""
    table = warehouse.schedule(file)
    validated_df = checkpoint(validate_rows(raw_df, file))
    invalid_df = validated_df.dropna(subset="problem")
    if error_counts := dict(invalid_df.groupBy("problem").count().collect()):
        logger.warning(
            "Kept the stored %s; the new rows have problems: %s",
            file.name,
            error_counts,
        )
    else:
        agency_cols = {
            "agency_id": lit(agency_id),
            "agency_key": agency_key(lit(agency_id)),
        }
        output_df = validated_df.withColumns({**agency_cols, "archive_id": lit(None)})
        partitions = get_partitions(
            warehouse.spark.range(1).withColumns(agency_cols), table.spec
        )
        table.replace_partitions(output_df, partitions)
    return validated_df


def count_stored_rows(warehouse: Warehouse, downloads: Downloads) -> DataFrame:
    """Return the row count and source archive of the six tables for each agency in ``downloads``.

    ``is_latest`` is false if a table comes from an earlier download or was never loaded.
    """

    def read_agency_ids(file: TableSpec) -> DataFrame:
        df = warehouse.schedule(file).read()
        return df.select("agency_id", lit(file.name).alias("table_name"))

    join_keys = ["agency_id", "table_name"]
    expected_tables = latest_per_key(
        downloads.editions, ["agency_id"], DOWNLOAD_ORDER
    ).select(
        "agency_id",
        explode(lit([file.name for file in SCHEDULE_FILES])).alias("table_name"),
        col("archive_id").alias("last_archive_id"),
    )
    with _small_file_read_conf(warehouse.spark):
        stored_df = reduce(DataFrame.unionByName, map(read_agency_ids, SCHEDULE_FILES))
        return checkpoint(
            expected_tables.join(_get_latest_loaded_files(downloads), join_keys, "left")
            .join(stored_df.groupBy(join_keys).count(), join_keys, "left")
            .select(
                *join_keys,
                col("archive_id").alias("source_archive_id"),
                zeroifnull("count").alias("row_count"),
                col("archive_id").eqNullSafe(col("last_archive_id")).alias("is_latest"),
            )
        )


def _small_file_read_conf(spark: SparkSession) -> AbstractContextManager:
    """Temporarily make read task counts scale with data size and cores, not with agency count.

    By default, Spark lists each agency's partition in a separate task and adds a 4 MB open cost
    per file.
    """
    cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
    }
    return overridden(spark, settings)


def _get_latest_loaded_files(downloads: Downloads) -> DataFrame:
    latest_df = latest_per_key(
        downloads.loaded_files(), ["agency_id", "table_name"], DOWNLOAD_ORDER
    )
    return latest_df.select("agency_id", "table_name", *DOWNLOAD_ORDER)


def _drop_superseded(sources: DataFrame, stored_sources: DataFrame) -> DataFrame:
    join_keys = ["agency_id", "table_name"]
    version = struct(*DOWNLOAD_ORDER)
    stored_sources = stored_sources.select(*join_keys, version.alias("stored"))
    joined_df = sources.join(stored_sources, join_keys, "left")
    return joined_df.where(col("stored").isNull() | (version >= col("stored"))).drop(
        "stored"
    )
