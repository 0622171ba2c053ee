"""Feed snapshots as one gzip file per poll: YYYYMMDD/trip_updates_YYYYMMDD_HHMMSS_ID.pb.gz.

The poll timestamp and ID are parsed from the file name, because copying changes modification times.
If the name has no ID, the timestamp digits are used instead. A file whose name has no valid
timestamp can't be ordered among the polls and is treated as a failed fetch at its modification
time.
"""

import gzip
import hashlib
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    try_make_timestamp_ntz,
    when,
    xxhash64,
)

from stopclock.functions.times import (
    format_yyyymmdd,
    time_stamp,
    to_instant,
    to_local_time,
)
from stopclock.sources.feed_codec import GZIP_ERRORS, GZIP_MAGIC
from stopclock.sources.files import Location, ExecutorFolder
from stopclock.sources.tasks import Records, map_records

FILE_NAME_PATTERN = (
    r"/trip_updates_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)(?:_(-?\d+))?\.pb\.gz\z"
)
FILE_OPTIONS = {"pathGlobFilter": "trip_updates_*.pb.gz", "recursiveFileLookup": "true"}
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
ROWS_PER_BATCH = 1024


def build_file_name(polled_at: Column, snapshot_id: Column | None = None) -> Column:
    """Build a poll's file name. Without an ID, polls in the same second get the same name."""
    suffix = [] if snapshot_id is None else [snapshot_id.cast("string")]
    stem = concat_ws("_", lit("trip_updates"), time_stamp(polled_at), *suffix)
    return concat(stem, lit(".pb.gz"))


def write_snapshot_files(
    snapshots: DataFrame, folder: str, time_zone: str = "UTC"
) -> int:
    """Write each payload to a file, gzipping it if needed, and return the number of files."""
    location = Location(snapshots.sparkSession, folder)
    location.make_folder()
    polled_at = to_local_time("observed_ts", time_zone)
    path = concat_ws(
        "/", format_yyyymmdd(polled_at), build_file_name(polled_at, col("snapshot_id"))
    )
    files = snapshots.where(col("payload").isNotNull()).select(
        path.alias("path"), "payload"
    )
    return map_records(
        files, partial(_write, location.uri), "path string", ROWS_PER_BATCH
    ).count()


def read_snapshot_files(
    spark: SparkSession, folder: str, time_zone: str = "UTC"
) -> DataFrame:
    """Read the files under a folder as snapshots ready for ingestion."""
    files = spark.read.format("binaryFile").options(**FILE_OPTIONS).load(folder)
    return _files_to_snapshots(files, time_zone)


def stream_snapshot_files(
    spark: SparkSession, folder: str, time_zone: str = "UTC"
) -> DataFrame:
    """Read files arriving under a folder as a streaming DataFrame of snapshots."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(FILE_SCHEMA)
        .options(**FILE_OPTIONS)
    )
    return _files_to_snapshots(reader.load(folder), time_zone)


def inspect_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its gzip validity and its decompressed size and hash."""
    files = read_snapshot_files(spark, folder).select(
        "snapshot_id", to_local_time("observed_ts").alias("polled_at"), "payload"
    )
    schema = (
        "snapshot_id bigint, polled_at timestamp_ntz, "
        "readable boolean, feed_bytes bigint, feed_sha256 string"
    )
    # Small files produce many scan tasks; rebalance to avoid Python startup overhead for each.
    return map_records(
        files.hint("rebalance"), _inspect_payloads, schema, ROWS_PER_BATCH
    )


def _files_to_snapshots(files: DataFrame, time_zone: str) -> DataFrame:
    *time_parts, parsed_id = (
        regexp_extract("path", FILE_NAME_PATTERN, group) for group in range(1, 8)
    )
    polled_at = try_make_timestamp_ntz(*(part.try_cast("int") for part in time_parts))
    snapshot_id = coalesce(
        parsed_id.try_cast("bigint"), concat(*time_parts).try_cast("bigint")
    )
    has_timestamp = polled_at.isNotNull()
    return files.select(
        when(has_timestamp, snapshot_id)
        .otherwise(xxhash64("path"))
        .alias("snapshot_id"),
        coalesce(to_instant(polled_at, time_zone), "modificationTime").alias(
            "observed_ts"
        ),
        when(has_timestamp, col("content")).alias("payload"),
        lit(None).cast("int").alias("fetch_duration_ms"),
    )


def _write(folder_uri: str, files: Records) -> Records:
    folder = ExecutorFolder(folder_uri)
    for path, payload in files:
        with folder.create(path) as stream:
            is_gzipped = payload.startswith(GZIP_MAGIC)
            stream.write(payload if is_gzipped else gzip.compress(payload, 6, mtime=0))
        yield (path,)


def _inspect_payloads(files: Records) -> Records:
    for *metadata, payload in files:
        try:
            content = gzip.decompress(payload)
        except (TypeError, *GZIP_ERRORS):
            yield (*metadata, False, None, None)
        else:
            yield (*metadata, True, len(content), hashlib.sha256(content).hexdigest())
