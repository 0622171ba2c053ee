"""Discover, validate and extract GTFS schedule zip archives."""

import hashlib
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit, split, xxhash64

from stopclock.sources.files import Location, ExecutorFolder
from stopclock.sources.tasks import Records, map_records

MANIFEST_SCHEMA = (
    "archive_id bigint, member_pos int, agency_id string, "
    "member_name string, size_bytes bigint, sha256 string"
)
MEMBERS_PER_BATCH = 1024
BLOCK_BYTES = 1 << 20
MAX_PATH_LENGTH = 200
SAFE_NAME_RE = re.compile(r"[A-Za-z0-9_][A-Za-z0-9_. -]*")

# Exceptions that zipfile raises for corrupt, encrypted or unsupported archives.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_zip_files(
    spark: SparkSession, location: str, agency_id: str | None = None
) -> DataFrame:
    """Read a zip, or all zips under a folder, using modification times as download timestamps.

    If ``agency_id`` is omitted, it is taken from the name of each zip's parent folder.
    """
    reader = spark.read.format("binaryFile")
    files = reader.load(location, pathGlobFilter="*.zip", recursiveFileLookup=True)
    folder_name = element_at(split("path", "/"), -2)
    return files.select(
        xxhash64("path", "modificationTime").alias("archive_id"),
        (folder_name if agency_id is None else lit(agency_id)).alias("agency_id"),
        col("modificationTime").alias("downloaded_ts"),
        col("content").alias("payload"),
    )


def unpack_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Extract each zip into ``folder/ARCHIVE_ID`` when the returned manifest is evaluated.

    A missing or corrupt zip produces one row at position -1. To prevent path traversal, a member
    whose name isn't a safe relative path is stored as ``@member-POSITION``.
    """
    uri = Location(archives.sparkSession, folder).uri
    payloads = archives.select("archive_id", "agency_id", "payload").hint("rebalance")
    return map_records(
        payloads, partial(_extract_archives, uri), MANIFEST_SCHEMA, MEMBERS_PER_BATCH
    )


def open_valid_zip(payload: bytes | None) -> zipfile.ZipFile | None:
    """Return the opened zip if every member passes checksum verification, otherwise None."""
    if payload is None:
        return None
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        verify_member_checksums(archive, archive.infolist())
    except ZIP_ERRORS:
        return None
    return archive


def verify_member_checksums(
    archive: zipfile.ZipFile, members: Iterable[zipfile.ZipInfo]
) -> None:
    """Raise one of ``ZIP_ERRORS`` if any member fails checksum verification."""
    for member in members:
        for _ in _read_blocks(archive, member):
            pass


def _read_blocks(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> Iterator[bytes]:
    with archive.open(member) as stream:
        yield from iter(partial(stream.read, BLOCK_BYTES), b"")


def _extract_archives(folder_uri: str, archives: Records) -> Records:
    folder = ExecutorFolder(folder_uri)
    for archive_id, agency_id, payload in archives:
        archive = open_valid_zip(payload)
        if archive is None:
            yield (archive_id, -1, agency_id, None, None, None)
            continue
        members = [
            member for member in archive.infolist() if not member.filename.endswith("/")
        ]
        paths = _sanitize_paths([member.filename for member in members])
        for position, (member, path) in enumerate(zip(members, paths)):
            digest, size = hashlib.sha256(), 0
            with folder.create(f"{archive_id}/{path}") as stream:
                for block in _read_blocks(archive, member):
                    digest.update(block)
                    size += stream.write(block)
            yield (
                archive_id,
                position,
                agency_id,
                member.filename,
                size,
                digest.hexdigest(),
            )


def _sanitize_paths(names: Sequence[str]) -> list[str]:
    folders = {str(parent) for name in names for parent in PurePosixPath(name).parents}

    def is_safe(name: str) -> bool:
        has_safe_segments = all(
            SAFE_NAME_RE.fullmatch(segment) for segment in name.split("/")
        )
        return (
            has_safe_segments and len(name) <= MAX_PATH_LENGTH and name not in folders
        )

    return [
        name if is_safe(name) else f"@member-{position}"
        for position, name in enumerate(names)
    ]
