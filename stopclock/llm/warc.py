"""Read and write pages as dictionary-compressed WARC files with payload deduplication.

Each task writes its own files, which start with a dictionary trained on a sample of all pages. An
archive is a directory of these files plus a Parquet index of their records. Spark commits the index
only once, so orphan files from failed or retried tasks are never indexed or read.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    xxhash64,
)
from zstandard import ZstdCompressionDict

from stopclock.llm.frames import (
    SLICE_BYTES,
    BatchColumns,
    deduplicate_by_id,
    lookup,
    map_batches,
    slice_batches,
    to_utf8_bytes,
)
from stopclock.llm.task_files import TaskFiles
from stopclock.llm.warc_format import (
    ArchiveReader,
    ArchiveWriter,
    DamagedArchive,
    Record,
    serialize,
    train_dictionary,
)
from stopclock.sources.files import Location

INDEX_SCHEMA = "page_id long, file string, offset long, length long"
RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
CONTENT_LENGTH_PATTERN = re.compile(rb"(?i)\ncontent-length:\s*(\d+)")
UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
DEFAULT_URL = "about:blank"
SAMPLED_PAGES = 1024
# Truncate sampled pages to this size so that one long page can't dominate the training data.
SAMPLED_PAGE_BYTES = 32 << 10


@dataclass(frozen=True)
class ArchiveSettings:
    """Archive options, with sizes in bytes.

    The dictionary is trained on about ``training_bytes`` of sampled records.
    """

    min_revisit_bytes: int = 1000
    file_bytes: int = 256 << 20
    dictionary_bytes: int = 110 << 10
    training_bytes: int = 2 << 20
    level: int = 3


class SerializedRecord(NamedTuple):
    """A page id and its serialized WARC record."""

    page_id: int
    record: bytes


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime,
    settings: ArchiveSettings = ArchiveSettings(),
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to a WARC archive and return the record index.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id is stored as a response record and the rest as revisit records. Null html becomes an empty
    payload, a null or empty url becomes ``about:blank``, and spaces and control characters in a url
    are percent-encoded. Pages are deduplicated with ``frames.deduplicate_by_id``, and other columns
    are ignored. Empty input produces an empty index and no WARC files. The write fails if
    ``archive_dir`` already contains an index.
    """
    spark = pages.sparkSession
    location = Location(spark, archive_dir)
    location.make_folder()
    uri = location.uri
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(
        dictionary: bytes, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[BatchColumns]:
        rows = (
            row for batch in slice_batches(batches, "html") for row in batch.to_pylist()
        )
        entries = (
            SerializedRecord(row["page_id"], _serialize_page(date, **row))
            for row in rows
        )
        for first_entry in entries:
            yield _write_file(
                TaskFiles(uri), dictionary, first_entry, entries, date, settings
            )

    columns = col("page_id").cast("long"), col("url").cast("string"), "html"
    unique_pages = deduplicate_by_id(
        pages.select(*columns), "page_id", "html"
    ).withColumn("html", to_utf8_bytes("html"))
    pages_with_originals = _with_originals(unique_pages, settings.min_revisit_bytes)
    dictionary = _train_dictionary_from_sample(
        pages_with_originals.where(_is_sampled(unique_pages)), date, settings
    )
    index = map_batches(
        pages_with_originals, partial(write_partition, dictionary), INDEX_SCHEMA
    )
    index.write.parquet(f"{archive_dir}/index")
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index, which maps each page to its record's file, frame offset and frame length."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the records of an archive. A corrupt or truncated file fails the job.

    For a response, the size and SHA-1 digest describe the bytes actually read. A revisit has a null
    ``payload`` and reports the size and digest from its headers; ``refers_to`` is the id of the
    page whose response contains the payload.
    """
    uri = Location(spark, archive_dir).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for file_info in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TaskFiles(uri).open(file_info["file"]) as stream:
                records = ArchiveReader(stream).records()
                page_records = (
                    record for record in records if "page-id" in record.fields
                )
                missing_count = file_info["count"]
                while rows := [
                    _record_to_row(record)
                    for record in _take(page_records, SLICE_BYTES)
                ]:
                    missing_count -= len(rows)
                    yield {name: [row[name] for row in rows] for name in rows[0]}
            if missing_count:
                raise DamagedArchive(
                    f"{file_info['file']} lacks {missing_count} records of its index"
                )

    files = read_index(spark, archive_dir).groupBy("file").count()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(
        files.repartition(num_partitions), read_partition, RECORDS_SCHEMA
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild ``page_id``, ``url`` and ``html``, resolving revisits to their response payloads."""
    responses = records.where("record_type = 'response'")
    payloads = responses.select(col("page_id").alias("holder"), "payload")
    pages = records.select(
        "page_id", "url", coalesce("refers_to", "page_id").alias("holder")
    )
    html = col("payload").cast("string").alias("html")
    return pages.join(payloads, "holder").select("page_id", "url", html)


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the canonical page's id and url as ``original`` to pages with duplicate payloads."""
    pages = pages.withColumn("content", sha2("html", 256))
    originals = (
        pages.where(octet_length("html") >= min_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    return pages.join(lookup(originals.drop("copies")), "content", "left").drop(
        "content"
    )


def _is_sampled(pages: DataFrame) -> Column:
    """Return a predicate that selects the ``SAMPLED_PAGES`` pages with the lowest id hashes."""
    id_hash = xxhash64("page_id")
    lowest_hashes = (
        pages.select(id_hash.alias("draw")).orderBy("draw").limit(SAMPLED_PAGES)
    )
    return id_hash <= lit(lowest_hashes.agg(F.max("draw")).first()[0])


def _train_dictionary_from_sample(
    sample: DataFrame, date: str, settings: ArchiveSettings
) -> bytes:
    """Train a dictionary on the sample in id-hash order. Return empty bytes for an empty sample."""
    truncated_columns = {
        name: substring(name, 1, SAMPLED_PAGE_BYTES) for name in ("url", "html")
    }
    table = (
        sample.withColumns(truncated_columns)
        .withColumn("draw", xxhash64("page_id"))
        .toArrow()
    )
    sorted_rows = table.sort_by("draw").drop_columns("draw").to_pylist()
    entries = (
        SerializedRecord(row["page_id"], _serialize_page(date, **row))
        for row in sorted_rows
    )
    records = [entry.record for entry in _take(entries, settings.training_bytes)]
    if not records:
        return b""
    return train_dictionary(
        records, settings.dictionary_bytes, settings.level
    ).as_bytes()


def _serialize_page(
    date: str,
    page_id: int,
    url: str | None,
    html: bytes,
    original: dict[str, Any] | None,
) -> bytes:
    http_header = HTTP_HEADER_TEMPLATE.format(len(html)).encode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(date, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(html).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original is None or original["page_id"] == page_id:
        return serialize(fields, http_header + html)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(date, original["page_id"], original["url"]),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": original["page_id"],
    }
    return serialize(fields | revisit_fields, http_header)


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url or DEFAULT_URL)


def _take(items: Iterator[tuple[Any, bytes]], byte_budget: int) -> list:
    """Consume and return items until their total size reaches or exceeds ``byte_budget``."""
    batch = []
    for item in items:
        batch.append(item)
        byte_budget -= len(item[1])
        if byte_budget <= 0:
            break
    return batch


def _write_file(
    files: TaskFiles,
    dictionary: bytes,
    first_entry: SerializedRecord,
    remaining_entries: Iterator[SerializedRecord],
    date: str,
    settings: ArchiveSettings,
) -> BatchColumns:
    """Write at least one entry to a new file, stopping at ``file_bytes``, and return its index."""
    filename, stream = files.create(".warc.zst")
    warcinfo_fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    with stream:
        writer = ArchiveWriter(stream, ZstdCompressionDict(dictionary), settings.level)
        writer.add(
            serialize(
                warcinfo_fields,
                b"software: stopclock\r\nformat: WARC File Format 1.1\r\n",
            )
        )
        index = [(first_entry.page_id, filename, *writer.add(first_entry.record))]
        while writer.size < settings.file_bytes and (
            entry := next(remaining_entries, None)
        ):
            index.append((entry.page_id, filename, *writer.add(entry.record)))
    return dict(zip(("page_id", "file", "offset", "length"), zip(*index)))


def _record_to_row(record: Record) -> dict[str, Any]:
    fields = record.fields
    http_header, _, payload = record.block.partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    is_revisit = fields["warc-type"] == "revisit"
    if not is_revisit and hashlib.sha1(payload).digest() != digest:
        raise DamagedArchive(
            f"the payload of page {fields['page-id']} doesn't match its digest"
        )
    return {
        "page_id": int(fields["page-id"]),
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": int(fields["refers-to-page-id"]) if is_revisit else None,
        "payload_bytes": (
            int(CONTENT_LENGTH_PATTERN.search(http_header)[1])
            if is_revisit
            else len(payload)
        ),
        "payload_digest": digest.hex(),
        "payload": None if is_revisit else payload,
    }
