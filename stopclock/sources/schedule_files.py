"""Read the CSV files of zipped or extracted GTFS schedules into untyped records.

Files are UTF-8 with a header, an optional byte-order mark and LF or CRLF line endings. Columns are
selected by name in each file, and empty fields are null. Text after a closing quote is appended to
the field, and a carriage return not followed by a line feed is treated as field content.

Both readers return ``RECORD_SCHEMA`` rows. Data rows have ``fields``, ordered as in the file's
``TableSpec``. Every file also has a status row whose ``verdict`` says whether it was found, plus a
``MALFORMED`` row for each parse error, or an ``UNREADABLE`` row if its zip is corrupt. Records
from malformed or unreadable files must be ignored.
"""

import codecs
import csv
import io
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from operator import itemgetter
from typing import IO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    nullif,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopclock.schemas import TableSpec
from stopclock.sources.files import Location, ExecutorFolder
from stopclock.sources.schedule_zips import ZIP_ERRORS, verify_member_checksums
from stopclock.sources.tasks import Records, map_records

FOUND = "found"
ABSENT = "absent"
UNREADABLE = "unreadable"
MALFORMED = "malformed"

RECORD_SCHEMA = "archive_id bigint, table_name string, verdict string, detail string, fields array<string>"
PART_SCHEMA = "archive_id bigint, table_name string, verdict string, content binary"
PARTS_PER_BATCH = 64
PART_BYTES = 1 << 20

# Match a record through its line ending, whether or not it is well formed.
CSV_FIELD_PATTERN = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
CSV_RECORD_PATTERN = CSV_FIELD_PATTERN + rb"(?:," + CSV_FIELD_PATTERN + rb")*+\n"
FIRST_RECORD_RE = re.compile(rb"(?:\r?\n)*+(" + CSV_RECORD_PATTERN + rb")")
COMPLETE_RECORDS_RE = re.compile(rb'(?:[^"\n]*+\n|' + CSV_RECORD_PATTERN + rb")*+")
TERMINATED_FIELD_RE = re.compile(CSV_FIELD_PATTERN + rb"[,\n]")

# Arrow treats a bare carriage return as a line ending, so substitute a byte that UTF-8 never uses.
LONE_RETURN = re.compile(rb"\r(?!\n)")
STAND_IN = b"\xff"

WELL_FORMED_FIELD_PATTERN = r'(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)'


def read_zip_records(archives: DataFrame, files: Sequence[TableSpec]) -> DataFrame:
    """Read records from the top-level NAME.txt members, using the last of any duplicate names.

    A member can only be decompressed sequentially, so that task just splits it into parts. These
    are parsed in parallel across the cluster, so one large schedule doesn't cause a straggler.
    """
    split = partial(_split_zip_members, [file.name for file in files])
    parts = map_records(
        archives.select("archive_id", "payload"), split, PART_SCHEMA, PARTS_PER_BATCH
    )
    return _parse_parts(parts, files)


def read_folder_records(
    spark: SparkSession, folder: str, files: Sequence[TableSpec], archive_id: int
) -> DataFrame:
    """Read records from the NAME.txt files of an extracted schedule."""
    file_dfs = [_read_file_records(spark, folder, file, archive_id) for file in files]
    return reduce(DataFrame.unionByName, file_dfs)


def _read_file_records(
    spark: SparkSession, folder: str, file: TableSpec, archive_id: int
) -> DataFrame:
    """Read a file with Spark if every line is a valid record; otherwise split it and use Arrow."""
    path = f"{folder}/{file.name}.txt"
    metadata = {
        "archive_id": lit(archive_id).cast("bigint"),
        "table_name": lit(file.name),
    }
    metadata_df = spark.range(1, numPartitions=1).withColumns(metadata).drop("id")
    record_type = StructType.fromDDL(RECORD_SCHEMA)
    if not Location(spark, path).exists():
        return metadata_df.withColumn("verdict", lit(ABSENT)).to(record_type)

    header = _read_header_if_splittable(spark.read.text(path, lineSep="\n"))
    if header is None or not set(file.columns) <= set(header):
        split = partial(_split_files, Location(spark, folder).uri)
        return _parse_parts(
            map_records(metadata_df, split, PART_SCHEMA, PARTS_PER_BATCH), [file]
        )

    schema = ", ".join(f"`{name}` string" for name in header)
    raw_df = spark.read.csv(path, schema=schema, header=True, escape='"')
    fields = array(*(nullif(col(name), lit("")) for name in file.columns))
    records = (
        raw_df.select(fields.alias("fields")).withColumns(metadata).to(record_type)
    )
    return records.union(metadata_df.withColumn("verdict", lit(FOUND)).to(record_type))


def _read_header_if_splittable(lines: DataFrame) -> list[str] | None:
    lines = lines.where(~col("value").isin("", "\r"))
    first = (
        lines.where("_metadata.file_block_start = 0")
        .select(make_valid_utf8("value"))
        .first()
    )
    header = next(csv.reader(first[0].splitlines())) if first else []
    has_valid_names = all(name.isidentifier() for name in header)
    if (
        not header
        or not has_valid_names
        or len({name.lower() for name in header}) < len(header)
    ):
        return None
    pattern = rf"\A{WELL_FORMED_FIELD_PATTERN}(?:,{WELL_FORMED_FIELD_PATTERN}){{{len(header) - 1}}}\r?\z"
    is_well_formed = is_valid_utf8("value") & col("value").rlike(pattern)
    return header if lines.where(~is_well_formed).count() == 0 else None


def _parse_parts(parts: DataFrame, files: Sequence[TableSpec]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    parse = partial(
        _parse_batches, {file.name: list(file.columns) for file in files}, schema
    )
    return parts.hint("rebalance").mapInArrow(parse, RECORD_SCHEMA)


def _split_zip_members(table_names: Sequence[str], archives: Records) -> Records:
    """Split the requested members into parts and verify the checksums of the rest.

    Reading a member to the end also verifies it, so each member is decompressed only once.
    """
    for archive_id, payload in archives:
        try:
            archive = zipfile.ZipFile(io.BytesIO(payload or b""))
            unverified = set(archive.infolist())
            for table_name in table_names:
                if f"{table_name}.txt" not in archive.namelist():
                    yield (archive_id, table_name, ABSENT, None)
                    continue
                member = archive.getinfo(f"{table_name}.txt")
                unverified.remove(member)
                yield from _cut(archive_id, table_name, archive.open(member))
            verify_member_checksums(archive, unverified)
        except ZIP_ERRORS:
            yield from (
                (archive_id, table_name, UNREADABLE, None) for table_name in table_names
            )


def _split_files(folder_uri: str, files: Records) -> Records:
    for archive_id, table_name in files:
        yield from _cut(
            archive_id, table_name, ExecutorFolder(folder_uri).open(f"{table_name}.txt")
        )


def _cut(archive_id: int, table_name: str, stream: IO[bytes]) -> Records:
    """Split a file at record boundaries into parts that each start with the header."""
    yield (archive_id, table_name, FOUND, None)
    with stream:
        header, buffer = b"", stream.read(PART_BYTES).removeprefix(codecs.BOM_UTF8)
        while block := stream.read(PART_BYTES):
            if first_record := FIRST_RECORD_RE.match(buffer):
                end = COMPLETE_RECORDS_RE.match(buffer).end()
                yield (archive_id, table_name, None, header + buffer[:end])
                header, buffer = header or first_record.group(), buffer[end:]
            else:
                # Double the buffer to limit how often a very long record is rescanned.
                block += stream.read(len(buffer))
            buffer += block
    yield (archive_id, table_name, None, header + buffer)


def _parse_batches(
    columns: Mapping[str, Sequence[str]],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        status_rows = batch.filter(batch["verdict"].is_valid()).to_pylist()
        for group in _coalesce_parts(
            batch.filter(batch["verdict"].is_null()).to_pylist()
        ):
            valid_parts, tables = [], []
            for part in group:
                try:
                    tables.append(
                        _read_selected_columns(
                            part["content"], columns[part["table_name"]]
                        )
                    )
                except ValueError as error:
                    status_rows.append(
                        part | {"verdict": MALFORMED, "detail": f"{error!s:.200}"}
                    )
                else:
                    valid_parts.append(part)
            if valid_parts:
                yield _build_record_batch(valid_parts, tables, schema)
        yield pa.RecordBatch.from_pylist(status_rows, schema)


def _coalesce_parts(parts: Sequence[dict]) -> Iterator[list[dict]]:
    """Group parts by table, up to ``PART_BYTES`` per group. A larger part gets its own group.

    Most files are so small that per-batch overhead would exceed the cost of their records.
    """
    group, group_bytes = [], 0
    for part in sorted(parts, key=itemgetter("table_name")):
        fits = group_bytes + len(part["content"]) <= PART_BYTES
        if group and not (fits and part["table_name"] == group[0]["table_name"]):
            yield group
            group, group_bytes = [], 0
        group.append(part)
        group_bytes += len(part["content"])
    if group:
        yield group


def _build_record_batch(
    parts: Sequence[dict], tables: Sequence[pa.Table], schema: pa.Schema
) -> pa.RecordBatch:
    """Build a batch with one row per record in ``tables``, the columns selected from ``parts``."""
    records = pa.concat_tables(tables)
    num_rows, num_columns = records.shape
    column_major = pa.concat_arrays(
        [column.combine_chunks() for column in records.columns]
    )
    row_major_indices = (
        np.arange(num_rows * num_columns).reshape(num_columns, -1).T.ravel()
    )
    values = pc.replace_substring(column_major.take(row_major_indices), STAND_IN, b"\r")
    offsets = np.arange(0, len(values) + 1, num_columns, dtype=np.int32)
    fields = pa.ListArray.from_arrays(offsets, values.cast(pa.string()))

    part_indices = np.repeat(np.arange(len(parts)), [len(table) for table in tables])
    metadata = (
        pa.RecordBatch.from_pylist(parts, schema)
        .drop_columns("fields")
        .take(part_indices)
    )
    return pa.record_batch([*metadata.columns, fields], schema)


def _read_selected_columns(content: bytes, column_names: Sequence[str]) -> pa.Table:
    """Parse a part and select the given columns. Raise ``ValueError`` if it is malformed."""
    table = _read_all_columns(content)
    header = [column[0].as_py() for column in table.columns]
    if missing := [name for name in column_names if name.encode() not in header]:
        raise ValueError(f"the header lacks {', '.join(missing)}")
    selected = table.select([header.index(name.encode()) for name in column_names])
    return selected.slice(1).rename_columns(column_names)


def _read_all_columns(content: bytes) -> pa.Table:
    """Parse CSV content into binary columns, keeping the header as the first row."""
    content.decode()
    content = LONE_RETURN.sub(STAND_IN, content) + b"\n"
    if not COMPLETE_RECORDS_RE.fullmatch(content):
        raise ValueError("a quote is not closed")
    if not (first_record := FIRST_RECORD_RE.match(content)):
        raise ValueError("there is no header")
    names = [
        str(index)
        for index, _ in enumerate(TERMINATED_FIELD_RE.finditer(first_record[1]))
    ]
    return arrow_csv.read_csv(
        pa.py_buffer(content),
        arrow_csv.ReadOptions(
            use_threads=False, block_size=len(content) + 1, column_names=names
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.binary()),
            null_values=[""],
            strings_can_be_null=True,
        ),
    )
