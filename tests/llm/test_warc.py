"""Test WARC round trips, file layout and corruption handling with synthetic pages."""

import hashlib
import io
import random
import shutil
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from stopclock.llm.queries import warc_round_trip
from stopclock.llm.warc import (
    ArchiveSettings,
    read_archive,
    restore_pages,
    write_archive,
)
from stopclock.llm.warc_format import ArchiveReader, DamagedArchive
from tests.conftest import large_input_paths
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, pages, prose, stored

NOW = datetime(2024, 10, 24, tzinfo=UTC)
SMALL_FILE_SETTINGS = ArchiveSettings(file_bytes=3000, training_bytes=4000)
HTML_PAGES = [
    *EDGE_CASE_TEXTS,
    *["é" * 500] * 3,
    *["x" * 999] * 2,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    prose(random.Random(0), 400_000),
    *(f"<html><p>{prose(random.Random(seed), 200)}</p></html>" for seed in range(60)),
]
PAGE_ROWS = [
    (i - 2, f"https://example.com/{i}", html) for i, html in enumerate(HTML_PAGES)
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc")
    return (
        archive_dir,
        write_archive(
            pages(spark, PAGE_ROWS), str(archive_dir), NOW, SMALL_FILE_SETTINGS
        ).collect(),
    )


def expected_records(html_by_id: dict[int, str | None]) -> dict[int, tuple]:
    payloads = {page_id: (html or "").encode() for page_id, html in html_by_id.items()}
    canonical_ids = {
        payload: page_id
        for page_id, payload in sorted(payloads.items())
        if len(payload) >= 1000
    }
    records = {}
    for page_id, payload in payloads.items():
        canonical_id = canonical_ids.get(payload, page_id)
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        records[page_id] = (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_ref,
        )
    return records


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, archive):
    records = read_archive(spark, str(archive[0]))
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert index_by_id(records.select(*columns)) == expected_records(
        {row[0]: row[2] for row in PAGE_ROWS}
    )
    assert records.where("payload IS NULL").count() == 2
    assert index_by_id(restore_pages(records)) == {
        page_id: (url, html or "") for page_id, url, html in PAGE_ROWS
    }


def test_each_record_is_a_zstd_frame_using_the_embedded_dictionary(archive):
    archive_dir, index = archive
    assert len({entry.file for entry in index}) > 8
    for entry in index:
        content = (archive_dir / entry.file).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
        frame = content[entry.offset : entry.offset + entry.length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        record_at_offset = next(
            ArchiveReader(io.BytesIO(content)).records(entry.offset)
        )
        assert record_at_offset.fields["page-id"] == str(entry.page_id)


def test_dictionary_training_covers_all_sites_despite_oversized_first_page(
    spark, tmp_path
):
    rng = random.Random(1)
    templates = [rng.randbytes(1000).hex() for _ in range(4)]
    html = [
        prose(rng, 450_000),
        *(f"{template}<p>{n}</p>" for template in templates for n in range(300)),
    ]
    assert len(html[0]) > ArchiveSettings().training_bytes
    rows = [
        (page_id, f"https://example.com/{page_id}", page)
        for page_id, page in enumerate(html)
    ]
    index = write_archive(pages(spark, rows).coalesce(1), str(tmp_path), NOW)
    # A template missing from the dictionary would compress to at least 1000 bytes.
    assert max(entry.length for entry in index.where("page_id > 0").collect()) < 500


def test_ignores_orphan_files_and_rejects_corrupt_files(spark, archive, tmp_path):
    archive_dir = shutil.copytree(archive[0], tmp_path / "copy")
    last_entry = archive[1][-1]
    content = (archive_dir / last_entry.file).read_bytes()
    (archive_dir / "of-a-lost-task.warc.zst").write_bytes(content)
    assert read_archive(spark, str(archive_dir)).count() == len(PAGE_ROWS)

    # Simulate two kinds of corruption: truncation at a record boundary and a modified last byte.
    (archive_dir / last_entry.file).write_bytes(content[: last_entry.offset])
    with pytest.raises(PythonException, match="DamagedArchive"):
        read_archive(spark, str(archive_dir)).count()
    with pytest.raises(DamagedArchive):
        list(
            ArchiveReader(io.BytesIO(content[:-1] + bytes([content[-1] ^ 1]))).records()
        )


def test_handles_edge_case_urls_and_ids_without_broadcast(spark, tmp_path):
    html = "y" * 1000
    rows = [
        (1, None, html),
        (1, None, html),
        (2, "a b\r\nWARC-Type: é", html),
        (None, "u", "lost"),
    ]
    with large_input_paths(spark):
        write_archive(pages(spark, rows), str(tmp_path), NOW)
    assert index_by_id(
        read_archive(spark, str(tmp_path)).select("page_id", "url", "refers_to")
    ) == {
        1: ("about:blank", 2),
        2: ("a%20b%0D%0AWARC-Type:%20é", None),
    }


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    write_archive(pages(spark, []), str(tmp_path), NOW)
    assert read_archive(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException):
        write_archive(pages(spark, PAGE_ROWS[:1]), str(tmp_path), NOW)


def test_round_trip_preserves_sample_pages(spark, small_dir):
    expected = expected_records(stored(small_dir, "pages", "page_id", "html"))
    assert index_by_id(warc_round_trip(spark, small_dir)) == expected
