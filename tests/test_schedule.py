"""Tests for unpacking, parsing, loading and diffing timetables."""

import hashlib
from contextlib import suppress
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopclock.plans import timetables
from stopclock.schedule.diff import COMPARED_FILES, diff_editions
from stopclock.schedule.downloads import Downloads, scan_text
from stopclock.schedule.refresh import (
    load_text_rows,
    refresh_schedule,
    count_stored_rows,
)
from stopclock.schedule.timetable import Timetable
from stopclock.schemas import (
    ROUTES,
    SCHEDULE_ARCHIVES,
    SCHEDULE_FILES,
    STOPS,
    text_spec,
)
from stopclock.session import overridden
from stopclock.sources import schedule_files
from stopclock.sources.schedule_files import FOUND, MALFORMED, read_folder_records
from stopclock.sources.schedule_zips import unpack_archives
from tests import brute_force
from tests.builders import TIMETABLE_FILES, make_download, frame, read_rows, make_zip
from tests.comparison import assert_rows_equal, collect_rows

HEADER = "stop_id,stop_name,stop_lat,stop_lon\n"

# Stop file contents and expected records. None marks a deliberately malformed, synthetic file.
STOP_FILES = {
    "reordered": (
        '\ufeff"stop_lon",extra,stop_id,stop_lat,stop_name\r\n\r\n2,x,007, 1 ,""\r\n',
        [("007", None, " 1 ", "2")],
    ),
    "quoted": (
        HEADER + '#A,"Quay, ""Öst"" \\",,',
        [("#A", 'Quay, "Öst" \\', None, None)],
    ),
    "line break": (
        HEADER + 'A,"Two\r\n\nlines",1,2\n',
        [("A", "Two\r\n\nlines", "1", "2")],
    ),
    "long field": (
        HEADER + f'A,"{"x" * 200_000}",1,2\n',
        [("A", "x" * 200_000, "1", "2")],
    ),
    "header again": ("\n" + HEADER * 2, [tuple(STOPS.columns)]),
    "after a quote": (HEADER + 'A,"Main" St,1"2,3\n', [("A", "Main St", '1"2', "3")]),
    "lone return": (HEADER + 'A,B\rC,"\r",2\r\n', [("A", "B\rC", "\r", "2")]),
    "header alone": (HEADER, []),
    "no header": ("", None),
    "missing column": ("stop_id,stop_name,STOP_LAT,stop_lon\nA,B,1,2\n", None),
    "too many fields": (HEADER + "A,B,1,2\nC,D,1,2,3\n", None),
    "too few fields": (HEADER + "A,B,1,2\n \n", None),
    "unclosed quote": (HEADER + 'A,B,1,"2\n', None),
    "not utf-8": (HEADER + "A,\udce5,1,2\n", None),
}


def encoded(text: str) -> bytes:
    return text.encode(errors="surrogateescape")


def make_archives_df(spark, *downloads):
    return frame(spark, SCHEDULE_ARCHIVES, downloads)


def make_schedule_version(
    archive_id: int, agency_id: str = "north", day: int = 0, **overrides: str | None
) -> dict:
    members = TIMETABLE_FILES | {
        f"{name}.txt": content for name, content in overrides.items()
    }
    included_members = {
        name: content for name, content in members.items() if content is not None
    }
    return make_download(archive_id, make_zip(included_members), agency_id, day)


def refresh(warehouse, *downloads) -> dict[int, list[str]]:
    report_df = refresh_schedule(
        warehouse,
        Downloads.from_archives(make_archives_df(warehouse.spark, *downloads)),
    )
    statuses = {
        (row.archive_id, row.table_name): row.status for row in report_df.collect()
    }
    return {
        id: [statuses[id, file.name] for file in SCHEDULE_FILES] for id, _ in statuses
    }


@pytest.fixture(scope="module")
def sample_loads(sample_dir):
    return brute_force.loaded_files(read_rows(sample_dir, SCHEDULE_ARCHIVES))


@pytest.mark.parametrize("part_bytes", [7, schedule_files.PART_BYTES])
def test_zipped_files_are_parsed_by_header_or_rejected_entirely(
    spark, monkeypatch, part_bytes
):
    monkeypatch.setattr(schedule_files, "PART_BYTES", part_bytes)
    cases = list(enumerate(STOP_FILES.values()))
    downloads = (
        make_download(id, make_zip({"stops.txt": encoded(text)}))
        for id, (text, _) in cases
    )
    records_df, rejected_df = scan_text(make_archives_df(spark, *downloads), STOPS)
    assert_rows_equal(
        records_df, [(id, *row) for id, (_, rows) in cases for row in rows or []]
    )
    assert_rows_equal(
        rejected_df.select("archive_id"),
        [(id,) for id, (_, rows) in cases if rows is None],
    )
    assert ("the header lacks stop_lat",) in collect_rows(rejected_df.select("detail"))


def test_reports_every_rejected_file(spark, tmp_path, caplog):
    # Synthetic failures: stop files with missing columns, and zips with either member corrupted.
    valid_zip = make_zip({"stops.txt": HEADER + "A,Quay,1,2\n", "notes.txt": "remark"})
    payloads = [make_zip({"stops.txt": "broken"})] * 25
    payloads += [
        valid_zip.replace(b"Quay", b"QUAY"),
        valid_zip.replace(b"remark", b"REMARK"),
    ]
    archives_df = make_archives_df(
        spark, *(make_download(id, payload) for id, payload in enumerate(payloads))
    )
    report_path = str(tmp_path / "refused")
    records_df, _ = scan_text(archives_df, STOPS, report_path)
    assert_rows_equal(
        spark.read.parquet(report_path).select("archive_id"),
        [(id,) for id in range(27)],
    )
    assert (
        records_df.isEmpty()
        and f"27 archives, all listed in {report_path}" in caplog.text
    )


def test_file_splitting_preserves_records_and_validation_results(spark, monkeypatch):
    # Randomly generated records, some deliberately malformed.
    rng = Random(10)
    fields = ["", "é", 'a"b', '""', '"\n"', '"a,""\r\n"""'] * 20 + [
        '"',
        '"a"b',
        "a\rb",
        ",",
    ]
    files = [
        HEADER
        + "".join(
            ",".join(rng.choices(fields, k=4)) + rng.choice(["\n", "\r\n", "\n\n"])
            for _ in range(8)
        )
        for _ in range(200)
    ]
    expected = []
    for id, text in enumerate(files):
        with suppress(ValueError):
            expected += [
                (id, *stop)
                for stop in brute_force.parse_text_records(text.encode(), STOPS)
            ]
    monkeypatch.setattr(schedule_files, "PART_BYTES", 11)
    downloads = (
        make_download(id, make_zip({"stops.txt": text}))
        for id, text in enumerate(files)
    )
    records_df, rejected_df = scan_text(make_archives_df(spark, *downloads), STOPS)
    assert_rows_equal(records_df, expected)
    assert 50 < rejected_df.count() < 150


def test_batches_small_files_up_to_part_size(spark, monkeypatch):
    small_file, large_file = (
        encoded(HEADER + "A,Quay,1,2\n" * count) for count in (1, 50)
    )
    monkeypatch.setattr(schedule_files, "PART_BYTES", 4 * len(small_file))
    part_schema, record_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (schedule_files.PART_SCHEMA, schedule_files.RECORD_SCHEMA)
    )
    contents = enumerate([*[small_file] * 10, large_file, small_file])
    parts = [
        {"archive_id": id, "table_name": "stops", "content": text}
        for id, text in contents
    ]
    input_batches = [pa.RecordBatch.from_pylist(parts, part_schema)]
    batches = schedule_files._parse_batches(
        {"stops": list(STOPS.columns)}, record_schema, input_batches
    )
    ids = [batch["archive_id"].to_pylist() for batch in batches if len(batch)]
    assert ids == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9], [10] * 50, [11]]


@pytest.mark.parametrize("case", STOP_FILES)
def test_unpacked_and_zipped_files_parse_identically(spark, tmp_path, case):
    text, expected = STOP_FILES[case]
    (tmp_path / "stops.txt").write_bytes(encoded(text))
    result_rows = read_folder_records(
        spark, str(tmp_path), [STOPS], archive_id=0
    ).collect()
    statuses = sorted(row.verdict for row in result_rows if row.verdict)
    assert statuses == ([FOUND, MALFORMED] if expected is None else [FOUND])
    if expected is not None:
        assert_rows_equal([row.fields for row in result_rows if row.fields], expected)


def test_unpacking_prevents_path_traversal(spark, tmp_path):
    # Synthetic inputs: unsafe member names and a corrupt zip.
    names = [
        "a.txt",
        "docs/b.txt",
        "docs",
        "../../escape.txt",
        "/etc/escape.txt",
        "n" * 300,
        "a.txt",
    ]
    members = [
        ("docs/", ""),
        *((name, f"content {position}") for position, name in enumerate(names)),
    ]
    corrupt_zip = make_zip({"a.txt": "content"}).replace(b"content", b"CONTENT")
    payloads = (make_zip(members), corrupt_zip, None, make_zip({}))
    archives_df = make_archives_df(
        spark, *(make_download(id, payload) for id, payload in enumerate(payloads))
    )

    manifest_df = unpack_archives(archives_df, str(tmp_path / "with space"))
    assert_rows_equal(
        manifest_df.select("archive_id", "member_pos", "member_name"),
        [
            *((0, position, name) for position, name in enumerate(names)),
            (1, -1, None),
            (2, -1, None),
        ],
    )
    archive_dir = tmp_path / "with space" / "0"
    extracted_paths = {
        str(path.relative_to(archive_dir))
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert extracted_paths == {
        "a.txt",
        "docs/b.txt",
        *(f"@member-{position}" for position in (2, 3, 4, 5)),
    }
    assert (archive_dir / "a.txt").read_text() == "content 6"


def test_invalid_or_missing_file_preserves_existing_table(spark, warehouse):
    assert refresh(
        warehouse, make_schedule_version(1), make_schedule_version(2, "å/south")
    ) == {
        1: ["loaded"] * 6,
        2: ["loaded"] * 6,
    }
    second_version = make_schedule_version(
        3,
        routes=TIMETABLE_FILES["routes.txt"].replace("Harbour", "Beach"),
        stops=None,
        trips=TIMETABLE_FILES["trips.txt"].splitlines()[0],
        stop_times=TIMETABLE_FILES["stop_times.txt"] + "T1,02,C,,\n",
    )
    assert refresh(warehouse, second_version, make_download(4, None)) == {
        3: ["loaded", "absent", "loaded", "failed", "not_reached", "not_reached"],
        4: ["unreadable"] * 6,
    }
    north, south = (
        Timetable.stored(warehouse, agency) for agency in ("north", "å/south")
    )
    assert_rows_equal(north.routes(), [("007", "7", "Beach", 3)])
    assert_rows_equal(
        north.stop_times().select("arrival_time"), [("25:00:00",), ("25:10:00",)]
    )
    assert [north.load(file).count() for file in SCHEDULE_FILES] == [1, 2, 0, 2, 1, 1]
    assert [south.load(file).count() for file in SCHEDULE_FILES] == [1, 2, 1, 2, 1, 1]


def test_downloads_apply_chronologically_and_use_last_duplicate_member(
    spark, warehouse
):
    zip_with_duplicates = make_zip(
        [
            ("stops.txt", "broken"),
            ("stops.txt", HEADER + "new,,,\n"),
            ("x/trips.txt", ""),
        ]
    )
    statuses = refresh(
        warehouse,
        make_download(1, zip_with_duplicates, day=9),
        make_schedule_version(2, day=3),
    )
    assert statuses[1] == ["absent", "loaded", "absent", "absent", "absent", "absent"]
    assert_rows_equal(
        Timetable.stored(warehouse, "north").stops(), [("new", None, None, None)]
    )


def test_older_download_overwrites_newer_only_on_rollback(spark, warehouse):
    def get_route_name() -> str:
        return Timetable.stored(warehouse, "north").routes().first().route_long_name

    older_version = make_schedule_version(
        2, day=1, routes=TIMETABLE_FILES["routes.txt"].replace("Harbour", "Old")
    )
    refresh(
        warehouse,
        make_schedule_version(1, day=9),
        *(make_schedule_version(id, f"other {id}") for id in range(3, 23)),
    )
    files = set(Path(warehouse.schedule(ROUTES).path).rglob("*.parquet"))
    refresh(warehouse, older_version)
    assert get_route_name() == "Harbour"
    refresh_schedule(
        warehouse,
        Downloads.from_archives(make_archives_df(spark, older_version)),
        roll_back=True,
    )
    assert get_route_name() == "Old"
    assert sorted(file.exists() for file in files) == [False] + [True] * 20


def test_count_stored_rows_uses_fewer_tasks_than_agencies(spark, warehouse):
    sc = spark.sparkContext
    routes_zip = make_zip({"routes.txt": TIMETABLE_FILES["routes.txt"]})
    num_agencies = 40 + 6 * sc.defaultParallelism
    archives_df = make_archives_df(
        spark, *(make_download(id, routes_zip, str(id)) for id in range(num_agencies))
    )
    downloads = Downloads.from_archives(archives_df)
    refresh_schedule(warehouse, downloads)

    sc.setLocalProperty("spark.jobGroup.id", "counting")
    try:
        with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
            counts = count_stored_rows(warehouse, downloads).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("counting"))
    stages = map(tracker.getStageInfo, {id for job in jobs for id in job.stageIds})
    assert 0 < sum(stage.numCompletedTasks for stage in stages if stage) < num_agencies
    assert sum(row.row_count for row in counts) == num_agencies


def test_stored_counts_with_null_agencies_duplicate_downloads_and_empty_files(
    spark, warehouse
):
    # The stop file with missing columns is synthetic test data.
    archives_df = make_archives_df(
        spark,
        make_schedule_version(1, None),
        *[make_schedule_version(2, "twice")] * 2,
        make_schedule_version(3, "empty", stops=HEADER),
        make_schedule_version(4),
        make_schedule_version(5, stops="broken"),
        make_download(6, None, ""),
    )
    downloads = Downloads.from_archives(archives_df)
    refresh_schedule(warehouse, downloads)
    assert_rows_equal(
        count_stored_rows(warehouse, downloads)
        .where("table_name = 'stops'")
        .drop("table_name"),
        [
            (None, None, 0, False),
            ("twice", None, 0, False),
            ("empty", 3, 0, True),
            ("north", 4, 2, False),
            ("", None, 0, False),
        ],
    )


def test_text_rows_overwrite_table_only_if_all_are_valid(spark, warehouse, caplog):
    def load_routes(*routes):
        rows = (
            {"route_id": route_id, "route_type": route_type}
            for route_id, route_type in routes
        )
        load_text_rows(warehouse, ROUTES, frame(spark, text_spec(ROUTES), rows))
        return sorted(
            collect_rows(
                warehouse.schedule(ROUTES).read().select("route_id", "route_type")
            )
        )

    assert load_routes(("1", "3"), ("01", None)) == [("01", None), ("1", 3)]
    assert load_routes(("2", "3"), ("3", "3.0")) == [("01", None), ("1", 3)]
    assert "'bad_value': 1" in caplog.text
    assert load_routes(("2", " 0 ")) == [("2", 0)]
    assert load_routes() == []


def test_diff_ignores_csv_layout_and_number_formatting(spark):
    stop_times = TIMETABLE_FILES["stop_times.txt"]
    versions = (
        make_schedule_version(1, stops=HEADER + "A,Quay,0,2.5\nB,Hill,1,\n"),
        make_schedule_version(
            2,
            stops='x,stop_lon,stop_lat,stop_name,stop_id\r\n,"",1,Hill,B\r\n,25e-1,-0.0,Quay,A',
        ),
        make_schedule_version(3, stops="broken"),
        make_schedule_version(
            4,
            stops=HEADER + "A,quay,0,2.5\nC,Hill,1,\n",
            stop_times=stop_times + "T1,3,C,,\n",
        ),
    )
    changes_df = diff_editions(
        Downloads.from_archives(make_archives_df(spark, *versions))
    )
    assert_rows_equal(
        changes_df,
        [
            (4, "stops", "A", "north", 2, "changed"),
            (4, "stops", "B", "north", 2, "removed"),
            (4, "stops", "C", "north", 2, "added"),
            (4, "stop_times", "T1", "north", 2, "changed"),
        ],
    )


def test_sample_manifest_and_raw_stops_match_brute_force(spark, sample_dir):
    manifest, stops = [], []
    for row in read_rows(sample_dir, SCHEDULE_ARCHIVES):
        id, agency_id = row["archive_id"], row["agency_id"]
        archive = brute_force.open_zip(row["payload"])
        if archive is None:
            manifest.append((id, -1, agency_id, None, None, None))
            continue
        for position, name in enumerate(
            name for name in archive.namelist() if name[-1] != "/"
        ):
            content = archive.read(name)
            digest = hashlib.sha256(content).hexdigest()
            manifest.append((id, position, agency_id, name, len(content), digest))
        with suppress(KeyError, ValueError):
            stops += [
                (id, *stop)
                for stop in brute_force.parse_text_records(
                    archive.read("stops.txt"), STOPS
                )
            ]
    assert_rows_equal(timetables.schedule_unpack(spark, sample_dir), manifest)
    assert_rows_equal(timetables.schedule_csv_scan(spark, sample_dir), stops)


def test_sample_load_statuses_match_brute_force(spark, sample_dir, sample_loads):
    expected = [
        (
            source["archive_id"],
            file.name,
            source["agency_id"],
            status,
            None if rows is None else len(rows),
        )
        for source, file, status, rows in sample_loads
    ]
    assert_rows_equal(timetables.schedule_refresh(spark, sample_dir), expected)


def test_sample_row_counts_match_brute_force(spark, sample_dir, sample_loads):
    tables, latest_archive_ids = {}, {}
    for source, file, _, rows in sample_loads:
        latest_archive_ids[source["agency_id"]] = source["archive_id"]
        tables.setdefault((source["agency_id"], file.name), (None, 0))
        if rows is not None:
            tables[source["agency_id"], file.name] = (source["archive_id"], len(rows))
    expected = [
        (*key, id, count, id == latest_archive_ids[key[0]])
        for key, (id, count) in tables.items()
    ]
    assert_rows_equal(timetables.schedule_row_counts(spark, sample_dir), expected)


def test_sample_diff_matches_brute_force(spark, sample_dir, sample_loads):
    successful_loads = (
        load
        for load in sample_loads
        if load[2] == "loaded" and load[1] in COMPARED_FILES
    )
    histories = brute_force.group_rows(
        successful_loads, lambda load: (load[0]["agency_id"], load[1].name)
    )
    expected = []
    for (agency_id, table_name), history in histories.items():
        versions = [
            (source["archive_id"], brute_force.group_rows(rows, lambda row: row[0]))
            for source, _, _, rows in history
        ]
        for (old_id, old), (new_id, new) in pairwise(versions):
            for id in old.keys() | new.keys():
                if set(old.get(id, ())) != set(new.get(id, ())):
                    change_type = (
                        "added"
                        if id not in old
                        else "removed" if id not in new else "changed"
                    )
                    expected.append(
                        (new_id, table_name, id, agency_id, old_id, change_type)
                    )
    assert_rows_equal(timetables.schedule_diff(spark, sample_dir), expected)
