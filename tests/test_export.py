"""Tests for exporting the operated timetable as GTFS files."""

from pyspark.sql.functions import udf

from stopclock.schedule import export
from stopclock.schedule.checks import validate_rows, filter_valid_rows
from stopclock.schedule.export import (
    export_operated_timetable,
    read_exported_stop_times,
    read_exported,
)
from stopclock.schedule.quality import find_stop_time_errors
from stopclock.schemas import CALENDAR_DATES, FACTS, STOP_TIMES, TRIPS
from stopclock.session import overridden
from tests import brute_force
from tests.builders import make_fact, frame, run
from tests.comparison import assert_rows_equal

EDGE_CASE_IDS = [
    " spaced ",
    'Quay, "Öst" \\',
    "two\r\nlines\n",
    "#\x00",
    '""',
    "\ufeffnull",
]


def test_export_preserves_edge_case_ids_and_passes_validation(spark, tmp_path):
    minutes = [0, 5, 3, 1000, 1001, 1002]
    facts = [
        *run(' T,"1"', list(zip(EDGE_CASE_IDS, minutes)), route_id="é "),
        *run("lone", [("A", 0), ("", 1), ("B", -481), ("C", 5520)]),
        *run("", [("A", 0), ("B", 1)]),
        *run("unrouted", [("A", 0)], route_id=""),
        make_fact("untimed"),
    ]
    reject_counts = export_operated_timetable(frame(spark, FACTS, facts), str(tmp_path))
    assert reject_counts == {
        "no_trip_id": 2,
        "no_route_id": 1,
        "no_stop_id": 1,
        "no_times": 1,
        "time_off_the_clock": 2,
        "only_stop_of_trip": 1,
    }

    expected_times = [
        "08:00:00",
        "08:05:00",
        "08:05:00",
        "24:40:00",
        "24:41:00",
        "24:42:00",
    ]
    assert_rows_equal(
        read_exported_stop_times(spark, str(tmp_path)),
        [
            ('20241007: T,"1"', sequence, "20241007", "é ", stop_id, time, time)
            for sequence, (stop_id, time) in enumerate(
                zip(EDGE_CASE_IDS, expected_times), start=1
            )
        ],
    )
    for spec in TRIPS, CALENDAR_DATES, STOP_TIMES:
        raw_df = read_exported(spark, str(tmp_path), spec)
        parts = (part.read_bytes() for part in (tmp_path / spec.name).glob("*.csv"))
        assert_rows_equal(
            raw_df,
            [
                row
                for part in parts
                for row in brute_force.parse_text_records(part, spec)
            ],
        )
        assert (
            validate_rows(raw_df, spec).dropna(subset="problem").isEmpty()
            and not raw_df.isEmpty()
        )
    assert find_stop_time_errors(filter_valid_rows(raw_df, STOP_TIMES)).isEmpty()


def test_export_reads_facts_once_and_leaves_nothing_cached(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda trip_id: read_count.add(1) or trip_id, "string")
    facts_df = frame(
        spark, FACTS, [*run("T1", [("A", 0), ("B", 1)]), make_fact("untimed")]
    )
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    export_operated_timetable(
        facts_df.withColumn("trip_id", counting_udf("trip_id")), str(tmp_path)
    )
    assert read_count.value == 3
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


def test_trips_and_calendar_dates_scan_only_first_stops(spark, tmp_path, monkeypatch):
    scanned_row_counts = {}

    def count_scanned_rows(df, folder: str, name: str) -> None:
        scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
        scanned_row_counts[name] = scans.head().execute().count()

    monkeypatch.setattr(export, "_write", count_scanned_rows)
    facts_df = frame(spark, FACTS, run("T1", [(stop_id, 0) for stop_id in "ABCDE"]))
    with overridden(spark, {"spark.sql.parquet.enableVectorizedReader": "false"}):
        export_operated_timetable(facts_df, str(tmp_path))
    assert scanned_row_counts == {
        "stop_times": 5,
        "trips": 1,
        "calendar_dates": 1,
        "rejected": 0,
    }


def test_export_passes_through_null_ids_and_duplicate_visits(spark, tmp_path):
    first, second = run("twice", [("A", 0), ("B", 0)])
    facts = [
        *run(None, [(None, 0), ("B", 0)], route_id=None),
        *(first, first, second),
        first | {"service_date": None},
    ]
    assert export_operated_timetable(frame(spark, FACTS, facts), str(tmp_path)) == {
        "no_times": 1
    }
    exported_df = read_exported_stop_times(spark, str(tmp_path))
    assert_rows_equal(
        exported_df.select("trip_id", "stop_sequence", "route_id", "stop_id"),
        [
            ("20241007", 1, None, None),
            ("20241007", 2, None, "B"),
            *[("20241007:twice", 1, "R1", "A")] * 4,
            *[("20241007:twice", 3, "R1", "B")] * 2,
        ],
    )


def test_empty_input_exports_header_only_files(spark, tmp_path):
    assert export_operated_timetable(frame(spark, FACTS, []), str(tmp_path)) == {}
    assert read_exported_stop_times(spark, str(tmp_path)).isEmpty()
    for spec in TRIPS, CALENDAR_DATES, STOP_TIMES:
        (part,) = (tmp_path / spec.name).glob("*.csv")
        assert list(brute_force.parse_text_records(part.read_bytes(), spec)) == []
