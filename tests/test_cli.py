"""Test the CLI commands end to end."""

import gzip
import re
from pathlib import Path

from stopclock.cli import main
from stopclock.ingest.archive import FeedArchive
from stopclock.plans.catalog import discover_queries
from stopclock.schemas import FACTS, SNAPSHOTS
from tests import wire
from tests.builders import (
    MONDAY,
    TIMETABLE_FILES,
    entity,
    make_feed,
    frame,
    read_rows,
    make_stop_update,
    make_zip,
)
from tests.comparison import assert_rows_equal

POLL = make_feed(
    1, entity(make_stop_update("A", delay=200), make_stop_update("B", delay=100))
)


def test_builds_route_report_from_landed_files(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landed" / "20241007"
    landing_dir.mkdir(parents=True)
    (landing_dir / "trip_updates_20241007_080000.pb.gz").write_bytes(
        gzip.compress(wire.encode(POLL))
    )
    warehouse_args = ["--warehouse", warehouse.root]
    ingest_args = [
        "--snapshots",
        str(landing_dir.parent),
        "--format",
        "files",
        "--late",
        "150",
    ]

    assert (
        main(["stream", *warehouse_args, *ingest_args, "--archive", "--until-done"])
        == 0
    )
    assert FeedArchive(spark, warehouse.root).manifest().count() == 1
    assert main(["aggregate", *warehouse_args, "--today", "2024-10-08"]) == 0
    summary = warehouse.daily_summary.read().select(
        "service_date", "on_time_percentage"
    )
    assert_rows_equal(summary, [(MONDAY, 50.0)])

    report_path = str(tmp_path / "report")
    date_args = ["--start", "2024-10-01", "--end", "2024-10-07"]
    assert (
        main(["route-otp", "R1", *warehouse_args, *date_args, "--output", report_path])
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(report_path), [("R1", 2, 1, 50.0, 150.0, 150.0, 195.0)]
    )

    assert (
        main(
            [
                "maintain",
                *warehouse_args,
                "--today",
                "2024-10-08",
                "--retention-days",
                "0",
            ]
        )
        == 0
    )
    assert main(["maintain", *warehouse_args, "--today", "2024-10-14"]) == 0
    assert main(["check", *warehouse_args]) == 0
    for name, expected_count in {
        "stop_otp": 2,
        "poll_uptime": 1,
        "feed_flatten": 2,
    }.items():
        assert discover_queries()[name](spark, warehouse.root).count() == expected_count


def test_facts_can_be_restored_from_the_archive(spark, warehouse):
    FeedArchive(spark, warehouse.root).add(
        frame(spark, SNAPSHOTS, [wire.make_snapshot(POLL)])
    )
    archive_args = ["--snapshots", f"{warehouse.root}/feed_archive", "--keep-newer"]
    assert main(["ingest", "--warehouse", warehouse.root, *archive_args]) == 0
    assert_rows_equal(
        warehouse.facts.read().select("stop_id", "arrival_delay"),
        [("A", 200), ("B", 100)],
    )


def test_batch_ingest_adds_to_imported_history(spark, warehouse, small_dir):
    warehouse_args = ["--warehouse", warehouse.root]
    facts_path = f"{small_dir}/stop_delay_events.parquet"
    log_path = f"{small_dir}/poll_log.parquet"
    assert (
        main(["import", *warehouse_args, "--facts", facts_path, "--poll-log", log_path])
        == 0
    )
    assert main(["import", *warehouse_args, "--poll-log", log_path]) == 1
    snapshots_path = f"{small_dir}/feed_snapshots.parquet"
    assert (
        main(["ingest", *warehouse_args, "--snapshots", snapshots_path, "--aggregate"])
        == 0
    )
    assert warehouse.facts.read().count() > spark.read.parquet(facts_path).count()
    assert not warehouse.hourly_summary.read().isEmpty()


def test_load_schedule_and_watch_unscheduled_trips(spark, warehouse, tmp_path, capsys):
    warehouse_args = ["--warehouse", warehouse.root]
    schedule_dir = tmp_path / "unpacked"
    assert main(["load-schedule", str(schedule_dir), *warehouse_args]) == 1
    schedule_dir.mkdir()
    assert main(["load-schedule", str(schedule_dir), *warehouse_args]) == 1
    for name, content in TIMETABLE_FILES.items():
        (schedule_dir / name).write_text(content)
    assert main(["load-schedule", str(schedule_dir), *warehouse_args]) == 0

    (tmp_path / "broken.zip").write_bytes(
        make_zip(TIMETABLE_FILES | {"trips.txt": "trip_id\nT9\n"})
    )
    assert main(["load-schedule", str(tmp_path / "broken.zip"), *warehouse_args]) == 1
    assert "not_reached" in capsys.readouterr().out

    landing_dir = str(tmp_path / "landed")
    frame(spark, SNAPSHOTS, [wire.make_snapshot(POLL)]).write.parquet(landing_dir)
    assert (
        main(
            [
                "watch",
                "unscheduled_trips",
                *warehouse_args,
                "--snapshots",
                landing_dir,
                "--until-done",
            ]
        )
        == 0
    )
    assert "other_route" in capsys.readouterr().out


def test_list_prints_all_queries(spark, small_dir, capsys):
    assert main(["list"]) == 0
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(discover_queries())


def test_query_validates_options_without_falling_back_to_example_values(
    spark, small_dir, tmp_path
):
    query_args = ["query", "route_otp", small_dir]
    date_args = ["start=2024-10-01", "end=2024-10-01"]
    for invalid_args in (
        [],
        [*date_args, "colour=red"],
        ["start=soon", "end=2024-10-01"],
    ):
        assert main([*query_args, *invalid_args]) == 1
    assert main([*query_args, *date_args, "--output", str(tmp_path / "report")]) == 0
    report = spark.read.parquet(str(tmp_path / "report")).collect()
    facts = read_rows(small_dir, FACTS)
    assert {row.route_id for row in report} == {row["route_id"] for row in facts}
    facts_in_range = [row for row in facts if str(row["service_date"]) == "2024-10-01"]
    assert sum(row.total_observations for row in report) == len(facts_in_range)


def test_docs_list_every_query():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^- \*\*`(\w+)`", guide, re.MULTILINE)) == set(
        discover_queries()
    )
