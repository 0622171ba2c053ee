"""Tests for feed flattening, upserts, the poll log and the raw archive."""

import logging
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from stopclock.ingest.archive import FeedArchive
from stopclock.ingest.cycle import IngestReport, ingest, ingest_decoded
from stopclock.ingest.flatten import flatten, get_latest_predictions
from stopclock.ingest.health import import_poll_log, find_unlogged_polls
from stopclock.ingest.upsert import import_facts, upsert_predictions
from stopclock.operators.constraints import ConstraintViolation
from stopclock.plans import feeds, streams, summaries
from stopclock.plans.statements import build_statement
from stopclock.schemas import FACTS, FEEDS, POLL_LOG, SNAPSHOTS
from stopclock.settings import IngestSettings, OnTimeWindow
from stopclock.sources.layers import LayeredTable
from stopclock.sources.warehouse import Warehouse
from tests import wire
from tests.builders import (
    EIGHT_AM,
    EIGHT_AM_EPOCH,
    MONDAY,
    entity,
    make_fact,
    make_feed,
    frame,
    read_rows,
    make_stop_update,
    write_dataset,
)
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
)

SECONDS_PER_DAY = 86_400
LATEST_STATE_SQL = (
    f"SELECT * EXCLUDE (snapshot_id) FROM ({build_statement('stream_latest_state')})"
)


def predictions(spark, *polls, **settings):
    return flatten(frame(spark, FEEDS, polls), IngestSettings(**settings))


def list_parquet_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


@pytest.fixture(scope="module")
def decoded_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Write a dataset of the sample facts, using the manually decoded raw snapshots as feeds."""
    return write_dataset(
        tmp_path_factory.mktemp("decoded"),
        stop_delay_events=read_rows(sample_dir, FACTS),
        feed_messages=map(wire.decoded, read_rows(sample_dir, SNAPSHOTS)),
    )


def test_id_fallback_distinguishes_empty_string_from_null(spark):
    vehicles = (
        {"id": "V", "label": "L"},
        {"label": "L"},
        {"id": "", "label": "L"},
        None,
    )
    trips = (
        entity(make_stop_update(sequence=0), trip_id=None, vehicle=vehicle)
        for vehicle in vehicles
    )
    actual_df = predictions(spark, make_feed(1, *trips)).select(
        "entity_pos", "trip_id", "vehicle_id"
    )
    assert_rows_equal(
        actual_df, [(0, "", "V"), (1, "", "L"), (2, "", ""), (3, "", None)]
    )


def test_hour_weekday_and_service_date_are_independent(spark):
    tuesday_0020 = EIGHT_AM_EPOCH + 16 * 3600 + 20 * 60
    with_arrival = make_stop_update("A", arrival={"time": tuesday_0020 + 3600})
    departure_only = make_stop_update(
        "B", arrival=None, departure={"time": tuesday_0020 + 3600, "delay": 30}
    )
    actual_df = predictions(
        spark, make_feed(1, entity(with_arrival, departure_only), at=tuesday_0020)
    )
    assert_rows_equal(
        actual_df.select(
            "stop_id", "service_date", "hour_of_day", "day_of_week", "is_on_time"
        ),
        [("A", MONDAY, 1, 1, None), ("B", MONDAY, 0, 1, True)],
    )


def test_latest_prediction_uses_later_instant_when_dst_ends(spark):
    summer_0145 = 1_729_989_900
    winter_0115 = 1_729_991_700
    polls = (
        make_feed(2, entity(make_stop_update()), at=summer_0145),
        make_feed(1, entity(make_stop_update()), at=winter_0115),
    )
    latest_df = get_latest_predictions(
        predictions(spark, *polls, time_zone="Europe/London")
    )
    assert_rows_equal(
        latest_df.select("snapshot_id", "observed_at"),
        [(1, datetime(2024, 10, 27, 1, 15))],
    )


def test_upsert_replaces_whole_rows_in_affected_partitions_only(spark, warehouse):
    facts, sunday = warehouse.facts, date(2024, 10, 6)
    history = [
        make_fact(arrival_delay=400),
        make_fact("T2", arrival_delay=7),
        make_fact(service_date=sunday),
    ]
    import_facts(facts, frame(spark, FACTS, history))
    sunday_files = facts.read_partitions([sunday]).inputFiles()
    updated_entity = entity(
        make_stop_update(delay=9),
        make_stop_update(delay=None),
        make_stop_update("B"),
        route_id="R2",
    )

    for _ in range(2):
        older_poll_df = predictions(
            spark, make_feed(1, updated_entity, at=EIGHT_AM_EPOCH - SECONDS_PER_DAY)
        )
        assert upsert_predictions(facts, older_poll_df) == [MONDAY]
        assert_rows_equal(
            facts.read_partitions([MONDAY]).select(
                "trip_id", "stop_id", "route_id", "arrival_delay"
            ),
            [("T1", "A", "R2", None), ("T1", "B", "R2", 0), ("T2", "A", "R1", 7)],
        )
    assert facts.read_partitions([sunday]).inputFiles() == sunday_files != []

    files_before = list_parquet_files(facts.path)
    assert upsert_predictions(facts, predictions(spark, make_feed(2))) == []
    assert list_parquet_files(facts.path) == files_before


@pytest.mark.parametrize(("keep_newer", "delay"), [(False, 10), (True, 20)])
def test_upsert_of_late_arriving_poll_respects_keep_newer(
    spark, warehouse, keep_newer, delay
):
    newer_poll = make_feed(
        1, entity(make_stop_update(delay=20)), at=EIGHT_AM_EPOCH + 60
    )
    for poll in (newer_poll, make_feed(2, entity(make_stop_update(delay=10)))):
        upsert_predictions(warehouse.facts, predictions(spark, poll), keep_newer)
    assert_rows_equal(warehouse.facts.read().select("arrival_delay"), [(delay,)])


def test_import_writes_nothing_on_constraint_violation(spark, warehouse):
    with pytest.raises(ConstraintViolation):
        import_facts(
            warehouse.facts,
            frame(spark, FACTS, [make_fact(), make_fact(arrival_delay=1)]),
        )
    with pytest.raises(ConstraintViolation):
        import_poll_log(warehouse.poll_log, frame(spark, POLL_LOG, [{"poll_id": 1}]))
    assert not list_parquet_files(warehouse.root)


def test_upsert_rejects_null_in_required_column(spark, warehouse):
    valid_df = predictions(spark, make_feed(1, entity(make_stop_update())))
    with pytest.raises(ConstraintViolation):
        upsert_predictions(warehouse.facts, valid_df.withColumn("route_id", lit(None)))
    assert warehouse.facts.read().isEmpty()


def test_unlogged_poll_lookup_reads_only_matching_week_partitions(spark, warehouse):
    history = [
        {"poll_id": n, "polled_at": EIGHT_AM.replace(month=n)} for n in range(1, 11)
    ]
    import_poll_log(warehouse.poll_log, frame(spark, POLL_LOG, history))
    unlogged_df = find_unlogged_polls(
        warehouse.poll_log, frame(spark, FEEDS, [make_feed(1)]), IngestSettings()
    )
    assert [Path(file).parent.name for file in unlogged_df.inputFiles()] == [
        f"poll_week={MONDAY}"
    ]


def test_collector_reassigns_poll_ids_after_write_conflict(
    spark, warehouse, monkeypatch
):
    def ingest_poll(collector: str, delay: int) -> None:
        polls_df = frame(
            spark, FEEDS, [make_feed(1, entity(make_stop_update(delay=delay)))]
        )
        collector_warehouse = Warehouse(spark, warehouse.root)
        ingest_decoded(
            collector_warehouse,
            polls_df,
            IngestSettings(collector=collector),
            keep_newer=True,
        )

    def commit_with_conflict(table, rows, *args, **kwargs):
        if kwargs.get("based_on"):
            monkeypatch.undo()
            ingest_poll("b", delay=2)
        return original_commit(table, rows, *args, **kwargs)

    original_commit = LayeredTable.commit
    monkeypatch.setattr(LayeredTable, "commit", commit_with_conflict)
    ingest_poll("a", delay=1)
    assert_rows_equal(
        warehouse.poll_log.read().select("poll_id", "collector"), [(1, "b"), (2, "a")]
    )
    assert_rows_equal(
        warehouse.facts.read().select("collector", "arrival_delay"), [("b", 2)]
    )


def test_concurrent_collectors_ingest_sample_into_shared_warehouse(
    spark, sample_dir, decoded_dir
):
    candidates_by_visit, polls = {}, []
    for collector, data_dir in ("raw", decoded_dir), ("decoded", sample_dir):
        with connect_duckdb(data_dir) as connection:
            polls += connection.sql(f"""
                SELECT DISTINCT '{collector}', snapshot_id, decode_error IS NOT NULL
                    OR snapshot_id IN ({build_statement("out_of_range_polls")}) FROM feed_messages
            """).fetchall()
            latest_rows = connection.sql(f"""
                SELECT observed_at, snapshot_id, trip_id, stop_id, stop_sequence, service_date
                FROM ({build_statement("stream_latest_state")})
            """).fetchall()
        for row in latest_rows:
            candidates_by_visit.setdefault(row[2:], []).append((*row[:2], collector))
    visits_per_poll = Counter(
        max(candidates)[1:] for candidates in candidates_by_visit.values()
    )
    existing_polls = read_rows(sample_dir, POLL_LOG)

    log_df = feeds.concurrent_ingest(spark, sample_dir)
    assert_rows_equal(
        log_df.select("collector", "source_id", "failed", "visits_held"),
        [(name, id, failed, visits_per_poll[id, name]) for name, id, failed in polls]
        + [
            ("stored", row["poll_id"], row["error_message"] is not None, 0)
            for row in existing_polls
        ],
    )
    new_ids = sorted(
        row.poll_id for row in log_df.where("collector != 'stored'").collect()
    )
    first_id = max(row["poll_id"] for row in existing_polls) + 1
    assert new_ids == list(range(first_id, first_id + len(polls)))


def test_ingest_applies_settings_warns_on_stale_feed_and_is_idempotent(
    spark, warehouse, caplog
):
    import_poll_log(
        warehouse.poll_log,
        frame(spark, POLL_LOG, [{"poll_id": 41, "polled_at": EIGHT_AM}]),
    )
    stale_feed = make_feed(
        7,
        entity(make_stop_update(delay=200)),
        at=EIGHT_AM_EPOCH + 61,
        header={"timestamp": EIGHT_AM_EPOCH},
    )
    polls = [
        wire.make_snapshot(stale_feed),
        wire.make_snapshot(stale_feed),
        wire.make_snapshot(make_feed(8), payload=None),
    ]
    settings = IngestSettings(
        OnTimeWindow(-30, 180), max_feed_age=60, time_zone="Asia/Tokyo"
    )

    for _ in range(2):
        with caplog.at_level(logging.WARNING):
            report = ingest(warehouse, frame(spark, SNAPSHOTS, polls), settings)
        assert report == IngestReport(
            polls=2, failed_polls=1, stale_polls=1, stop_rows=1, service_dates=[MONDAY]
        )
        assert_rows_equal(
            warehouse.facts.read().select("hour_of_day", "is_on_time"), [(17, False)]
        )
        log_df = warehouse.poll_log.read().select(
            "poll_id", "snapshot_id", "trip_updates_count"
        )
        assert_rows_equal(log_df, [(41, None, None), (42, 8, None), (43, 7, 1)])
    assert "over 60 seconds old" in caplog.text


def test_batch_ingest_of_sample_matches_sql(spark, sample_dir, decoded_dir):
    expected_sql = f"""
        {LATEST_STATE_SQL} UNION ALL SELECT * FROM stop_delay_events
        ANTI JOIN ({LATEST_STATE_SQL}) USING (trip_id, stop_id, stop_sequence, service_date)"""
    assert_matches_sql(
        feeds.ingest_snapshots(spark, sample_dir), expected_sql, decoded_dir
    )


def test_streaming_ingest_of_sample_matches_sql(spark, sample_dir, decoded_dir):
    assert_matches_sql(
        streams.stream_ingest(spark, sample_dir), LATEST_STATE_SQL, decoded_dir
    )


def test_summaries_rebuilt_from_raw_match_latest_state_summaries(
    spark, sample_dir, decoded_dir
):
    expected_sql = f"WITH stop_delay_events AS ({LATEST_STATE_SQL}) FROM ({build_statement('daily_route_summary')})"
    assert_matches_sql(
        summaries.summary_rebuild_from_raw(spark, sample_dir), expected_sql, decoded_dir
    )


def test_health_rows_are_appended_to_sample_poll_log(
    spark, sample_dir, decoded_dir, as_if_large
):
    health_rows = sorted(
        collect_rows(feeds.poll_health(spark, sample_dir)),
        key=lambda row: (row[1], row[0]),
    )
    with connect_duckdb(decoded_dir) as connection:
        flattened = connection.sql(build_statement("feed_flatten"))
        counts = flattened.aggregate("snapshot_id, count(*)").fetchall()
    assert {row[0]: row[3] for row in health_rows if row[2] == "ok" and row[3]} == dict(
        counts
    )

    existing_rows = [
        (
            row["poll_id"],
            None,
            row["polled_at"],
            *(row[name] for name in feeds.POLL_RESULT_COLUMNS),
        )
        for row in read_rows(sample_dir, POLL_LOG)
    ]
    appended_rows = [
        (id, *row[:2], *row[3:])
        for id, row in enumerate(health_rows, start=max(existing_rows)[0] + 1)
    ]
    assert_rows_equal(
        feeds.poll_log_append(spark, sample_dir), existing_rows + appended_rows
    )


def test_archive_preserves_existing_payloads_and_round_trips_exactly(spark, tmp_path):
    # The second payload is a synthetic corrupt gzip stream.
    payloads = (b"", b"\x1f\x8b\x00", b"\x0a\x00", None)
    polls = [
        wire.make_snapshot(make_feed(id), payload=payload)
        for id, payload in enumerate(payloads)
    ]
    for batch in (polls[:2], polls[1:], polls):
        FeedArchive(spark, str(tmp_path)).add(frame(spark, SNAPSHOTS, batch))
    assert_rows_equal(
        FeedArchive(spark, str(tmp_path)).snapshots(),
        frame(spark, SNAPSHOTS, polls[:3]),
    )


def test_retention_deletes_only_expired_partitions_created_by_current_run(
    spark, tmp_path, caplog
):
    def make_snapshots(*days_after_monday):
        polls = (
            wire.make_snapshot(
                make_feed(day, at=EIGHT_AM_EPOCH + day * SECONDS_PER_DAY)
            )
            for day in days_after_monday
        )
        return frame(spark, SNAPSHOTS, polls)

    def expire():
        report_df = archive.expire(today=date(2024, 10, 12), retention_days=3)
        return report_df.selectExpr("day(archive_date)", "expired", "snapshots_left")

    FeedArchive(spark, str(tmp_path)).add(make_snapshots(0))
    archive = FeedArchive(spark, str(tmp_path))
    archive.add(make_snapshots(0, 1, 2, 9))
    retained = [(7, False, 1), (9, False, 1), (16, False, 1)]
    assert_rows_equal(expire(), [*retained, (8, True, 0)])
    assert_rows_equal(expire(), retained)
    assert "archive_date=2024-10-07 is past retention" in caplog.text
