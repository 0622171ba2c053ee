"""Test streaming output per micro-batch, including late data, duplicates and write failure recovery."""

import os
import signal
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from threading import Timer

import pytest
from pyspark.errors import StreamingQueryException

from stopclock.ingest.upsert import import_facts
from stopclock.plans.inputs import open_dataset
from stopclock.schemas import FACTS, FEEDS, SNAPSHOTS
from stopclock.sources.layers import LayeredTable
from stopclock.streaming.alerts import DelayAlerts
from stopclock.streaming.facts import LatestState, LiveHourlySummary, LiveIngest
from stopclock.streaming.job import StreamJob, run_until_signalled, read_table_stream
from stopclock.streaming.monitors import FeedHealth, UnscheduledTrips
from stopclock.streaming.sessions import VehicleSessions
from tests import wire
from tests.builders import (
    EIGHT_AM,
    EIGHT_AM_EPOCH,
    entity,
    make_fact,
    make_feed,
    frame,
    make_stop_update,
    write_dataset,
)
from tests.comparison import assert_rows_equal


def ingest_and_run(job: StreamJob, *polls: dict):
    """Append polls to the landing table, process all available input, and return the job's result."""
    spark = job.warehouse.spark
    landing_table = job.warehouse.table(
        SNAPSHOTS if isinstance(job, LiveIngest) else FEEDS
    )
    if polls:
        frame(spark, landing_table.spec, polls).coalesce(1).write.mode(
            "append"
        ).parquet(landing_table.path)
    job.start(
        read_table_stream(spark, landing_table.path, landing_table.spec), None
    ).awaitTermination()
    return job.result()


def make_poll(
    snapshot_id: int,
    minute: int,
    delay: int | None = 0,
    stop_id: str = "A",
    **trip_fields
) -> dict:
    update = entity(
        make_stop_update(stop_id, delay=delay), vehicle={"id": "V"}, **trip_fields
    )
    return make_feed(snapshot_id, update, at=EIGHT_AM_EPOCH + 60 * minute)


def at(minute: int):
    return EIGHT_AM + timedelta(minutes=minute)


@contextmanager
def dying_after(step: str, table_name: str) -> Iterator[None]:
    """Simulate a crash right after the table's `step` method runs and assert that the stream fails."""
    original_method = getattr(LayeredTable, step)

    def call_then_fail(table, *args, **kwargs):
        result = original_method(table, *args, **kwargs)
        if table.spec.name == table_name:
            raise OSError("storage went away")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(LayeredTable, step, call_then_fail)
        with pytest.raises(StreamingQueryException, match="went away"):
            yield


@pytest.mark.parametrize(
    "last_step",
    [
        ("_write", "stop_delay_events"),
        ("commit", "stop_delay_events"),
        ("commit", "poll_log"),
    ],
)
def test_ingest_recovers_from_failed_batch_without_data_loss_or_duplicates(
    warehouse, last_step
):
    job = LiveIngest(warehouse)
    ingest_and_run(job, wire.make_snapshot(make_poll(1, 10, delay=100)))
    late_snapshot = wire.make_snapshot(make_poll(2, 5, delay=50))
    failed_fetch = wire.make_snapshot(make_poll(3, 11), payload=None)
    with dying_after(*last_step):
        ingest_and_run(
            job,
            late_snapshot,
            late_snapshot,
            failed_fetch,
            wire.make_snapshot(make_poll(4, 12, stop_id="B")),
        )

    assert_rows_equal(
        ingest_and_run(job).select("stop_id", "arrival_delay"), [("A", 100), ("B", 0)]
    )
    poll_log_df = warehouse.poll_log.read().select(
        "poll_id", "snapshot_id", "trip_updates_count"
    )
    assert_rows_equal(poll_log_df, [(1, 1, 1), (2, 2, 1), (3, 3, None), (4, 4, 1)])


def test_restart_and_redelivery_do_not_overwrite_correction(spark, warehouse):
    incorrect_snapshot = wire.make_snapshot(make_poll(1, 0, delay=9999))
    with dying_after("commit", "stop_delay_events"):
        ingest_and_run(LiveIngest(warehouse), incorrect_snapshot)
    import_facts(warehouse.facts, frame(spark, FACTS, [make_fact(arrival_delay=5)]))
    for batch in [], [], [incorrect_snapshot]:
        assert_rows_equal(
            ingest_and_run(LiveIngest(warehouse), *batch).select("arrival_delay"),
            [(5,)],
        )
    assert warehouse.poll_log.read().count() == 1


def test_sigint_stops_stream_after_current_batch(spark, warehouse, monkeypatch):
    original_commit = LayeredTable.commit

    def signal_then_commit(*args):
        os.kill(os.getpid(), signal.SIGINT)
        original_commit(*args)

    monkeypatch.setattr(LayeredTable, "commit", signal_then_commit)
    job = LatestState(warehouse)
    landing_table = warehouse.table(FEEDS)
    query = job.start(
        read_table_stream(spark, landing_table.path, FEEDS), interval_seconds=1
    )
    Timer(1, landing_table.append, [frame(spark, FEEDS, [make_poll(1, 0)])]).start()
    run_until_signalled(query)
    assert not query.isActive and job.result().count() == 1


def test_latest_state_emits_only_visits_in_current_batch(warehouse):
    job = LatestState(warehouse)
    initial_df = ingest_and_run(
        job,
        make_poll(1, 10, delay=100),
        make_poll(2, 10, stop_id="B"),
        make_poll(3, 10, stop_id="C"),
    )
    state_df = ingest_and_run(
        job, make_poll(4, 5, delay=50), make_poll(5, 11, delay=None, stop_id="B")
    )
    assert_rows_equal(
        state_df.select("stop_id", "arrival_delay"), [("A", 100), ("B", None), ("C", 0)]
    )
    emitted_df = warehouse.spark.read.parquet(
        *set(state_df.inputFiles()) - set(initial_df.inputFiles())
    )
    assert_rows_equal(emitted_df.select("stop_id"), [("A",), ("B",)])
    assert_rows_equal(ingest_and_run(job, make_poll(2, 10, stop_id="B")), state_df)


def test_updated_visit_moves_between_summary_rows(warehouse):
    job = LiveHourlySummary(warehouse)
    columns = ("route_id", "hour_of_day", "total_observations")
    assert_rows_equal(
        ingest_and_run(job, make_poll(1, 0)).select(*columns), [("R1", 8, 1)]
    )
    with dying_after("commit", "live_hourly_summary"):
        ingest_and_run(job, make_poll(2, 70, route_id="R2"))
    assert_rows_equal(
        ingest_and_run(job, make_poll(1, 0)).select(*columns), [("R2", 9, 1)]
    )
    assert_rows_equal(ingest_and_run(job, make_poll(3, 80, delay=None)), [])


def test_late_arriving_reading_splits_alert(warehouse):
    job = DelayAlerts(warehouse)
    columns = ("raised_snapshot_id", "cleared_at", "readings", "peak_delay")
    initial_df = ingest_and_run(
        job,
        make_poll(1, 0, delay=301),
        make_poll(2, 1, delay=None),
        make_poll(3, 4, delay=500),
    )
    assert_rows_equal(initial_df.select(*columns), [(1, None, 2, 500)])
    with dying_after("commit", "delay_readings"):
        ingest_and_run(job, make_poll(4, 2, delay=300), make_poll(3, 4, delay=500))
    assert_rows_equal(
        ingest_and_run(job).select(*columns), [(1, at(2), 1, 301), (3, None, 1, 500)]
    )


def test_late_arriving_poll_merges_two_sessions(warehouse):
    job = VehicleSessions(warehouse)
    initial_df = ingest_and_run(job, make_poll(1, 0), make_poll(2, 60, delay=301))
    assert_rows_equal(
        initial_df, [("V", at(0), at(0), 1, 1, 0), ("V", at(60), at(60), 1, 1, 1)]
    )
    with dying_after("commit", "vehicle_sightings"):
        ingest_and_run(job, make_poll(3, 30), make_poll(1, 0))
    assert_rows_equal(
        ingest_and_run(job, make_poll(3, 30)), [("V", at(0), at(60), 3, 3, 1)]
    )


def test_unscheduled_trips_ignores_redelivered_polls(spark, warehouse, tmp_path):
    job = UnscheduledTrips(
        warehouse, timetable=open_dataset(spark, write_dataset(tmp_path)).timetable()
    )
    ingest_and_run(job, make_poll(1, 0), make_poll(1, 0))
    result_df = ingest_and_run(job, make_poll(1, 0), make_poll(2, 5)).drop(
        "service_date"
    )
    assert_rows_equal(result_df, [("T1", "unknown_trip", 2, at(0), at(5))])


def test_window_counts_are_correct_after_batch_replay(warehouse):
    job = FeedHealth(warehouse)
    ingest_and_run(job, make_poll(1, 0))
    with dying_after("commit", "feed_health_windows"):
        ingest_and_run(
            job, make_poll(1, 0), make_feed(2, decode_error="cut off"), make_feed(3)
        )
    assert_rows_equal(
        ingest_and_run(job), [(at(minute), 3, 1, 0, 1, 1) for minute in (-10, -5, 0)]
    )
