"""Test summaries against hand-calculated values, the jobs that write them, and mergeable sketches."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest

from stopclock.analytics import sketches
from stopclock.analytics.aggregation import (
    aggregate,
    resolve_service_dates,
    compute_report_totals,
)
from stopclock.analytics.summaries import (
    compute_route_performance,
    build_daily_summary,
    build_hourly_summary,
)
from stopclock.plans import summaries
from stopclock.schemas import FACTS
from stopclock.settings import OnTimeWindow
from tests.brute_force import group_rows
from tests.builders import MONDAY, make_fact, frame, read_rows
from tests.comparison import assert_rows_equal, collect_rows

TUESDAY, WEDNESDAY, THURSDAY = (MONDAY + timedelta(days=days) for days in (1, 2, 3))


@pytest.fixture
def worked_day(spark):
    columns = (
        "vehicle_id",
        "arrival_delay",
        "departure_delay",
        "hour_of_day",
        "is_on_time",
    )
    visits = {
        ("T1", "S1"): ("V1", -61, None, 8, False),
        ("T1", "S2"): ("V1", -60, None, 8, True),
        ("T1", "S3"): ("", 0, 900, 8, True),
        ("T2", "S1"): (None, 120, None, 9, True),
        ("T2", "S2"): (None, 300, None, 9, True),
        ("T2", "S3"): (None, 301, None, 9, False),
        ("T3", "S4"): ("V2", None, 30, 10, True),
        ("T3", "S5"): ("V2", None, None, 10, None),
    }
    return frame(
        spark,
        FACTS,
        [make_fact(*key, **dict(zip(columns, row))) for key, row in visits.items()],
    )


def test_daily_and_hourly_summaries_count_only_arrival_delays(worked_day):
    assert_rows_equal(
        build_daily_summary(worked_day),
        [(MONDAY, "R1", 6, 4, 1, 1, 100.0, 60.0, 300.75, 301, -61, 200 / 3, 2, 2, 3)],
    )
    assert_rows_equal(
        build_hourly_summary(worked_day),
        [
            (MONDAY, "R1", 8, 3, 2, -121 / 3, 200 / 3),
            (MONDAY, "R1", 9, 3, 2, 721 / 3, 200 / 3),
        ],
    )


def test_route_performance_includes_all_visits_and_requested_routes(worked_day):
    assert_rows_equal(
        compute_route_performance(worked_day, ["R1", "r1", "R1"], MONDAY, MONDAY),
        [("R1", 8, 5, 62.5, 100.0, 60.0, 300.75), ("r1", 0, 0, 0.0, None, None, None)],
    )


def test_custom_on_time_window_changes_late_count_but_not_on_time_count(worked_day):
    summary = build_daily_summary(worked_day, OnTimeWindow(late=100)).first()
    assert (summary.on_time_count, summary.late_count) == (4, 3)


@pytest.mark.parametrize(
    ("options", "dates"),
    [
        ({}, [WEDNESDAY]),
        ({"target": MONDAY}, [MONDAY]),
        ({"end": MONDAY}, [WEDNESDAY]),
        ({"target": MONDAY, "start": TUESDAY}, [TUESDAY, WEDNESDAY]),
        ({"start": MONDAY, "end": TUESDAY}, [MONDAY, TUESDAY]),
        ({"start": TUESDAY, "end": MONDAY}, []),
    ],
)
def test_resolves_service_dates_from_options(options, dates):
    assert resolve_service_dates(THURSDAY, **options) == dates


def test_rerun_overwrites_or_clears_only_requested_dates(spark, warehouse):
    def make_facts_df(*route_dates: tuple[str, date]):
        rows = (
            make_fact(route_id, route_id=route_id, service_date=day, arrival_delay=0)
            for route_id, day in route_dates
        )
        return frame(spark, FACTS, rows)

    days = [MONDAY, TUESDAY, WEDNESDAY]
    initial_report_df = aggregate(
        warehouse, make_facts_df(("R2", MONDAY), *(("R1", day) for day in days)), days
    )
    assert_rows_equal(compute_report_totals(initial_report_df), [(3, 4, 4)])

    for _ in range(2):
        report_df = aggregate(
            warehouse,
            make_facts_df(("R1", MONDAY), ("R2", WEDNESDAY)),
            [MONDAY, TUESDAY],
        )
        assert collect_rows(report_df) == [(MONDAY, 1, 1), (TUESDAY, 0, 0)]
    assert_rows_equal(
        compute_report_totals(aggregate(warehouse, make_facts_df(("R3", MONDAY)), [])),
        [(0, 0, 0)],
    )
    for table in (warehouse.daily_summary, warehouse.hourly_summary):
        stored_df = table.read().select("route_id", "service_date")
        assert_rows_equal(stored_df, [("R1", MONDAY), ("R1", WEDNESDAY)])


def group_measured_by_scope(data_dir: str, period_key=lambda row: ()) -> dict:
    rows = [
        row for row in read_rows(data_dir, FACTS) if row["arrival_delay"] is not None
    ]
    by_route = group_rows(
        rows, lambda row: (*period_key(row), "route", row["route_id"])
    )
    return by_route | group_rows(rows, lambda row: (*period_key(row), "network", None))


@pytest.mark.parametrize("dataset", ["sample_dir", "messy_dir"])
def test_merged_percentiles_have_rank_error_within_one_percent(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    groups = group_measured_by_scope(data_dir)
    actual_rows = collect_rows(summaries.approx_delay_percentiles(spark, data_dir))
    assert_rows_equal(
        [row[:3] for row in actual_rows],
        [(*key, len(rows)) for key, rows in groups.items()],
    )
    for scope, route_id, count, *estimates in actual_rows:
        delays = np.array([row["arrival_delay"] for row in groups[scope, route_id]])
        assert estimates == sorted(estimates)
        for rank, estimate in zip(sketches.PERCENTILES.values(), estimates):
            assert (delays < estimate).sum() <= (rank + 0.01) * count + 1
            assert (delays <= estimate).sum() >= (rank - 0.01) * count - 1


@pytest.mark.parametrize("dataset", ["sample_dir", "messy_dir"])
def test_weekly_distinct_counts_are_within_two_percent(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    groups = group_measured_by_scope(
        data_dir,
        lambda row: [row["service_date"] - timedelta(row["service_date"].weekday())],
    )
    actual_rows = collect_rows(summaries.approx_distinct_rollup(spark, data_dir))
    assert_rows_equal(
        [row[:4] for row in actual_rows],
        [(*key, len(rows)) for key, rows in groups.items()],
    )
    for row in actual_rows:
        for column, estimate in zip(sketches.DISTINCT_COUNT_COLUMNS.values(), row[4:]):
            exact_count = len({visit[column] for visit in groups[row[:3]]} - {None})
            assert estimate == pytest.approx(exact_count, rel=0.02)


def test_high_cardinality_sketches_stay_small_and_ignore_nulls(spark):
    rng = Random(4)
    visits = (
        make_fact(f"T{i}", "", arrival_delay=rng.randrange(10**6))
        for i in range(60_000)
    )
    sketches_df = sketches.build_daily_sketches(frame(spark, FACTS, visits))
    assert (
        max(len(sketch) for sketch in sketches_df.select("delays", "trips").first())
        < 40_000
    )
    weekly_counts = sketches.estimate_weekly_distinct_counts(sketches_df).first()
    assert weekly_counts.unique_trips == pytest.approx(60_000, rel=0.03)
    assert (weekly_counts.unique_vehicles, weekly_counts.unique_stops) == (0, 1)
