"""Model tests: holdout accuracy, data leakage and detection of injected patterns."""

import re
from datetime import date, timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from stopclock.models import retiming
from stopclock.operators.sizing import TASK_ROWS_SETTING
from stopclock.plans import learned
from stopclock.plans.inputs import open_dataset
from stopclock.schemas import FACTS, TRIP_BLOCKS, VISIT_KEY
from stopclock.session import overridden
from tests.brute_force import group_rows, group_by_run
from tests.builders import (
    EIGHT_AM,
    MONDAY,
    make_fact,
    read_rows,
    run,
    timetable_text,
    write_dataset,
)
from tests.comparison import assert_rows_equal, collect_rows

LAST_TRAINING_DAY = date(2024, 10, 17)


@pytest.fixture(scope="module")
def facts(sample_dir) -> list[dict]:
    return read_rows(sample_dir, FACTS)


@pytest.fixture(scope="module")
def measured(facts) -> list[dict]:
    return [row for row in facts if row["arrival_delay"] is not None]


def add_delay(row: dict) -> dict:
    """Return a copy of the visit with twenty minutes added to its delays."""
    delays = {
        name: row[name] + 1200
        for name in ("arrival_delay", "departure_delay")
        if row[name] is not None
    }
    return (
        row
        | delays
        | {"is_on_time": False, "hour_of_day": 3, "predicted_arrival": EIGHT_AM}
    )


def on_time_percentage(rows: list[dict]) -> float:
    return 100 * sum(bool(row["is_on_time"]) for row in rows) / len(rows)


def test_arrival_delay_model_beats_baseline_without_leakage(
    spark, sample_dir, facts, tmp_path
):
    holdout_runs = [
        visits
        for visits in group_by_run(facts)
        if visits[0]["service_date"] > LAST_TRAINING_DAY
    ]
    report_path = str(tmp_path / "errors")
    result_rows = collect_rows(
        learned.arrival_delay_model(spark, sample_dir, report=report_path)
    )
    examples = [
        (
            *(visit[name] for name in VISIT_KEY),
            target_visit["stop_id"],
            visit["arrival_delay"],
            target_visit["arrival_delay"],
        )
        for visits in holdout_runs
        for visit, target_visit in zip(visits, visits[3:])
    ]
    assert_rows_equal(
        [row[:-1] for row in result_rows], [row for row in examples if None not in row]
    )
    current, actual, predicted = np.array([row[-3:] for row in result_rows]).T
    model_error, baseline_error = (
        np.minimum(abs(actual - estimate), 600).mean()
        for estimate in (predicted, current)
    )
    assert model_error < 0.8 * baseline_error
    assert_rows_equal(spark.read.parquet(report_path), [(model_error, baseline_error)])

    perturbed_facts = [
        (
            add_delay(row)
            if row["service_date"] > LAST_TRAINING_DAY and row["stop_sequence"] > 5
            else row
        )
        for row in facts
    ]
    rerun_df = learned.arrival_delay_model(
        spark, write_dataset(tmp_path, stop_delay_events=perturbed_facts)
    )
    expected = [(*row[:4], row[-1]) for row in result_rows if row[2] <= 5]
    early_stops_df = rerun_df.where("stop_sequence <= 5").select(
        *VISIT_KEY, "predicted_delay"
    )
    assert_rows_equal(early_stops_df, expected, tolerance=0)


def test_late_run_model_beats_base_rate_without_leakage(
    spark, sample_dir, facts, tmp_path
):
    outcomes = []
    for visits in group_by_run(facts):
        delays = [
            row[name] for row in visits for name in ("departure_delay", "arrival_delay")
        ]
        if non_null_delays := [delay for delay in delays if delay is not None]:
            first = visits[0]
            outcomes.append(
                (
                    first["trip_id"],
                    first["service_date"],
                    first["route_id"],
                    non_null_delays[-1] > 300,
                )
            )
    report_path = str(tmp_path / "errors")
    result_df = learned.late_run_model(spark, sample_dir, report=report_path)
    assert_rows_equal(
        result_df.drop("late_probability"),
        [row for row in outcomes if row[1] > LAST_TRAINING_DAY],
    )
    base_rate = np.mean([row[3] for row in outcomes if row[1] <= LAST_TRAINING_DAY])
    labels, probability = np.array(
        collect_rows(result_df.select("ended_late", "late_probability"))
    ).T
    assert 0 <= probability.min() and probability.max() <= 1
    model_error, baseline_error = (
        np.mean((labels - estimate) ** 2) for estimate in (probability, base_rate)
    )
    assert model_error < 0.8 * baseline_error
    assert_rows_equal(spark.read.parquet(report_path), [(model_error, baseline_error)])

    perturbed_facts = [
        add_delay(row) if row["service_date"] > LAST_TRAINING_DAY else row
        for row in facts
    ]
    rerun_df = learned.late_run_model(
        spark, write_dataset(tmp_path, stop_delay_events=perturbed_facts)
    )
    assert_rows_equal(
        rerun_df.drop("ended_late"), result_df.drop("ended_late"), tolerance=0
    )


def test_otp_forecast_beats_network_mean_without_leakage(
    spark, sample_dir, measured, tmp_path
):
    cutoff_date = date(2024, 10, 16)
    history = [row for row in measured if row["service_date"] <= cutoff_date]
    by_route_day = group_rows(
        measured, lambda row: (row["route_id"], row["service_date"])
    )
    expected = [
        (
            route_id,
            day,
            (
                on_time_percentage(by_route_day[route_id, day])
                if by_route_day[route_id, day]
                else None
            ),
        )
        for route_id, rows in group_rows(history, lambda row: row["route_id"]).items()
        if len({row["service_date"] for row in rows}) >= 7
        for day in (cutoff_date + timedelta(days=horizon) for horizon in range(1, 8))
    ]
    result_df = learned.route_otp_forecast(spark, sample_dir)
    assert_rows_equal(result_df.drop("forecast_percentage"), expected)
    actual, forecast = np.array([row[2:] for row in collect_rows(result_df.dropna())]).T
    baseline_error = np.mean(abs(actual - on_time_percentage(history)))
    assert np.mean(abs(actual - forecast)) < 0.9 * baseline_error

    rerun_df = learned.route_otp_forecast(
        spark, write_dataset(tmp_path, stop_delay_events=history)
    )
    assert_rows_equal(
        rerun_df.drop("actual_percentage"),
        result_df.drop("actual_percentage"),
        tolerance=0,
    )


def test_route_clusters_are_compact_and_deterministic(
    spark, sample_dir, measured, tmp_path
):
    result_rows = collect_rows(learned.route_delay_clusters(spark, sample_dir))
    bin_edges = [-np.inf, -60, 61, 301, 601, np.inf]
    profiles = [
        (
            route_id,
            *(
                np.histogram([row["arrival_delay"] for row in rows], bin_edges)[0]
                / len(rows)
            ),
        )
        for route_id, rows in group_rows(measured, lambda row: row["route_id"]).items()
        if len(rows) >= 100
    ]
    assert_rows_equal([row[:-1] for row in result_rows], profiles)

    points = np.array([row[1:-1] for row in result_rows])
    labels = np.array([row[-1] for row in result_rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert (
        distances.min(axis=1).sum() < 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )

    reversed_dir = write_dataset(tmp_path, stop_delay_events=measured[::-1])
    assert_rows_equal(learned.route_delay_clusters(spark, reversed_dir), result_rows)


@pytest.mark.parametrize(
    ("delays", "labels"), [([0, 0], [0, 0]), ([700, 0, 700], [1, 0, 1])]
)
def test_fewer_than_k_distinct_profiles_get_one_cluster_each(
    spark, tmp_path, delays, labels
):
    visits = [
        make_fact(f"T{route}", "A", stop, route_id=str(route), arrival_delay=delay)
        for route, delay in enumerate(delays)
        for stop in range(100)
    ]
    result_df = learned.route_delay_clusters(
        spark, write_dataset(tmp_path, stop_delay_events=visits)
    )
    assert [row.cluster for row in result_df.orderBy("route_id").collect()] == labels


def test_confidence_intervals_match_run_level_bootstrap(spark, measured, tmp_path):
    skewed_facts = [
        make_fact(
            f"{route_id}{trip}",
            "A",
            stop,
            route_id=route_id,
            arrival_delay=0,
            is_on_time=trip >= num_late_runs,
        )
        for route_id, num_late_runs in (
            ("perfect", 0),
            ("one bad run", 1),
            ("three bad runs", 3),
        )
        for trip in range(30)
        for stop in range(10)
    ]
    rng = Random(9)
    skewed_facts += [
        make_fact(f"L{trip}", "A", stop, route_id="one long run", arrival_delay=0)
        | {"is_on_time": rng.random() < (0.9 if trip else 0.3)}
        for trip in range(40)
        for stop in range(10 if trip else 200)
    ]
    visits = [row for row in measured + skewed_facts if row["trip_id"]]
    result_df = learned.otp_confidence(
        spark, write_dataset(tmp_path, stop_delay_events=measured + skewed_facts)
    )
    intervals = {route_id: stats for route_id, *stats in collect_rows(result_df)}
    for route_id, rows in group_rows(visits, lambda row: row["route_id"]).items():
        run_totals = np.array(
            [
                (sum(bool(v["is_on_time"]) for v in run_visits), len(run_visits))
                for run_visits in group_by_run(rows)
            ]
        )
        if len(run_totals) < 30:
            assert route_id not in intervals
            continue
        count, percentage, low, high = intervals[route_id]
        assert (count, percentage) == (
            len(run_totals),
            pytest.approx(on_time_percentage(rows)),
        )
        on_time, total = (
            np.random.default_rng(5).choice(run_totals, (4000, count)).sum(axis=1).T
        )
        bounds = np.percentile(100 * on_time / total, [0.5, 6, 94, 99.5])
        assert (
            bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
        ), route_id


@pytest.mark.parametrize(
    ("loss", "is_seen_later"), [(200, False), (2000, False), (3000, True)]
)
def test_detects_injected_incident_and_ignores_recurring_or_single_vehicle_delays(
    spark, tmp_path, loss, is_seen_later
):
    rng, stops = Random(6), "ABCDEFGH"
    incident_day = MONDAY + timedelta(days=3)
    breakdown_day = MONDAY + timedelta(days=6)
    facts = []
    for day in (MONDAY + timedelta(days=offset) for offset in range(10)):
        for route in range(3):
            stop_times = [
                (stop, 4 * route + position) for position, stop in enumerate(stops)
            ]
            delay = 0
            for visit in run(f"T{route}", stop_times, day, route_id=f"R{route}"):
                is_recurring = visit["stop_id"] == "H"
                is_incident = day == incident_day and visit["stop_id"] in "CDE"
                is_breakdown = day == breakdown_day and route == 0
                is_off_by_one_day = (
                    day == MONDAY and route == 1 and visit["stop_id"] == "D"
                )
                delay += (
                    rng.randrange(-10, 10)
                    + 200 * is_recurring
                    + loss * (is_incident + is_breakdown)
                )
                delay += 86_400 * is_off_by_one_day
                visit["predicted_arrival"] += timedelta(seconds=delay * is_seen_later)
                facts.append(visit | {"arrival_delay": delay})
    tables = timetable_text(
        {}, {stop: 10 + position / 200 for position, stop in enumerate(stops)}
    )
    data_dir = write_dataset(tmp_path, stop_delay_events=facts, **tables)

    (incident,) = learned.disruption_detection(spark, data_dir).collect()
    expected_start = EIGHT_AM + timedelta(
        days=3, minutes=2, seconds=loss * is_seen_later
    )
    assert abs(incident.start_time - expected_start) <= timedelta(
        seconds=30 * is_seen_later
    )
    assert (incident.routes, incident.stops, incident.slow_passes) == (3, 3, 9)
    assert incident.centre_lat == pytest.approx(10.015)
    assert incident.lost_seconds == pytest.approx(9 * loss, rel=0.1)


def test_retiming_caps_added_time_at_available_layover(spark, tmp_path):
    schedule = {"out": [("A", 0), ("B", 10), ("C", 20)], "back": [("C", 27), ("A", 47)]}
    observed_trips = {
        "out": [("A", 0), ("B", 16), ("C", 30)],
        "back": [("C", 30), ("A", 60)],
    }
    facts = [
        visit
        for offset in (*range(6), *range(14, 20))
        for trip_id, stop_times in observed_trips.items()
        for visit in run(
            trip_id, stop_times, MONDAY + timedelta(days=offset), vehicle_id="V"
        )
    ]
    data_dir = write_dataset(
        tmp_path, stop_delay_events=facts, **timetable_text(schedule, {})
    )
    columns = (
        "trip_id",
        "proposed_arrival_time",
        "spare_seconds",
        "proposed_on_time_count",
    )
    assert_rows_equal(
        learned.timetable_retiming(spark, data_dir).select(*columns),
        [
            ("out", "08:00:00", 300, 6),
            ("out", "08:13:00", 300, 6),
            ("out", "08:25:00", 300, 6),
            ("back", "08:27:00", None, 6),
            ("back", "08:57:00", None, 6),
        ],
    )


def test_retiming_corrects_large_constant_delay_and_flags_out_of_order_trips(
    spark, tmp_path
):
    schedule = {"slow": [("A", 0), ("B", 10)], "backwards": [("A", 90), ("B", 80)]}
    facts = [
        visit
        for offset in range(6)
        for visit in run("slow", [("A", 0), ("B", 45)], MONDAY + timedelta(days=offset))
    ]
    tables = timetable_text(schedule, {}) | {
        "trip_blocks": [{"block_id": 1, "trip_id": "slow"}]
    }
    data_dir = write_dataset(tmp_path, stop_delay_events=facts, **tables)
    assert_rows_equal(
        learned.timetable_retiming(spark, data_dir).select(
            "proposed_arrival_time", "status"
        ),
        [
            ("08:00:00", "unchanged"),
            ("08:42:00", "retimed"),
            ("09:30:00", "disordered"),
            ("09:20:00", "disordered"),
        ],
    )


def test_retiming_limits_stop_times_scored_per_partition(spark, tmp_path, monkeypatch):
    original_best_shifts = retiming._best_shifts
    partition_sizes = []

    def spy_best_shifts(*args):
        shifts_df = original_best_shifts(*args)
        counts_df = (
            shifts_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        partition_sizes.extend(row["count"] for row in counts_df.collect())
        return shifts_df

    monkeypatch.setattr(retiming, "_best_shifts", spy_best_shifts)
    schedule = {f"T{number}": [("A", 0), ("B", 10)] for number in range(60)}
    facts = [
        visit
        for day in (MONDAY + timedelta(days=offset) for offset in range(6))
        for trip_id in schedule
        for visit in run(trip_id, [("A", 0), ("B", 45)], day, vehicle_id=trip_id)
    ]
    data_dir = write_dataset(
        tmp_path, stop_delay_events=facts, **timetable_text(schedule, {})
    )
    with overridden(spark, {TASK_ROWS_SETTING: "24"}):
        retimed_df = learned.timetable_retiming(spark, data_dir).where("stop_id = 'B'")
        assert_rows_equal(
            retimed_df.select("proposed_arrival_time"), [("08:42:00",)] * 60
        )
    assert sum(partition_sizes) == 60 and max(partition_sizes) <= 7


def min_vehicles_required(intervals: list[tuple[int, int]]) -> int:
    return max(
        sum(start <= instant < end for start, end in intervals)
        for instant, _ in intervals
    )


def time_range_seconds(times_pdf: pd.DataFrame) -> tuple[int, int]:
    matches = (
        re.fullmatch(r"(\d\d?):([0-5]\d):([0-5]\d)", value)
        for value in times_pdf.stack()
    )
    seconds = [
        3600 * int(match[1]) + 60 * int(match[2]) + int(match[3])
        for match in matches
        if match
    ]
    return min(seconds, default=0), max(seconds, default=0)


def test_retiming_improves_holdout_otp_without_extra_vehicles(spark, sample_dir):
    scored_pdf = learned.timetable_retiming(spark, sample_dir).toPandas()
    assert (
        len(scored_pdf)
        == open_dataset(spark, sample_dir).timetable().stop_times().count()
    )
    times = ["arrival_time", "departure_time"]
    original_intervals, proposed_intervals = (
        {
            trip_id: time_range_seconds(trip[columns])
            for trip_id, trip in scored_pdf.groupby("trip_id")
        }
        for columns in (times, [f"proposed_{column}" for column in times])
    )
    trip_blocks = [
        row
        for row in read_rows(sample_dir, TRIP_BLOCKS)
        if row["trip_id"] in original_intervals
    ]
    for block in group_rows(trip_blocks, lambda row: row["block_id"]).values():
        trip_ids = {row["trip_id"] for row in block}
        before, after = (
            min_vehicles_required([intervals[id] for id in trip_ids])
            for intervals in (original_intervals, proposed_intervals)
        )
        assert after <= before

    on_time_gain = (
        scored_pdf.proposed_on_time_count.sum() - scored_pdf.on_time_count.sum()
    )
    assert on_time_gain > 0.05 * scored_pdf.observations.sum()
    assert not (scored_pdf.shift_seconds > scored_pdf.spare_seconds).any()
    valid_pdf = scored_pdf[scored_pdf.status != "disordered"]
    for _, trip in valid_pdf.sort_values("stop_sequence").groupby("trip_id"):
        times = (
            trip[["proposed_arrival_time", "proposed_departure_time"]]
            .dropna()
            .to_numpy()
        )
        assert all(earlier <= later for earlier, later in pairwise(times.ravel()))
