"""Tests for shortest paths, journey routing and stop centrality."""

import math
from datetime import timedelta
from itertools import product
from random import Random

import pytest

from stopclock.analytics import connection_scan, journeys
from stopclock.analytics.journeys import compute_route_reachability
from stopclock.plans import network
from stopclock.schemas import FACTS, RIDER_JOURNEYS
from tests import brute_force
from tests.builders import (
    EIGHT_AM,
    MONDAY,
    frame,
    make_journey,
    read_rows,
    run,
    timetable_text,
    write_dataset,
)
from tests.comparison import assert_rows_equal


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_travel_times_match_brute_force_relaxation(spark, data_dir):
    expected = brute_force.riding_times(read_rows(data_dir, FACTS))
    assert_rows_equal(network.travel_time_from_trunk(spark, data_dir), expected)


def test_earliest_arrivals_match_brute_force_search(spark, data_dir):
    expected = brute_force.earliest_arrivals(read_rows(data_dir, FACTS))
    assert_rows_equal(network.earliest_arrival(spark, data_dir), expected)


def test_reachability_allows_unlimited_transfers(spark):
    facts = [
        visit
        for leg in range(26)
        for visit in run(
            f"T{leg}", [(f"S{leg}", leg), (f"S{leg + 1}", leg + 1)], route_id=str(leg)
        )
    ]
    reachable_df = compute_route_reachability(
        frame(spark, FACTS, facts), route_id="0", start_hour=8
    )
    assert reachable_df.where("stop_id = 'S26'").first().travel_seconds == 26 * 60


def test_centrality_matches_exact_pagerank(spark, data_dir):
    expected = brute_force.page_rank(read_rows(data_dir, FACTS))
    assert_rows_equal(
        network.stop_centrality(spark, data_dir), expected, tolerance=2e-8
    )


def test_multi_block_routing_matches_per_journey_search(
    spark, tmp_path, as_if_large, monkeypatch
):
    # Two towns, each with a third of its visits at stop 0, and stops 1 to 3 spaced 111 m apart.
    monkeypatch.setattr(journeys, "LABELS_PER_BLOCK", 1000)
    rng = Random(3)
    towns = [[f"{town}{n}" for n in [0] * 5 + [*range(12)]] for town in "XY"]
    latitudes = {
        f"{t}{n}": lat + n / 1000 for t, lat in zip("XY", (10, 20)) for n in (1, 2, 3)
    }
    footpaths = [
        (f"{t}{a}", f"{t}{b}", 89) for t in "XY" for a, b in ("12", "21", "23", "32")
    ]
    schedule = {}
    for trip in range(60):
        stops, start = rng.choices(rng.choice(towns), k=5), rng.randrange(60)
        schedule[f"T{trip}"] = list(
            zip(stops, sorted(start + rng.randrange(9) for _ in stops))
        )
    facts = [
        visit
        for trip_id, stop_times in schedule.items()
        for visit in run(trip_id, stop_times)
    ]
    rider_journeys = [
        (
            id,
            *rng.choices(rng.choice([*towns, sum(towns, ["far"])]), k=2),
            rng.randrange(60),
        )
        for id in range(200)
    ]
    expected = []
    for id, origin, destination, minutes in rider_journeys:
        start = EIGHT_AM + timedelta(minutes=minutes)
        arrivals = brute_force.earliest_times_by_stop(
            brute_force.consecutive_visit_pairs(facts), {origin: start}, footpaths
        )
        seconds = (
            (arrivals[destination] - start).total_seconds()
            if destination in arrivals
            else None
        )
        expected.append((id, seconds, seconds, 0))

    tables = timetable_text(schedule, latitudes) | {
        "rider_journeys": [make_journey(*row) for row in rider_journeys]
    }
    data_dir = write_dataset(tmp_path, stop_delay_events=facts, **tables)
    columns = (
        "median_planned_seconds",
        "median_achieved_seconds",
        "missed_connection_days",
    )
    result_df = network.journey_reliability(spark, data_dir)
    assert_rows_equal(result_df.select("journey_id", *columns), expected)


def test_single_town_journeys_do_not_replicate_connections(
    spark, tmp_path, monkeypatch
):
    block_counts = []

    def spy_connection_scan(dates, starts_df, *args):
        block_counts.extend(
            row.blocks for row in starts_df.select("blocks").distinct().collect()
        )
        return connection_scan.quickest_ways(dates, starts_df, *args)

    monkeypatch.setattr(journeys, "quickest_ways", spy_connection_scan)
    monkeypatch.setattr(connection_scan, "EVENTS_PER_SWEEP", 1)
    # 1,200 stops and 1,200 journeys, each with one transfer at the hub.
    schedule = {f"in{n}": [(f"A{n}", 0), ("hub", 5)] for n in range(600)}
    schedule |= {f"out{n}": [("hub", 6), (f"B{n}", 7 + n % 50)] for n in range(600)}
    facts = [
        visit
        for trip_id, stop_times in schedule.items()
        for visit in run(trip_id, stop_times)
    ]
    rider_journeys = [
        make_journey(n, f"A{n // 2}", f"B{n % 600}", 0) for n in range(1200)
    ]
    tables = timetable_text(schedule, {}) | {"rider_journeys": rider_journeys}
    data_dir = write_dataset(tmp_path, stop_delay_events=facts, **tables)
    columns = "median_achieved_seconds", "change_days", "missed_connection_days"
    assert_rows_equal(
        network.journey_reliability(spark, data_dir).select("journey_id", *columns),
        [(n, 60.0 * (7 + n % 50), 1, 0) for n in range(1200)],
    )
    assert block_counts == [1, 1]


def test_late_feeder_causes_missed_walking_transfer(spark, tmp_path):
    # B and C are 111 m apart, an 89-second walk; all other stops are far from each other.
    latitudes = {"A": 10.0, "B": 10.1, "C": 10.101, "D": 10.2}
    schedule = {
        "in": [("A", 0), ("B", 10)],
        "out": [("C", 13), ("D", 20)],
        "next": [("C", 103), ("D", 110), ("E", 125), ("F", 130)],
        "night": [("A", 770), ("E", 785), ("F", 790)],
    }
    trips_by_day = [
        schedule,
        schedule | {"in": [("A", 0), ("B", 12)]},
        {"in": schedule["in"]},
    ]
    facts = [
        visit
        for offset, trips in enumerate(trips_by_day)
        for trip_id, stop_times in trips.items()
        for visit in run(trip_id, stop_times, MONDAY + timedelta(days=offset))
    ]
    rider_journeys = [
        ("A", "B", 0),
        ("A", "C", 0),
        ("A", "D", 0),
        ("A", "E", 0),
        ("E", "F", 780),
    ]
    rider_journeys += [("B", "C", 0), ("F", "A", 0), (None, "A", 0)]
    tables = timetable_text(schedule, latitudes)
    tables["rider_journeys"] = [
        make_journey(id, *row) for id, row in enumerate(rider_journeys)
    ]
    data_dir = write_dataset(tmp_path, stop_delay_events=facts, **tables)
    assert_rows_equal(
        network.journey_reliability(spark, data_dir).drop(
            "journey_id", "start_seconds", "riders"
        ),
        [
            ("A", "B", 3, 3, 0, 0, 600.0, 600.0, 708.0, 100.0),
            ("A", "C", 3, 3, 0, 0, 689.0, 689.0, 797.0, 100.0),
            ("A", "D", 3, 2, 3, 2, 1200.0, 6600.0, None, 100 / 3),
            ("A", "E", 3, 2, 3, 1, 7500.0, 7500.0, None, 200 / 3),
            ("E", "F", 3, 2, 0, 0, 600.0, 600.0, None, 200 / 3),
            ("B", "C", 3, 3, 0, 0, 89.0, 89.0, 89.0, 100.0),
            ("F", "A", 0, 0, 0, 0, None, None, None, None),
            (None, "A", 0, 0, 0, 0, None, None, None, None),
        ],
    )


def test_walking_times_use_exact_stop_coordinates(spark, tmp_path):
    # A line of stops 11 m apart, plus a second stop at the same coordinates as the first.
    latitudes = {f"S{n:02}": 10 + n / 10_000 for n in range(20)} | {"twin": 10.0}
    rider_journeys, expected = [], []
    for id, stop_pair in enumerate(product(latitudes, repeat=2)):
        metres = brute_force.haversine_metres(
            *((latitudes[stop_id], 20) for stop_id in stop_pair)
        )
        seconds = float(math.ceil(metres / 1.25)) if metres <= 150 else None
        rider_journeys.append(make_journey(id, *stop_pair, 0))
        expected.append((id, seconds, seconds))

    stop_times = [("A", 0), ("B", 10)]
    tables = timetable_text({"elsewhere": stop_times}, latitudes) | {
        "rider_journeys": rider_journeys
    }
    data_dir = write_dataset(
        tmp_path, stop_delay_events=run("elsewhere", stop_times), **tables
    )
    columns = "journey_id", "median_planned_seconds", "median_achieved_seconds"
    assert_rows_equal(
        network.journey_reliability(spark, data_dir).select(*columns), expected
    )


def test_sample_journey_metrics_are_consistent(spark, small_dir):
    result_rows = network.journey_reliability(spark, small_dir).collect()
    expected = [tuple(row.values()) for row in read_rows(small_dir, RIDER_JOURNEYS)]
    assert_rows_equal([row[:5] for row in result_rows], expected)
    assert any(row.days for row in result_rows)
    for row in (row for row in result_rows if row.days):
        assert row.missed_connection_days <= row.change_days <= row.days
        assert 0 <= row.median_planned_seconds
        assert row.on_time_percentage <= 100 * row.completed_days / row.days <= 100
