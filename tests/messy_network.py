"""Generate a small random transit network with a high rate of edge cases.

All data is synthetic and covers ties, nulls, duplicate keys, fractional seconds, extreme
values, hot keys, and stops at the pole and on both sides of the antimeridian.
"""

from datetime import date, datetime, timedelta
from random import Random

from stopclock.schemas import WEEKDAYS
from tests import wire
from tests.builders import make_feed, make_journey

DAYS = [
    date(2024, 10, 10) + timedelta(days=offset) for offset in (*range(9), 11, 12, 13)
]
ROUTES = ["1", "1", "1", "01", "2", "é", " 2"]
TRIPS = ["", "t", "T", "😀", "～", *(f"T{number}" for number in range(14))]
STOPS = ["hub", "hub", "hub", *(f"S{number}" for number in range(22))]
VEHICLES = [None, "", "V1", "V1", "V1", "V2", "v2"]
SERVICES = ["WK", "WK", "ALL", "ALL", "EXTRA", "BROKEN", "", None]
DELAYS = [-61, -60, -31, -1, 0, 60, 61, 180, 300, 301, 301, 420, 420, 900]
EXTREME_DELAYS = [-(2**31), 2**31 - 1, 86_400]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "3.0",
    " 2 ",
    "+03",
    "N/A",
    "99999999999",
    "٣",
    "1\n",
    "1e999",
    "NaN",
]
EDGE_CASE_DATES = [
    None,
    "",
    "20250229",
    "00000101",
    "2024101",
    "2024-10-12",
    "20241012\n",
]
EDGE_CASE_TIMES = [None, "", "7:60:00", " 7:00:00", "100:00:00", "6:00:00", "25:10:00"]
DST_END_EPOCH = 1_729_990_800


class FuzzRandom(Random):
    def rarely(self, default, edge_cases, probability: float = 0.1):
        """Return a random edge case with the given probability, otherwise the default."""
        return self.choice(edge_cases) if self.random() < probability else default


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = FuzzRandom(seed)
    feeds = [_generate_feed(rng, snapshot_id) for snapshot_id in range(-3, 70)]
    feeds += rng.choices(feeds, k=10) + [feeds[5]] * 20
    return {
        "stop_delay_events": _generate_facts(rng),
        "poll_log": [
            _generate_poll_log_row(rng, poll_id)
            for poll_id in rng.sample(range(500), 150)
        ],
        "feed_messages": feeds,
        "feed_snapshots": [
            wire.make_snapshot(poll) for poll in feeds if not poll["decode_error"]
        ],
        **_generate_timetable(rng),
        "rider_journeys": [
            make_journey(
                id,
                *rng.choices([*STOPS, None, "", "nowhere"], k=2),
                rng.randrange(-90, 60),
            )
            for id in range(60)
        ],
        "trip_blocks": [
            {"block_id": len(trip_id), "trip_id": trip_id} for trip_id in TRIPS * 2
        ],
    }


def _generate_facts(rng: FuzzRandom) -> list[dict]:
    facts_by_key = {}
    for day in DAYS:
        for trip_id in rng.sample(TRIPS, 15):
            for row in _generate_run(rng, trip_id, day):
                facts_by_key[trip_id, row["stop_id"], row["stop_sequence"], day] = row
    return list(facts_by_key.values())


def _generate_run(rng: FuzzRandom, trip_id: str, day: date) -> list[dict]:
    route_id = FuzzRandom(trip_id).choice(ROUTES)
    vehicle_id = rng.choice(VEHICLES)
    start = datetime(day.year, day.month, day.day, 6, 50)
    start += timedelta(minutes=rng.randrange(0, 120, 5))
    rows = []
    for sequence, stop_id in enumerate(_generate_trip_stops(trip_id)):
        arrival = start + timedelta(
            seconds=120 * sequence + rng.choice([0, 0, 0.25, 59.75, -150])
        )
        departure = arrival + timedelta(seconds=rng.choice([0, 0, 30, 60, -5]))
        delays = [
            rng.rarely(rng.choice(DELAYS), [None] * 12 + EXTREME_DELAYS, 0.2)
            for _ in range(2)
        ]
        rows.append(
            {
                "observed_at": arrival + timedelta(days=rng.rarely(0, [1, 3])),
                "trip_id": trip_id,
                "stop_id": rng.rarely(stop_id, ["nowhere", *STOPS]),
                "stop_sequence": rng.rarely(sequence, [sequence + 1]),
                "service_date": day,
                "route_id": rng.rarely(route_id, ROUTES),
                "direction_id": rng.choice([None, 0, 0, 1]),
                "vehicle_id": rng.rarely(vehicle_id, VEHICLES),
                "arrival_delay": delays[0],
                "departure_delay": delays[1],
                "predicted_arrival": rng.rarely(
                    arrival, [None] * 30 + [datetime(2090, 1, 1)]
                ),
                "predicted_departure": rng.rarely(departure, [None]),
                "feed_timestamp": datetime(1970, 1, 1),
                "hour_of_day": arrival.hour,
                "day_of_week": day.weekday(),
                "is_on_time": rng.choice([True, True, False, None]),
            }
        )
    return rows


def _generate_trip_stops(trip_id: str) -> list[str]:
    rng = FuzzRandom(TRIPS.index(trip_id) % 8)
    return rng.choices(STOPS, k=rng.choice([1, 4, 6, 9, 16]))


def _generate_poll_log_row(rng: FuzzRandom, poll_id: int) -> dict:
    before_midnight = datetime(2024, 10, 10, 21)
    offset_seconds = 150 * rng.randrange(150) + rng.rarely(0, [0.5])
    polled_at = before_midnight + timedelta(seconds=offset_seconds)
    feed_age = timedelta(seconds=rng.choice([0, 300, 301, 600]))
    header_time = polled_at.replace(microsecond=0) - feed_age
    return {
        "poll_id": poll_id,
        "polled_at": polled_at,
        "trip_updates_count": rng.choice([None, 0, 5, 70]),
        "fetch_duration_ms": rng.rarely(rng.randrange(900), [None]),
        "error_message": rng.rarely(None, ["", "timed out"], 0.35),
        "trip_feed_timestamp": rng.rarely(
            header_time, [None, datetime(1970, 1, 1)], 0.2
        ),
    }


def _generate_feed(rng: FuzzRandom, snapshot_id: int) -> dict:
    quarter_hours = rng.choice([-9, -6, -4, -1, 0, 0, 1, 3, 6])
    poll_epoch = DST_END_EPOCH + 900 * quarter_hours + rng.choice([0, 0, 0, 0.5])
    header_time = rng.rarely(
        int(poll_epoch) - rng.choice([-10, 0, 300, 301]), [None, int(poll_epoch) * 1000]
    )
    return make_feed(
        snapshot_id,
        at=poll_epoch,
        decode_error=rng.rarely(None, ["", "cut off"], 0.05),
        header=rng.rarely({"timestamp": header_time}, [None]),
        entity=rng.rarely(
            [_generate_entity(rng, int(poll_epoch)) for _ in range(rng.randrange(7))],
            [None],
            0.05,
        ),
    )


def _generate_entity(rng: FuzzRandom, poll_epoch: int) -> dict:
    def generate_stop_time_event() -> dict | None:
        time = rng.rarely(
            poll_epoch + rng.choice([-1, 0, 180, 900, 1800]), [None] * 30 + [2**62, -1]
        )
        return rng.rarely(
            {"delay": rng.choice([None, 0, 300, 301, 301]), "time": time}, [None]
        )

    trip = {
        "trip_id": rng.choice([None, "ghost", *TRIPS[:7]]),
        "route_id": rng.rarely(rng.choice(ROUTES), [None, ""]),
        "direction_id": rng.rarely(rng.choice([None, 0, 1, 127]), [128], 0.02),
        "start_date": rng.rarely(
            rng.choice(["20241023", "20241027"]),
            [*EDGE_CASE_DATES, "00010101", "15821010"],
            0.2,
        ),
    }
    stop_updates = [
        {
            "stop_sequence": rng.rarely(rng.randrange(2), [None] * 9 + [2**32 - 1]),
            "stop_id": rng.rarely(rng.choice(STOPS[:5]), [None, ""]),
            "arrival": generate_stop_time_event(),
            "departure": generate_stop_time_event(),
        }
        for _ in range(rng.randrange(6))
    ]
    trip_update = {
        "trip": rng.rarely(trip, [None], 0.03),
        "vehicle": rng.rarely(
            {"id": rng.choice(VEHICLES), "label": rng.choice(VEHICLES)}, [None]
        ),
        "stop_time_update": rng.rarely(stop_updates, [None], 0.03),
    }
    return {"trip_update": rng.rarely(trip_update, [None], 0.05)}


def _generate_timetable(rng: FuzzRandom) -> dict[str, list[dict]]:
    def add_edge_case_ids(ids: list[str]) -> list[str | None]:
        return [*dict.fromkeys(ids), ids[-1], None, None, ""]

    def generate_stop_time(sequence: int) -> str | None:
        return rng.rarely(f"7:{2 * sequence:02}:00", EDGE_CASE_TIMES, 0.2)

    def generate_coordinates() -> dict:
        lat, lon = rng.choice(
            [
                (10, 20),
                (10, 20),
                (0, 0),
                (-5, 179.999),
                (-5, -180),
                (89.998, rng.randrange(180)),
            ]
        )
        return {
            "stop_lat": rng.rarely(
                f"{lat + rng.randrange(3) / 1000}", [*EDGE_CASE_NUMBERS, "91"]
            ),
            "stop_lon": f"{lon + rng.randrange(2) / 1000:e}",
        }

    service_calendars = {
        "WK": ("1111100", "20241011", "20241024"),
        "ALL": (["1", "1", "1", "1", "true", None, "1"], "20240901", "20241130"),
        "BROKEN": ("1111111", "20241001", "20250229"),
        "BACKWARDS": ("1111111", "20241020", "20241001"),
        "OPEN": ("1111111", "20241001", None),
    }
    return {
        "routes_txt": [
            {
                "route_id": id,
                "route_short_name": id,
                "route_type": rng.rarely("3", EDGE_CASE_NUMBERS, 0.4),
            }
            for id in add_edge_case_ids(ROUTES)
        ],
        "stops_txt": [
            {"stop_id": id, "stop_name": f" {id}", **generate_coordinates()}
            for id in add_edge_case_ids(STOPS)
        ],
        "trips_txt": [
            {
                "trip_id": id,
                "route_id": rng.rarely(
                    FuzzRandom(id or "").choice(ROUTES), [None, "gone"]
                ),
                "service_id": rng.choice(SERVICES),
                "direction_id": rng.rarely("1", ["128", *EDGE_CASE_NUMBERS]),
            }
            for id in add_edge_case_ids(TRIPS)
        ],
        "stop_times_txt": [
            {
                "trip_id": trip_id,
                "stop_sequence": rng.rarely(str(sequence), EDGE_CASE_NUMBERS, 0.08),
                "stop_id": rng.rarely(stop_id, [None, "gone"], 0.03),
                "arrival_time": generate_stop_time(sequence),
                "departure_time": generate_stop_time(sequence),
            }
            for trip_id in TRIPS
            for sequence, stop_id in enumerate(_generate_trip_stops(trip_id))
        ],
        "calendar_txt": [
            {
                "service_id": id,
                **dict(zip(WEEKDAYS, flags)),
                "start_date": start,
                "end_date": end,
            }
            for id, (flags, start, end) in service_calendars.items()
        ],
        "calendar_dates_txt": [
            {
                "service_id": rng.choice(SERVICES),
                "date": rng.rarely(f"202410{rng.randrange(10, 28)}", EDGE_CASE_DATES),
                "exception_type": rng.rarely(rng.choice("1123"), EDGE_CASE_NUMBERS),
            }
            for _ in range(50)
        ],
    }
