"""Brute-force reference implementations for results that SQL can't express."""

import csv
import io
import math
import re
import zipfile
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime, time, timedelta
from itertools import pairwise
from statistics import median

import numpy as np

from stopclock.schemas import SCHEDULE_FILES, TableSpec


def group_rows(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def group_by_run(facts: list[dict]) -> list[list[dict]]:
    sorted_rows = sorted(facts, key=lambda row: (row["stop_sequence"], row["stop_id"]))
    rows_with_trip = (row for row in sorted_rows if row["trip_id"])
    return list(
        group_rows(
            rows_with_trip, lambda row: (row["trip_id"], row["service_date"])
        ).values()
    )


def consecutive_visit_pairs(facts: list[dict]) -> list[tuple[dict, dict]]:
    return [pair for run in group_by_run(facts) for pair in pairwise(run)]


def riding_times(facts: list[dict]) -> list[tuple]:
    durations = defaultdict(list)
    for a, b in consecutive_visit_pairs(facts):
        if (
            a["stop_id"] != b["stop_id"]
            and a["predicted_arrival"]
            and b["predicted_arrival"]
        ):
            start, end = (
                row["predicted_arrival"].replace(microsecond=0) for row in (a, b)
            )
            if 1 <= (seconds := (end - start).total_seconds()) <= 7200:
                durations[a["stop_id"], b["stop_id"]].append(seconds)
    edge_weights = {
        edge: median(seconds)
        for edge, seconds in durations.items()
        if len(seconds) >= 3
    }
    distances = {row["stop_id"]: (0.0, 0) for row in facts if row["route_id"] == "1"}
    previous_distances = None
    while distances != previous_distances:
        previous_distances = dict(distances)
        for (source, target), cost in edge_weights.items():
            if source in distances:
                candidate = (distances[source][0] + cost, distances[source][1] + 1)
                distances[target] = min(candidate, distances.get(target, candidate))
    return [(stop_id, *distance) for stop_id, distance in distances.items()]


def earliest_times_by_stop(
    hops: list[tuple[dict, dict]], start_times: dict[str, datetime], walks: list[tuple]
) -> dict:
    """Return the earliest arrival per stop, allowing one walk at the start and after each hop."""
    arrivals, previous_arrivals = {}, None

    def update_arrivals(stop_id: str, arrival_time: datetime) -> None:
        neighbours = [
            (target, seconds) for source, target, seconds in walks if source == stop_id
        ]
        for target, seconds in [(stop_id, 0), *neighbours]:
            arrivals[target] = min(
                arrival_time + timedelta(seconds=seconds),
                arrivals.get(target, datetime.max),
            )

    for stop_id, start_time in start_times.items():
        update_arrivals(stop_id, start_time)
    while arrivals != previous_arrivals:
        previous_arrivals = dict(arrivals)
        for a, b in hops:
            departure = a["predicted_departure"]
            arrival = b["predicted_arrival"]
            if (
                departure
                and arrival
                and arrivals.get(a["stop_id"], datetime.max) <= departure <= arrival
            ):
                update_arrivals(b["stop_id"], arrival)
    return arrivals


def earliest_arrivals(facts: list[dict]) -> list[tuple]:
    rows = []
    for service_date, visits in group_rows(
        facts, lambda row: row["service_date"]
    ).items():
        start_time = datetime.combine(service_date, time(7))
        start_times = {
            row["stop_id"]: start_time for row in visits if row["route_id"] == "1"
        }
        for stop_id, arrival_time in earliest_times_by_stop(
            consecutive_visit_pairs(visits), start_times, walks=[]
        ).items():
            rows.append(
                (
                    service_date,
                    stop_id,
                    arrival_time,
                    int((arrival_time - start_time).total_seconds()),
                )
            )
    return rows


def page_rank(facts: list[dict]) -> list[tuple]:
    edges = ((a["stop_id"], b["stop_id"]) for a, b in consecutive_visit_pairs(facts))
    edge_counts = Counter(
        (source, target) for source, target in edges if source != target
    )
    stops = sorted({stop for edge in edge_counts for stop in edge})
    weights = np.array(
        [[edge_counts[source, target] for target in stops] for source in stops]
    )
    outflow = weights.sum(axis=1)
    inflow = weights.sum(axis=0)
    num_stops = len(stops)
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(num_stops, 1 / num_stops)
            for row in weights
        ]
    )
    scores = np.linalg.solve(
        np.eye(num_stops) - 0.85 * transition_matrix.T,
        np.full(num_stops, 0.15 / num_stops),
    )
    return list(zip(stops, scores.tolist(), inflow.tolist(), outflow.tolist()))


def haversine_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def components(nodes: Iterable, edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def open_zip(payload: bytes | None) -> zipfile.ZipFile | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload or b""))
    except zipfile.BadZipFile:
        return None
    return None if archive.testzip() else archive


def parse_text_records(content: bytes, spec: TableSpec) -> list[tuple]:
    """Parse the columns in ``spec`` from a CSV file, raising ``ValueError`` if it is invalid."""
    # The csv module would treat a bare carriage return as a newline and accept an unclosed quote.
    text = re.sub("\r(?!\n)", "\ud800", content.decode("utf-8-sig"))
    reader = csv.reader(io.StringIO(text + "\nthe end", newline=""))
    header, *records, sentinel_row = [
        [field.replace("\ud800", "\r") for field in row] for row in reader if row
    ]
    if sentinel_row != ["the end"]:
        raise ValueError("unclosed quote")
    if not set(spec.columns) <= set(header):
        raise ValueError("missing column")
    row_dicts = [dict(zip(header, record, strict=True)) for record in records]
    return [
        tuple(record[name] or None for name in spec.columns) for record in row_dicts
    ]


def loaded_files(
    archives: list[dict],
) -> list[tuple[dict, TableSpec, str, list[tuple] | None]]:
    """Return the status and typed rows for each download and file, in load order."""
    results = []
    for download in sorted(
        archives, key=lambda row: (row["downloaded_ts"], row["archive_id"])
    ):
        archive = open_zip(download["payload"])
        has_failed = False
        for spec in SCHEDULE_FILES:
            filename, rows = f"{spec.name}.txt", None
            if archive is None or has_failed:
                status = "not_reached" if has_failed else "unreadable"
            elif filename not in archive.namelist():
                status = "absent"
            else:
                try:
                    status, rows = "loaded", _parse_typed_records(
                        archive.read(filename), spec
                    )
                except ValueError:
                    status, has_failed = "failed", True
            results.append((download, spec, status, rows))
    return results


def _parse_typed_records(content: bytes, spec: TableSpec) -> list[tuple]:
    rows = [
        tuple(map(_cast_value, record, spec.columns.values()))
        for record in parse_text_records(content, spec)
    ]
    row_dicts = [dict(zip(spec.columns, row)) for row in rows]
    distinct_keys = {tuple(row[name] for name in spec.key) for row in row_dicts}
    if len(distinct_keys) < len(rows) or any(
        row[name] is None for row in row_dicts for name in spec.required
    ):
        raise ValueError("broken constraint")
    return rows


def _cast_value(text: str | None, kind: str):
    if text is None or kind == "string":
        return text
    if kind == "boolean":
        return text == "1"
    if kind == "date" and re.fullmatch("[0-9]{8}", text):
        return datetime.strptime(text, "%Y%m%d").date()
    if (
        kind == "double"
        and re.fullmatch("[-+0-9.eE ]+", text)
        and math.isfinite(float(text))
    ):
        return float(text)
    limit = {"tinyint": 2**7, "int": 2**31}.get(kind, 0)
    if re.fullmatch("[-+0-9 ]+", text) and -limit <= int(text) < limit:
        return int(text)
    raise ValueError(text)
