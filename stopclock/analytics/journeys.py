"""Reachability and journey reliability across the network, based on earliest-arrival searches."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_from_unix_date,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    percentile,
    posexplode,
    size,
    stack,
    when,
)

from stopclock.analytics.adherence import get_service_date_range
from stopclock.analytics.connection_scan import quickest_ways
from stopclock.analytics.routing import (
    compute_earliest_arrivals,
    build_hops,
    build_timed_hops,
)
from stopclock.analytics.stops import stops_to_places
from stopclock.analytics.summaries import is_in_service_dates
from stopclock.functions.digests import set_digest
from stopclock.functions.parsing import is_non_empty, parse_clock
from stopclock.functions.punctuality import effective_time, percentage
from stopclock.functions.times import (
    MICROS_PER_SECOND,
    floor_div,
    from_micros,
    from_seconds,
    midnight_epoch_seconds,
    to_micros,
)
from stopclock.operators.graphs import connected_components
from stopclock.operators.proximity import merge_coincident, find_nearby_pairs
from stopclock.operators.sizing import (
    prepare_lookup_table,
    measure_size,
    get_task_count,
)
from stopclock.schedule.service import service_dates
from stopclock.schedule.timetable import Timetable
from stopclock.schemas import RIDER_JOURNEYS, RUN_KEY, RUN_ORDER, VISIT_KEY
from stopclock.workspace import checkpoint, run_concurrently, stage

JOURNEY_DAY_KEYS = ["service_date", "journey_id"]
DAY_COUNT_COLUMNS = ["days", "completed_days", "change_days", "missed_connection_days"]
# A block stores one label per journey and place. Tracing transfers adds one per journey and line,
# and each label identifies a ride. Without tracing, a label is one bit, so far more fit in a block.
LABELS_PER_BLOCK = 8_000_000
JOURNEYS_PER_BLOCK = 2048
BITS_PER_LABEL = 64
UNTRACED_JOURNEYS_PER_BLOCK = 16_384


@dataclass(frozen=True)
class JourneySettings:
    """A rider's maximum walking distance, walking speed and delay tolerance."""

    walk_m: float = 150
    walk_m_per_second: float = 1.25
    tolerance_seconds: int = 300


DEFAULT_JOURNEY_SETTINGS = JourneySettings()


def compute_route_reachability(
    facts: DataFrame, route_id: str, start_hour: int = 7
) -> DataFrame:
    """Compute the earliest arrival at each stop from any stop on a route, per service date.

    Uses observed times and assumes instant transfers and no walking.
    """
    start_time = _start_time_micros(lit(start_hour * 3600))
    origins = facts.where(col("route_id") == route_id).withColumn("arrival", start_time)
    hops = stage(build_hops(facts).drop("boards", "alights"), "hops")
    return compute_earliest_arrivals(hops, origins).select(
        "service_date",
        "stop_id",
        from_micros(col("arrival")).alias("arrival"),
        floor_div(col("arrival") - start_time, MICROS_PER_SECOND).alias(
            "travel_seconds"
        ),
    )


def compute_journey_reliability(
    facts: DataFrame,
    timetable: Timetable,
    journeys: DataFrame,
    settings: JourneySettings = DEFAULT_JOURNEY_SETTINGS,
) -> DataFrame:
    """Return ``journeys`` with reliability metrics for each journey.

    For every observed date, the fastest path is computed twice: from the timetable and from the
    observed times. Both include the initial wait and short walks, and may span the whole service
    day. ``days`` counts the dates with a scheduled path; it is 0 if the origin, destination or
    start time is missing. Of those dates, ``completed_days`` had an observed path, ``change_days``
    had a planned transfer, and ``missed_connection_days`` had a planned transfer that failed or
    involved an unobserved bus. Days without an observed path sort last among the achieved times,
    and a percentile that falls on such a day is null.

    Stops within ``walk_m`` of each other are connected by a walk, timed by the distance between them.
    """
    spark = facts.sparkSession
    observed_visits = _fill_missing_times(facts)
    positions = stops_to_places(timetable.placed_stops())
    stops, services = run_concurrently(
        spark,
        lambda: checkpoint(merge_coincident(positions)),
        lambda: checkpoint(_services_on_observed_dates(facts, timetable)),
    )
    merged_stops = stops.where("id != merged_id").select("id", "merged_id")
    place_lookup = measure_size(merged_stops.toDF("stop_id", "place")).rows
    date_mapping = checkpoint(_map_equivalent_dates(services))
    # Safe to collect: there is only one row per calendar date.
    canonical_dates = dict(date_mapping.collect())
    planned_dates = sorted(set(canonical_dates.values()))
    runs = timetable.trips().join(
        services.where(is_in_service_dates(planned_dates)), "service_id"
    )
    runs = stage(runs.select(*RUN_KEY), "runs")
    walks, planned_hops, observed_hops = run_concurrently(
        spark,
        lambda: _walks(stops, settings),
        lambda: _encode_hops(_build_scheduled_visits(timetable, runs), place_lookup),
        lambda: stage(
            build_timed_hops(_with_place_id(observed_visits, place_lookup), "place"),
            "hops",
        ),
    )

    queries = stage(_map_journeys_to_places(journeys, place_lookup), "journeys")
    nodes = _build_network_nodes(planned_hops, observed_hops, walks, queries)

    def with_network(df: DataFrame) -> DataFrame:
        return df.join(nodes, "source")

    target_networks = nodes.select("source", "network").toDF("target", "network")
    routable_queries = with_network(queries).join(
        target_networks, ["target", "network"], "left_semi"
    )

    def search(
        dates: list[date], hops: DataFrame, hop_count: int, with_changes: bool
    ) -> DataFrame:
        blocks = col("traced_blocks" if with_changes else "untraced_blocks")
        num_tasks = get_task_count(
            spark, hop_count * (nodes.agg(avg(blocks)).first()[0] or 0)
        )
        inputs = (
            df.withColumn("blocks", blocks)
            for df in (routable_queries, hops, with_network(walks))
        )
        return stage(quickest_ways(dates, *inputs, num_tasks, with_changes), "ways")

    scheduled_edges = _expand_hops_to_runs(with_network(planned_hops), runs)
    observed_edges = with_network(observed_hops)
    max_scheduled_hops = planned_hops.count() * len(planned_dates)
    plans, achieved = run_concurrently(
        spark,
        lambda: search(
            planned_dates, scheduled_edges, max_scheduled_hops, with_changes=True
        ),
        lambda: search(
            list(canonical_dates),
            observed_edges,
            observed_hops.count(),
            with_changes=False,
        ),
    )
    planned = _expand_to_equivalent_dates(plans, date_mapping)
    calls = _expand_to_equivalent_dates(
        stage(_build_transfer_calls(plans, planned_hops), "calls"), date_mapping
    )
    missed = _flag_missed_connections(calls, observed_visits)
    metrics = _compare_journey_times(
        planned, achieved, missed, settings.tolerance_seconds
    )
    all_journeys = journeys.select(*RIDER_JOURNEYS.columns)
    return all_journeys.join(metrics, "journey_id", "left").fillna(0, DAY_COUNT_COLUMNS)


def _compare_journey_times(
    planned: DataFrame, achieved: DataFrame, missed: DataFrame, tolerance: int
) -> DataFrame:
    seconds = floor_div(col("micros"), MICROS_PER_SECOND)
    on_time_count = count_if(col("achieved") <= col("planned") + tolerance)
    percentiles = percentile(coalesce("achieved", lit(math.inf)), [0.5, 0.95])
    median, p95 = (when(percentiles[i] < math.inf, percentiles[i]) for i in (0, 1))
    return (
        planned.select(*JOURNEY_DAY_KEYS, seconds.alias("planned"), "changes")
        .join(
            achieved.select(*JOURNEY_DAY_KEYS, seconds.alias("achieved")),
            JOURNEY_DAY_KEYS,
            "left",
        )
        .join(missed, JOURNEY_DAY_KEYS, "left")
        .groupBy("journey_id")
        .agg(
            count("*").alias("days"),
            count("achieved").alias("completed_days"),
            count_if(size("changes") > 0).alias("change_days"),
            count_if("missed").alias("missed_connection_days"),
            F.median("planned").alias("median_planned_seconds"),
            median.alias("median_achieved_seconds"),
            p95.alias("p95_achieved_seconds"),
            percentage(on_time_count, count("*")).alias("on_time_percentage"),
        )
    )


def _services_on_observed_dates(facts: DataFrame, timetable: Timetable) -> DataFrame:
    """Return the active services on dates with facts. Other dates are treated as collection gaps."""
    dates = checkpoint(facts.select("service_date").distinct())
    return service_dates(timetable, *get_service_date_range(dates)).join(
        dates, "service_date"
    )


def _map_equivalent_dates(services: DataFrame) -> DataFrame:
    """Map each date to the earliest date with the same services, and thus the same planned journeys."""
    date_digests = services.groupBy("service_date").agg(
        set_digest("service_id").alias("digest")
    )
    canonical_date = F.min("service_date").over(Window.partitionBy("digest"))
    return date_digests.select("service_date", canonical_date.alias("twin"))


def _expand_to_equivalent_dates(rows: DataFrame, date_mapping: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("service_date", "twin").join(
        broadcast(date_mapping), "twin"
    )


def _start_time_micros(seconds: Column) -> Column:
    return (midnight_epoch_seconds("service_date") + seconds) * MICROS_PER_SECOND


def _fill_missing_times(visits: DataFrame) -> DataFrame:
    """Fill a missing arrival or departure time from the other, and drop visits that have neither."""
    return visits.where(effective_time().isNotNull()).select(
        *VISIT_KEY,
        effective_time().alias("predicted_arrival"),
        greatest("predicted_arrival", "predicted_departure").alias(
            "predicted_departure"
        ),
    )


def _build_scheduled_visits(timetable: Timetable, runs: DataFrame) -> DataFrame:
    """Build one set of scheduled visits for each trip in ``runs``, dated 1970-01-01."""
    time_columns = {
        f"predicted_{event}": from_seconds(parse_clock(col(f"{event}_time")))
        for event in ("arrival", "departure")
    }
    visits = (
        timetable.stop_times()
        .join(runs, "trip_id", "left_semi")
        .withColumns(time_columns)
    )
    return _fill_missing_times(
        visits.withColumn("service_date", date_from_unix_date(lit(0)))
    )


def _expand_hops_to_runs(hops: DataFrame, runs: DataFrame) -> DataFrame:
    time_columns = {
        name: _start_time_micros(lit(0)) + col(name) for name in ("departs", "arrives")
    }
    return hops.drop("service_date").join(runs, "trip_id").withColumns(time_columns)


def _encode_hops(visits: DataFrame, place_lookup: DataFrame) -> DataFrame:
    hops = build_hops(stage(_with_place_id(visits, place_lookup), "visits"), "place")
    id_columns = {
        "id": monotonically_increasing_id(),
        "line": concat_ws(":", "stretch", "trip_id"),
    }
    return stage(hops.withColumns(id_columns).drop("stretch", "position"), "hops")


def _with_place_id(rows: DataFrame, place_lookup: DataFrame) -> DataFrame:
    """Add ``place``, defaulting to ``stop_id`` for unmapped stops such as those without coordinates."""
    return rows.join(place_lookup, "stop_id", "left").withColumn(
        "place", coalesce("place", "stop_id")
    )


def _map_journeys_to_places(journeys: DataFrame, place_lookup: DataFrame) -> DataFrame:
    """Drop incomplete journeys and map their stops to ``source`` and ``target`` place ids."""
    origin = col("origin_stop_id")
    destination = col("destination_stop_id")
    has_start = col("start_seconds").isNotNull()
    valid_journeys = journeys.where(
        is_non_empty(origin) & is_non_empty(destination) & has_start
    )
    with_origin = _with_place_id(
        valid_journeys.withColumn("stop_id", origin), place_lookup
    )
    with_destination = with_origin.withColumnRenamed("place", "source").withColumn(
        "stop_id", destination
    )
    queries = _with_place_id(with_destination, place_lookup).withColumnsRenamed(
        {"journey_id": "id", "place": "target"}
    )
    return queries.select("id", "start_seconds", "source", "target")


def _walks(stops: DataFrame, settings: JourneySettings) -> DataFrame:
    pairs = find_nearby_pairs(stops.where("id = merged_id"), settings.walk_m).where(
        "source != target"
    )
    walk_micros = (
        ceil(col("distance_m") / settings.walk_m_per_second) * MICROS_PER_SECOND
    )
    return stage(pairs.select("source", "target", walk_micros.alias("walk")), "walks")


def _build_network_nodes(
    planned_hops: DataFrame,
    observed_hops: DataFrame,
    walks: DataFrame,
    queries: DataFrame,
) -> DataFrame:
    """Return each place, as ``source``, with its network id and that network's block counts.

    A network is a connected component of the hop and walk graph. Each is searched independently.
    """
    edge_columns = ["source", "target"]
    edges = (
        planned_hops.select(edge_columns)
        .union(observed_hops.select(edge_columns))
        .union(walks.select(edge_columns))
        .distinct()
    )
    components = stage(
        connected_components(edges).toDF("source", "component"), "components"
    )
    lines = (
        planned_hops.select("line", "source")
        .distinct()
        .groupBy("line")
        .agg(F.min("source"))
    )
    node_counts = (
        queries.select("source", lit(1).alias("journeys"), lit(0).alias("lines"))
        .union(lines.drop("line").select("*", lit(0), lit(1)))
        .union(components.select("source", lit(0), lit(0)))
        .groupBy("source")
        .agg(F.sum("journeys").alias("journeys"), F.sum("lines").alias("lines"))
        .join(components, "source", "left")
    )
    component_nodes = checkpoint(
        node_counts.withColumn("component", coalesce("component", "source"))
    )
    traced_blocks = _block_count(count("*") + F.sum("lines"), JOURNEYS_PER_BLOCK)
    untraced_blocks = _block_count(
        count("*") / BITS_PER_LABEL, UNTRACED_JOURNEYS_PER_BLOCK
    )
    networks = prepare_lookup_table(
        component_nodes.groupBy("component")
        .agg(
            traced_blocks.alias("traced_blocks"),
            untraced_blocks.alias("untraced_blocks"),
        )
        .where("traced_blocks > 0")
        .withColumn("network", monotonically_increasing_id())
    )
    nodes = component_nodes.join(networks, "component").drop(
        "component", "journeys", "lines"
    )
    nodes = measure_size(stage(nodes, "nodes"))
    return nodes.rows if nodes.is_broadcast else nodes.rows.hint("shuffle_hash")


def _block_count(labels: Column, max_journeys: int) -> Column:
    """Return the number of blocks a network needs, given the number of ``labels`` per journey."""
    blocks_per_journey = greatest(labels / LABELS_PER_BLOCK, lit(1 / max_journeys))
    return ceil(F.sum("journeys") * least(blocks_per_journey, lit(1)))


def _build_transfer_calls(plans: DataFrame, hops: DataFrame) -> DataFrame:
    """Build two stop calls per planned transfer: alighting the feeder and boarding the onward bus."""
    transfers = plans.select(
        *JOURNEY_DAY_KEYS, posexplode("changes").alias("change", "hops")
    )
    transfer_hops = stack(lit(2), lit(True), "hops.feeder", lit(False), "hops.onward")
    call = when(col("is_feeder"), col("alights")).otherwise(col("boards"))
    return (
        transfers.select(
            *JOURNEY_DAY_KEYS,
            "change",
            "hops.walk",
            transfer_hops.alias("is_feeder", "id"),
        )
        .join(hops.select("id", "trip_id", "boards", "alights"), "id")
        .withColumns({name: call[name] for name in RUN_ORDER})
        .drop("id", "boards", "alights")
    )


def _flag_missed_connections(calls: DataFrame, observed_visits: DataFrame) -> DataFrame:
    """Flag whether any transfer failed, for each journey and date with a planned transfer."""
    is_feeder = col("is_feeder")
    ready_time = F.max(when(is_feeder, to_micros("predicted_arrival") + col("walk")))
    departure_time = F.min(when(~is_feeder, to_micros("predicted_departure")))
    num_tasks = get_task_count(calls.sparkSession, calls.count())
    calls, observed_visits = (
        df.repartition(num_tasks, *VISIT_KEY) for df in (calls, observed_visits)
    )
    # Each partition of calls fits in a hash table, so a shuffle hash join avoids sorting all visits.
    return (
        calls.hint("shuffle_hash")
        .join(observed_visits, list(VISIT_KEY), "left")
        .groupBy(*JOURNEY_DAY_KEYS, "change")
        .agg((ready_time <= departure_time).eqNullSafe(True).alias("held"))
        .groupBy(JOURNEY_DAY_KEYS)
        .agg(bool_or(~col("held")).alias("missed"))
    )
