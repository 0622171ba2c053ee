"""Earliest-arrival search to all stops over timed hops.

The search follows RAPTOR (Delling, Pajor and Werneck, 2012): each round boards every reachable
line and scans it to its end. The number of rounds therefore depends on the number of transfers in
the longest useful journey, not its number of stops. There is one label per date and stop, so no
join produces more rows than there are hops. Times are epoch microseconds.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from stopclock.analytics.runs import group_visits_by_run
from stopclock.functions.times import to_micros
from stopclock.operators.sizing import prepare_lookup_table, measure_size
from stopclock.schemas import RUN_ORDER
from stopclock.workspace import checkpoint, scratch_space, stage

MAX_UNMERGED_RESULTS = 8
STOP_DAY_KEYS = ["service_date", "stop_id"]
LINE_KEYS = ["service_date", "trip_id", "stretch"]


def build_hops(visits: DataFrame, place_col: str = "stop_id") -> DataFrame:
    """Build hops between consecutive visits of a run whose times are non-null and in order.

    A line is a ``stretch`` of a run on which a rider can stay aboard: each hop departs no earlier
    than the previous one arrives. ``boards`` and ``alights`` identify a hop's two stop calls, and
    ``source`` and ``target`` hold their ``place_col`` values.
    """
    arrival = col("predicted_arrival")
    departure = col("earlier.predicted_departure")
    is_hop = departure <= arrival
    continues_line = (
        is_hop & (col("earlier.predicted_arrival") <= departure)
    ).eqNullSafe(True)
    call = struct(*RUN_ORDER)
    lag_columns = (
        place_col,
        call.alias("call"),
        "predicted_arrival",
        "predicted_departure",
    )
    return (
        group_visits_by_run(visits)
        .with_previous("earlier", *lag_columns)
        .with_running_sum("stretch", (~continues_line).cast("int"))
        .with_rank("position")
        .rows.where(is_hop)
        .select(
            "service_date",
            "trip_id",
            "stretch",
            "position",
            col("earlier")[place_col].alias("source"),
            col(place_col).alias("target"),
            col("earlier.call").alias("boards"),
            call.alias("alights"),
            to_micros(departure).alias("departs"),
            to_micros(arrival).alias("arrives"),
        )
    )


def build_timed_hops(visits: DataFrame, place_col: str = "stop_id") -> DataFrame:
    """Build the same hops as ``build_hops`` with only endpoints and times, to shuffle far less data."""
    arrival = col("predicted_arrival")
    departure = col("earlier.predicted_departure")
    return (
        group_visits_by_run(visits)
        .with_previous("earlier", place_col, "predicted_departure")
        .rows.where(departure <= arrival)
        .select(
            "service_date",
            col("earlier")[place_col].alias("source"),
            col(place_col).alias("target"),
            to_micros(departure).alias("departs"),
            to_micros(arrival).alias("arrives"),
        )
    )


def compute_earliest_arrivals(hops: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the earliest ``arrival`` per date and ``stop_id`` from any of the ``origins``."""
    with scratch_space(hops.sparkSession):
        return checkpoint(_search_arrivals(hops, origins))


def _search_arrivals(hops: DataFrame, origins: DataFrame) -> DataFrame:
    improved = stage(_min_per_key(origins, STOP_DAY_KEYS, "arrival"), "arrivals")
    round_results = [improved]
    while (frontier := measure_size(improved)).count:
        if len(round_results) > MAX_UNMERGED_RESULTS:
            round_results = [stage(_merge_earliest_arrivals(round_results), "arrivals")]
        best_arrivals = _merge_earliest_arrivals(round_results).withColumnRenamed(
            "arrival", "known"
        )
        candidates = _relax_one_ride(hops, frontier.rows).join(
            best_arrivals, STOP_DAY_KEYS, "left"
        )
        improved = stage(
            candidates.where("known IS NULL OR arrival < known").drop("known"),
            "arrivals",
        )
        round_results.append(improved)
    return _merge_earliest_arrivals(round_results)


def _merge_earliest_arrivals(round_results: list[DataFrame]) -> DataFrame:
    return _min_per_key(
        reduce(DataFrame.unionByName, round_results), STOP_DAY_KEYS, "arrival"
    )


def _relax_one_ride(hops: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the earliest arrival at each stop reachable from ``frontier`` with one more ride."""
    departures = hops.withColumnRenamed("source", "stop_id")
    boardable_hops = frontier.join(departures, STOP_DAY_KEYS).where(
        "departs >= arrival"
    )
    boardings = _min_per_key(boardable_hops, LINE_KEYS, "position").withColumnRenamed(
        "position", "boarded_at"
    )
    traversed_hops = hops.join(prepare_lookup_table(boardings), LINE_KEYS).where(
        "position >= boarded_at"
    )
    arrivals = traversed_hops.withColumnsRenamed(
        {"target": "stop_id", "arrives": "arrival"}
    )
    return _min_per_key(arrivals, STOP_DAY_KEYS, "arrival")


def _min_per_key(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    return df.groupBy(keys).agg(F.min(value_col).alias(value_col))
