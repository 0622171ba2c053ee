"""Mergeable daily sketches for approximate percentiles and distinct counts.

Exact percentiles and distinct counts can't be merged across days, so each route and service date
gets a KLL sketch of its delays and HyperLogLog sketches of its IDs. The sketches are bounded in
size and can be rolled up to any longer period without scanning the fact table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

from stopclock.functions.punctuality import has_arrival_delay
from stopclock.functions.times import week_start
from stopclock.schemas import TableSpec

# These sizes give a rank error of about 0.3% and a standard error of about 0.8% for counts.
QUANTILE_SKETCH_K = 1024
DISTINCT_SKETCH_LOG_K = 14

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
DISTINCT_COUNT_COLUMNS = {
    "trips": "trip_id",
    "vehicles": "vehicle_id",
    "stops": "stop_id",
}

DAILY_SKETCHES = TableSpec(
    "daily_route_sketches",
    {
        "service_date": "date",
        "route_id": "string",
        "observations": "bigint",
        "delays": "binary",
        **dict.fromkeys(DISTINCT_COUNT_COLUMNS, "binary"),
    },
    key=("service_date", "route_id"),
    partition_by="service_date",
)


def build_daily_sketches(facts: DataFrame) -> DataFrame:
    """Build the delay and distinct-count sketches for each service date and route."""
    # HLL sketches ignore empty strings, so prefix each ID to count '' while still skipping nulls.
    hll_sketches = (
        hll_sketch_agg(concat(lit("#"), column), DISTINCT_SKETCH_LOG_K).alias(name)
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    )
    return (
        facts.where(has_arrival_delay())
        .groupBy(*DAILY_SKETCHES.key)
        .agg(
            count("*").alias("observations"),
            kll_sketch_agg_bigint("arrival_delay", QUANTILE_SKETCH_K).alias("delays"),
            *hll_sketches,
        )
    )


def estimate_delay_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate delay percentiles across all input dates, per route and network-wide."""
    merged = _group_by_route_and_network(sketches, []).agg(
        F.sum("observations").alias("observations"),
        kll_merge_agg_bigint("delays", QUANTILE_SKETCH_K).alias("delays"),
    )
    estimates = {
        name: kll_sketch_get_quantile_bigint("delays", lit(rank)).cast("double")
        for name, rank in PERCENTILES.items()
    }
    return merged.withColumns(estimates).drop("delays")


def estimate_weekly_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate weekly distinct trips, vehicles and stops, per route and network-wide."""
    with_week = sketches.withColumn("week_start", week_start("service_date"))
    return _group_by_route_and_network(with_week, ["week_start"]).agg(
        F.sum("observations").alias("observations"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"unique_{name}")
            for name in DISTINCT_COUNT_COLUMNS
        ),
    )


def _group_by_route_and_network(
    sketches: DataFrame, keys: Sequence[str]
) -> GroupedData:
    with_scope = sketches.withColumn("scope", explode(lit(["route", "network"])))
    route_id = when(col("scope") == "route", col("route_id")).alias("route_id")
    return with_scope.groupBy(*keys, "scope", route_id)
