"""Confidence intervals for route on-time percentages, allowing for correlation within a run."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from stopclock.analytics.runs import filter_run_visits
from stopclock.functions.punctuality import has_arrival_delay
from stopclock.schemas import RUN_KEY

INTERVAL_SCHEMA = "route_id string, units bigint, on_time_percentage double, ci_low double, ci_high double"


def bootstrap_on_time_intervals(
    facts: DataFrame,
    confidence: float = 0.95,
    min_units: int = 30,
    resamples: int = 1000,
) -> DataFrame:
    """Compute a percentile bootstrap interval for each route by resampling runs with replacement.

    Runs with the same visit and on-time counts are interchangeable, so each route is aggregated
    to a histogram of those counts, which stays small regardless of the number of runs. Each
    resample is one multinomial draw from the histogram. The RNG is seeded from the route id.
    """

    def bootstrap_route(histogram: pa.Table) -> pa.Table:
        route_id = histogram["route_id"][0].as_py()
        histogram = histogram.sort_by(
            [("visits", "ascending"), ("on_time", "ascending")]
        )
        runs, on_time, visits = (
            histogram[name].to_numpy() for name in ("runs", "on_time", "visits")
        )
        rng = np.random.default_rng(zlib.crc32(route_id.encode()))
        resampled_runs = rng.multinomial(runs.sum(), runs / runs.sum(), size=resamples)
        ci_low, ci_high = np.quantile(
            100 * (resampled_runs @ on_time) / (resampled_runs @ visits),
            [(1 - confidence) / 2, (1 + confidence) / 2],
            method="inverted_cdf",
        )
        interval = {
            "route_id": route_id,
            "units": runs.sum(),
            "on_time_percentage": 100 * (runs @ on_time) / (runs @ visits),
            "ci_low": ci_low,
            "ci_high": ci_high,
        }
        return pa.Table.from_pylist([interval])

    return (
        filter_run_visits(facts)
        .where(has_arrival_delay())
        .groupBy("route_id", *RUN_KEY)
        .agg(count_if("is_on_time").alias("on_time"), count("*").alias("visits"))
        .groupBy("route_id", "on_time", "visits")
        .agg(count("*").alias("runs"))
        # Histograms are small but costly to resample, so don't let data size set the parallelism.
        .repartition(facts.sparkSession.sparkContext.defaultParallelism, "route_id")
        .groupBy("route_id")
        .applyInArrow(bootstrap_route, INTERVAL_SCHEMA)
        .where(col("units") >= min_units)
    )
