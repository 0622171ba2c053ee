"""Route punctuality comparisons, across routes and over time.

Metrics are computed from pooled visits, never by averaging daily metrics. Window functions run over
aggregates with at most one row per date or bin, so a busy route does not skew their partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_distinct,
    count_if,
    desc,
    floor,
    get,
    greatest,
    grouping_id,
    least,
    lit,
    median,
    unix_date,
)

from stopclock.analytics.summaries import compute_delay_statistics
from stopclock.functions.punctuality import (
    has_arrival_delay,
    percentage,
    punctuality_measures,
)
from stopclock.functions.times import seconds_between, week_start
from stopclock.operators.ranking import top_per_group

ROLLUP_LEVELS = ("network", "mode", "route", "direction")
PUNCTUALITY_COLUMNS = (
    "total_observations",
    "on_time_count",
    "avg_delay_seconds",
    "on_time_percentage",
)


def compute_daily_route_punctuality(facts: DataFrame) -> DataFrame:
    """Compute the basic punctuality measures per route and service date."""
    measured_visits = facts.where(has_arrival_delay())
    return measured_visits.groupBy("route_id", "service_date").agg(
        *punctuality_measures()
    )


def compute_weekly_profile(facts: DataFrame) -> DataFrame:
    """Compute each route's punctuality by the weekday and hour stored at ingestion."""
    keys = ("route_id", "day_of_week", "hour_of_day")
    return compute_delay_statistics(
        facts, keys, {"service_days": "service_date"}
    ).select(
        *keys,
        *PUNCTUALITY_COLUMNS,
        "median_delay_seconds",
        "p95_delay_seconds",
        "service_days",
    )


def rank_least_punctual_routes(
    facts: DataFrame, routes: DataFrame, count: int = 10, min_observations: int = 50
) -> DataFrame:
    """Rank each week's routes by lowest on-time percentage. On ties, the busier route ranks first."""
    weekly_stats = (
        facts.where(has_arrival_delay())
        .groupBy(week_start("service_date").alias("week_start"), "route_id")
        .agg(*punctuality_measures())
        .where(col("total_observations") >= min_observations)
    )
    order_by = ("on_time_percentage", desc("total_observations"), "route_id")
    return (
        top_per_group(weekly_stats, ["week_start"], order_by, count, rank="week_rank")
        .join(routes, "route_id", "left")
        .select(
            "week_start",
            "week_rank",
            "route_id",
            "route_short_name",
            "route_long_name",
            *PUNCTUALITY_COLUMNS,
        )
    )


def compute_network_rollup(facts: DataFrame, routes: DataFrame) -> DataFrame:
    """Roll up daily punctuality at the network, mode, route and direction levels.

    A null mode or direction forms its own group; ``level`` distinguishes it from a subtotal. Visits
    are pre-aggregated per vehicle, so the four grouping sets expand aggregates rather than facts.
    """
    per_vehicle = (
        facts.where(has_arrival_delay())
        .groupBy("service_date", "route_id", "direction_id", "vehicle_id")
        .agg(
            F.count("*").alias("visits"),
            count_if("is_on_time").alias("on_time"),
            F.sum("arrival_delay").alias("delay"),
        )
        .join(routes.select("route_id", "route_type"), "route_id", "left")
    )
    keys = ["service_date", "route_type", "route_id", "direction_id"]
    grouping_sets = [keys[: depth + 1] for depth in range(len(ROLLUP_LEVELS))]
    depth = len(keys) - 1 - bit_count(grouping_id())
    visit_count = F.sum("visits")
    on_time_count = F.sum("on_time")
    return (
        per_vehicle.groupingSets(grouping_sets, *keys)
        .agg(
            get(lit(list(ROLLUP_LEVELS)), depth).alias("level"),
            visit_count.alias("total_observations"),
            on_time_count.alias("on_time_count"),
            (F.sum("delay") / visit_count).alias("avg_delay_seconds"),
            percentage(on_time_count, visit_count).alias("on_time_percentage"),
            count_distinct("vehicle_id").alias("unique_vehicles"),
        )
        .select(
            "service_date", "level", *keys[1:], *PUNCTUALITY_COLUMNS, "unique_vehicles"
        )
    )


def compute_rolling_trend(facts: DataFrame, days: int = 7) -> DataFrame:
    """Compute route punctuality per date, over the trailing ``days`` calendar days and the period before."""
    by_date = Window.partitionBy("route_id").orderBy(unix_date("service_date"))
    current_window = by_date.rangeBetween(1 - days, 0)
    previous_window = by_date.rangeBetween(1 - 2 * days, -days)
    visit_count = F.sum("total_observations")
    on_time_count = F.sum("on_time_count")
    return compute_daily_route_punctuality(facts).select(
        "route_id",
        "service_date",
        col("on_time_percentage").alias("day_percentage"),
        visit_count.over(current_window).alias("week_observations"),
        percentage(
            on_time_count.over(current_window), visit_count.over(current_window)
        ).alias("week_percentage"),
        percentage(
            on_time_count.over(previous_window), visit_count.over(previous_window)
        ).alias("previous_week_percentage"),
    )


def compute_delay_histogram(
    facts: DataFrame, min_minute: int = -10, max_minute: int = 30
) -> DataFrame:
    """Count each route's arrival delays in one-minute bins, clamping outliers to the end bins."""
    delay_minute = least(
        greatest(floor(col("arrival_delay") / 60), lit(min_minute)), lit(max_minute)
    )
    bins = (
        facts.where(has_arrival_delay())
        .groupBy("route_id", delay_minute.cast("int").alias("delay_minute"))
        .agg(F.count("*").alias("observations"))
    )
    route_window = Window.partitionBy("route_id")
    visit_count = F.sum("observations")
    cumulative_count = visit_count.over(route_window.orderBy("delay_minute"))
    return bins.withColumn(
        "cumulative_percentage",
        percentage(cumulative_count, visit_count.over(route_window)),
    )


def compare_confirmed_and_forecast(facts: DataFrame, max_lead: int = 120) -> DataFrame:
    """Split each route's daily punctuality into confirmed observations and unconfirmed forecasts.

    A fact holds the last prediction seen. It is confirmed if it was polled at most ``max_lead``
    seconds before the predicted arrival. Otherwise the trip dropped out of the feed early, and
    the stored delay may differ substantially from the actual delay.
    """
    is_confirmed = seconds_between("observed_at", "predicted_arrival") <= max_lead
    measures = []
    for prefix, condition in (("confirmed", is_confirmed), ("forecast", ~is_confirmed)):
        visit_count = count_if(condition)
        on_time_count = count_if(condition & col("is_on_time"))
        measures += [
            visit_count.alias(f"{prefix}_observations"),
            percentage(on_time_count, visit_count).alias(
                f"{prefix}_on_time_percentage"
            ),
        ]
    timed_visits = facts.where(
        has_arrival_delay() & col("predicted_arrival").isNotNull()
    )
    return timed_visits.groupBy("service_date", "route_id").agg(*measures)


def flag_outlier_days(
    facts: DataFrame, min_days: int = 7, deviations: float = 4
) -> DataFrame:
    """Flag days whose median delay is an outlier for the route, by median absolute deviation (MAD)."""
    route_window = Window.partitionBy("route_id")
    abs_deviation = F.abs(col("day_median") - col("route_median"))
    return (
        facts.where(has_arrival_delay())
        .groupBy("route_id", "service_date")
        .agg(median("arrival_delay").alias("day_median"))
        .withColumn("days", F.count("*").over(route_window))
        .withColumn("route_median", median("day_median").over(route_window))
        .where(col("days") >= min_days)
        .withColumn("route_deviation", median(abs_deviation).over(route_window))
        .withColumn("is_anomaly", abs_deviation > deviations * col("route_deviation"))
        .drop("days")
    )
