"""Forecast each route's daily on-time percentage."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, broadcast, col, count, median

from stopclock.analytics.routes import compute_daily_route_punctuality
from stopclock.functions.times import day_type, explode_dates
from stopclock.models.learning import clip
from stopclock.workspace import checkpoint

# Weight of the network-wide prior, in equivalent days of route history.
PRIOR_DAYS = 2


def forecast_punctuality(
    facts: DataFrame, train_until: date, days_ahead: int = 7, min_days: int = 7
) -> DataFrame:
    """Forecast the ``days_ahead`` dates after ``train_until``, with actuals where available.

    The forecast is the route's median daily percentage plus a day-type offset (weekday, Saturday or
    Sunday) that is shrunk toward the network-wide offset. Medians make it robust to outliers such
    as a stormy day. Routes with fewer than ``min_days`` days of history are excluded.
    """
    daily_punctuality = checkpoint(
        compute_daily_route_punctuality(facts).select(
            "route_id", "service_date", "on_time_percentage"
        )
    )
    route_window = Window.partitionBy("route_id")
    history = (
        daily_punctuality.where(col("service_date") <= train_until)
        .withColumn("days", count("*").over(route_window))
        .withColumn("level", median("on_time_percentage").over(route_window))
        .where(col("days") >= min_days)
        .withColumn("day_type", day_type("service_date"))
        .withColumn("offset", col("on_time_percentage") - col("level"))
    )
    route_offsets = history.groupBy("route_id", "day_type").agg(
        median("offset").alias("own_offset"), count("*").alias("own_days")
    )
    # Decimals make the sum order-independent. With only three day types, this is safe to broadcast.
    network_offsets = history.groupBy("day_type").agg(
        avg(col("offset").cast("decimal(9, 4)")).cast("double").alias("network_offset")
    )
    forecast_dates = [train_until + timedelta(days=i + 1) for i in range(days_ahead)]
    blended_offset = (
        col("own_days") * col("own_offset") + PRIOR_DAYS * col("network_offset")
    ) / (col("own_days") + PRIOR_DAYS)
    return (
        history.select("route_id", "level")
        .distinct()
        .withColumn("service_date", explode_dates(forecast_dates))
        .withColumn("day_type", day_type("service_date"))
        .join(route_offsets, ["route_id", "day_type"], "left")
        .join(broadcast(network_offsets), "day_type", "left")
        .fillna(0, ["own_offset", "own_days", "network_offset"])
        .join(daily_punctuality, ["route_id", "service_date"], "left")
        .select(
            "route_id",
            "service_date",
            col("on_time_percentage").alias("actual_percentage"),
            clip(col("level") + blended_offset, 0.0, 100.0).alias(
                "forecast_percentage"
            ),
        )
    )
