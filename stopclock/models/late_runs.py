"""Predict before departure whether a run will end late."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from stopclock.functions.punctuality import is_late
from stopclock.functions.times import day_type
from stopclock.models.learning import (
    clip,
    fit_logistic,
    compute_training_mean,
    with_group_mean,
)
from stopclock.schemas import RUN_KEY
from stopclock.settings import DEFAULT_WINDOW, OnTimeWindow
from stopclock.workspace import checkpoint

MAX_DELAY = 900
FEATURES = (
    "route_share",
    "vehicle_share",
    "trip_share",
    "trip_day_share",
    "trip_minutes",
    "is_weekday",
)


def predict_late_runs(
    runs: DataFrame, train_until: date, window: OnTimeWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Train on run summaries up to ``train_until`` and predict each later run's late probability.

    The model is a logistic regression on the lateness of the run's route, vehicle and trip during
    the training period. ``usual_share`` is the late rate of all training runs, used as a baseline.
    """
    examples = checkpoint(
        runs.where(col("end_delay").isNotNull()).select(
            *RUN_KEY,
            "route_id",
            "vehicle_id",
            day_type("service_date").alias("day_type"),
            (col("service_date") <= train_until).alias("is_training"),
            is_late(col("end_delay"), window).cast("int").alias("late"),
            clip(col("end_delay"), -MAX_DELAY, MAX_DELAY).alias("delay"),
        )
    )
    base_rate = compute_training_mean(examples, "late") or 0.0
    probability = lit(base_rate)
    if 0 < base_rate < 1:
        examples = checkpoint(_with_features(examples, base_rate))
        probability = fit_logistic(examples, FEATURES, "late")
    return examples.where(~col("is_training")).select(
        *RUN_KEY,
        "route_id",
        (col("late") == 1).alias("ended_late"),
        probability.alias("late_probability"),
        lit(base_rate).alias("usual_share"),
    )


def compute_probability_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the Brier score (MSE) of the model and of the base-rate baseline."""
    label = col("ended_late").cast("double")
    return predictions.agg(
        avg((label - col("late_probability")) ** 2).alias("model_error"),
        avg((label - col("usual_share")) ** 2).alias("baseline_error"),
    )


def _with_features(examples: DataFrame, base_rate: float) -> DataFrame:
    group_mean_specs = (
        ("route_share", ("route_id",), "late", lit(base_rate)),
        ("vehicle_share", ("vehicle_id",), "late", col("route_share")),
        ("trip_share", ("trip_id",), "late", col("route_share")),
        (
            "trip_delay",
            ("trip_id",),
            "delay",
            lit(compute_training_mean(examples, "delay")),
        ),
        ("trip_day_share", ("trip_id", "day_type"), "late", col("trip_share")),
    )
    features = examples
    for output_col, keys, value_col, prior in group_mean_specs:
        features = with_group_mean(
            features, examples, output_col, keys, value_col, prior
        )
    return features.withColumns(
        {
            "trip_minutes": col("trip_delay") / 60,
            "is_weekday": (col("day_type") == "weekday").cast("int"),
        }
    )
