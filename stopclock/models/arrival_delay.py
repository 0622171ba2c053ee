"""Predict a bus's arrival delay a few stops ahead."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, least, lit, when, zeroifnull

from stopclock.analytics.runs import group_visits_by_run
from stopclock.functions.punctuality import effective_delay
from stopclock.functions.times import day_type
from stopclock.models.learning import (
    clip,
    fit_linear,
    compute_training_mean,
    with_group_mean,
)
from stopclock.schemas import VISIT_KEY
from stopclock.workspace import checkpoint

# Clipping thresholds in seconds. Larger changes are more often feed errors than real traffic.
MAX_GAIN = 300
MAX_STEP = 150
MAX_DELAY = 900
MAX_ERROR = 600

FEATURES = (
    "stretch_gain",
    "route_stretch_gain",
    "period_gain",
    "rush",
    "drift",
    "step",
    "jump",
    "dwell",
)


def predict_delays_ahead(
    facts: DataFrame, train_until: date, stops_ahead: int = 3
) -> DataFrame:
    """Train on service dates up to ``train_until`` and predict delays for all later examples.

    A linear regression predicts the change in delay. Its features are the mean change on the
    upcoming stretch and at that time of day, the run's deviation from its usual delay, and the
    delay changes at the current stop. Stop ids are the only features taken from upcoming stops.
    """
    examples = checkpoint(_build_examples(facts, train_until, stops_ahead))
    mean_gain = compute_training_mean(examples, "gain")
    predicted_delay = col("current_delay").cast("double")
    if mean_gain is not None:
        examples = checkpoint(_with_features(examples, mean_gain))
        predicted_delay += fit_linear(examples, FEATURES, "gain")
    return examples.where(~col("is_training")).select(
        *VISIT_KEY,
        "target_stop_id",
        "current_delay",
        "actual_delay",
        predicted_delay.alias("predicted_delay"),
    )


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the capped MAE, in seconds, of the model and a no-change baseline."""

    def capped_mae(prediction_col: str) -> Column:
        abs_error = F.abs(col("actual_delay").cast("double") - col(prediction_col))
        return avg(least(abs_error, lit(MAX_ERROR)))

    return predictions.agg(
        capped_mae("predicted_delay").alias("model_error"),
        capped_mae("current_delay").alias("baseline_error"),
    )


def _build_examples(facts: DataFrame, train_until: date, stops_ahead: int) -> DataFrame:
    visits = (
        group_visits_by_run(facts)
        .with_previous("earlier", effective_delay().alias("delay"))
        .with_next("target", "stop_id", "arrival_delay")
    )
    for _ in range(stops_ahead - 1):
        visits = visits.with_next("target", "target.stop_id", "target.arrival_delay")
    delay = col("arrival_delay").cast("bigint")
    delay_change = zeroifnull(delay - col("earlier.delay"))
    is_jump = F.abs(delay_change) > MAX_STEP
    return visits.rows.select(
        *VISIT_KEY,
        "route_id",
        "hour_of_day",
        day_type("service_date").alias("day_type"),
        (col("service_date") <= train_until).alias("is_training"),
        col("target.stop_id").alias("target_stop_id"),
        col("arrival_delay").alias("current_delay"),
        col("target.arrival_delay").alias("actual_delay"),
        clip(col("target.arrival_delay") - delay, -MAX_GAIN, MAX_GAIN).alias("gain"),
        clip(delay, -MAX_DELAY, MAX_DELAY).alias("level"),
        when(is_jump, 0).otherwise(delay_change).alias("step"),
        when(is_jump, clip(delay_change, -MAX_GAIN, MAX_GAIN))
        .otherwise(0)
        .alias("jump"),
        clip(zeroifnull(col("departure_delay") - delay), -MAX_STEP, MAX_STEP).alias(
            "dwell"
        ),
    ).dropna(subset="gain")


def _with_features(examples: DataFrame, mean_gain: float) -> DataFrame:
    stretch_key = ("stop_id", "target_stop_id")
    group_mean_specs = (
        ("period_gain", ("day_type", "hour_of_day"), "gain", lit(mean_gain)),
        ("stretch_gain", stretch_key, "gain", lit(mean_gain)),
        ("route_stretch_gain", ("route_id", *stretch_key), "gain", col("stretch_gain")),
        ("usual_level", ("trip_id", "stop_sequence"), "level", col("level")),
    )
    features = examples
    for output_col, keys, value_col, prior in group_mean_specs:
        features = with_group_mean(
            features, examples, output_col, keys, value_col, prior
        )
    return features.withColumns(
        {
            "rush": col("route_stretch_gain") * col("period_gain") / 100,
            "drift": col("level") - col("usual_level"),
        }
    )
