"""Queries that fit statistical and machine learning models to the delay history."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopclock.analytics.runs import summarize_runs
from stopclock.models import arrival_delay, late_runs, retiming, route_clusters
from stopclock.models.confidence import bootstrap_on_time_intervals
from stopclock.models.disruptions import find_incidents
from stopclock.models.forecast import forecast_punctuality
from stopclock.plans.inputs import open_dataset
from stopclock.plans.options import Example
from stopclock.workspace import checkpoint, store_report

logger = logging.getLogger(__name__)


def arrival_delay_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_until: Example[date] = date(2024, 10, 17),
    report: str | None = None,
) -> DataFrame:
    """Predict arrival delays three stops ahead for dates after the training period.

    The mean error in seconds, for both the model and a no-change baseline, is written to ``report``.
    """
    predictions_df = arrival_delay.predict_delays_ahead(
        open_dataset(spark, data_dir).facts(), train_until
    )
    _report_errors(
        arrival_delay.compute_prediction_errors(predictions_df),
        "arrival-delay-errors",
        report,
    )
    return predictions_df


def late_run_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_until: Example[date] = date(2024, 10, 17),
    report: str | None = None,
) -> DataFrame:
    """Predict the probability that each run ends late for dates after the training period.

    The mean squared error, for both the model and a base-rate baseline, is written to ``report``.
    """
    runs_df = summarize_runs(open_dataset(spark, data_dir).facts())
    predictions_df = late_runs.predict_late_runs(runs_df, train_until)
    _report_errors(
        late_runs.compute_probability_errors(predictions_df), "late-run-errors", report
    )
    return predictions_df.drop("usual_share")


def route_otp_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    train_until: Example[date] = date(2024, 10, 16),
) -> DataFrame:
    """Forecast each route's on-time percentage for the week after the training period."""
    return forecast_punctuality(open_dataset(spark, data_dir).facts(), train_until)


def route_delay_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 4
) -> DataFrame:
    """Cluster routes by their share of delays in each bucket: early, prompt, behind and late."""
    profiles_df = route_clusters.compute_delay_profiles(
        open_dataset(spark, data_dir).facts()
    )
    return route_clusters.cluster_routes(profiles_df, clusters)


def otp_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each route's on-time percentage by resampling runs."""
    return bootstrap_on_time_intervals(open_dataset(spark, data_dir).facts())


def disruption_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incidents: locations and periods where several routes gained unusually large delays."""
    dataset = open_dataset(spark, data_dir)
    return find_incidents(dataset.facts(), dataset.timetable().placed_stops())


def timetable_retiming(
    spark: SparkSession,
    data_dir: str,
    *,
    train_until: Example[date] = date(2024, 10, 17),
) -> DataFrame:
    """Propose stop times that need no extra vehicles and score them on dates after training."""
    dataset = open_dataset(spark, data_dir)
    is_training = col("service_date") <= train_until
    train_df = dataset.facts().where(is_training)
    test_df = dataset.facts().where(~is_training)
    proposal_df = retiming.propose_stop_times(
        train_df, dataset.timetable(), dataset.trip_blocks()
    )
    return retiming.score_proposal(checkpoint(proposal_df), test_df)


def _report_errors(errors: DataFrame, label: str, report_dir: str | None) -> None:
    report_df, report_dir = store_report(errors, label, report_dir)
    logger.info(
        "Error on later dates: %s; of the baseline: %s. See %s",
        *report_df.first(),
        report_dir,
    )
