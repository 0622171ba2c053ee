"""Tests for invariants that hold for any input, run against the edge-case dataset."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from stopclock.analytics.aggregation import overwrite_summaries
from stopclock.analytics.summaries import build_daily_summary, build_hourly_summary
from stopclock.ingest.flatten import flatten, get_latest_predictions
from stopclock.ingest.upsert import upsert_predictions
from stopclock.plans import feeds
from stopclock.plans.catalog import discover_queries
from stopclock.plans.inputs import open_dataset
from stopclock.schemas import FACTS, FEEDS, RUN_KEY, VISIT_KEY
from tests.builders import frame, read_rows, write_dataset
from tests.comparison import assert_rows_equal, collect_rows

MODEL_OUTPUT_KEYS = {
    "arrival_delay_model": VISIT_KEY,
    "late_run_model": RUN_KEY,
    "route_otp_forecast": ("route_id", "service_date"),
    "route_delay_clusters": ("route_id",),
    "otp_confidence": ("route_id",),
    "disruption_detection": ("incident_id",),
    "timetable_retiming": ("trip_id", "stop_sequence"),
    "journey_reliability": ("journey_id",),
}


def test_every_stop_update_is_accepted_or_rejected_exactly_once(spark, messy_dir):
    valid_rows = collect_rows(feeds.feed_flatten(spark, messy_dir))
    position_counts = Counter(
        row[:3]
        for row in valid_rows + collect_rows(feeds.feed_rejects(spark, messy_dir))
    )
    for poll in read_rows(messy_dir, FEEDS):
        id = poll["snapshot_id"]
        for entity_pos, entity in enumerate(poll["entity"] or []):
            stop_updates = (entity["trip_update"] or {}).get("stop_time_update") or []
            for update_pos in range(len(stop_updates)):
                candidate_positions = (
                    (id, -1, -1),
                    (id, entity_pos, -1),
                    (id, entity_pos, update_pos),
                )
                assert (
                    sum(position_counts[position] for position in candidate_positions)
                    == 1
                )


def test_daily_punctuality_counts_match_hourly_totals(spark, messy_dir):
    facts_df = get_latest_predictions(flatten(open_dataset(spark, messy_dir).feeds()))
    hourly_groups = build_hourly_summary(facts_df).groupBy("service_date", "route_id")
    total_count = col("early_count") + col("on_time_count") + col("late_count")
    assert_rows_equal(
        build_daily_summary(facts_df).select(
            "service_date", "route_id", total_count, "on_time_count"
        ),
        hourly_groups.sum("total_observations", "on_time_count"),
    )


def test_out_of_order_batches_match_single_batch_facts_and_summaries(
    spark, messy_dir, warehouse
):
    polls = read_rows(messy_dir, FEEDS)
    Random(8).shuffle(polls)
    for batch in (polls[:5], polls[5:60], polls[60:]):
        predictions_df = flatten(frame(spark, FEEDS, batch))
        affected_dates = upsert_predictions(
            warehouse.facts, predictions_df, keep_newer=True
        )
        overwrite_summaries(warehouse, warehouse.facts.read(), affected_dates)

    single_batch_df = get_latest_predictions(
        flatten(open_dataset(spark, messy_dir).feeds())
    ).select(*FACTS.columns)
    assert_rows_equal(warehouse.facts.read().select(*FACTS.columns), single_batch_df)
    assert_rows_equal(
        warehouse.daily_summary.read(), build_daily_summary(single_batch_df)
    )
    assert_rows_equal(
        warehouse.hourly_summary.read(), build_hourly_summary(single_batch_df)
    )


@pytest.mark.parametrize("name", MODEL_OUTPUT_KEYS)
def test_model_queries_handle_edge_case_and_empty_input(
    spark, messy_dir, tmp_path, name
):
    query = discover_queries()[name]
    result_df = query(spark, messy_dir)
    empty_df = query(spark, write_dataset(tmp_path))
    rows = result_df.collect()
    assert len(
        {tuple(row[column] for column in MODEL_OUTPUT_KEYS[name]) for row in rows}
    ) == len(rows)
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes
