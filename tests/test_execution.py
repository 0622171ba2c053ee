"""Tests for cluster execution: physical plans, task serialization and staging locations."""

import inspect
import re
import subprocess
import sys
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from stopclock.analytics import connection_scan
from stopclock.analytics.summaries import compute_route_performance, build_daily_summary
from stopclock.ingest.flatten import flatten, get_latest_predictions
from stopclock.ingest.upsert import import_facts
from stopclock.operators.sizing import measure_size
from stopclock.plans import feeds
from stopclock.plans.inputs import open_dataset
from stopclock.schemas import FACTS
from stopclock.sources import feed_codec, schedule_files, schedule_zips, snapshot_files
from stopclock.sources.files import ManagedFolder
from stopclock.workspace import (
    SHARED_FOLDER_CONFIG_KEY,
    scratch_space,
    get_shared_folder,
    stage,
)
from tests.builders import MONDAY, make_fact, frame


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a formatted plan, from the scans upward."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_flatten_uses_no_shuffle_or_python_udf(spark, small_dir, plan_of):
    operators = get_plan_operators(
        plan_of(flatten(open_dataset(spark, small_dir).feeds()))
    )
    assert set(operators) <= {"Scan", "ColumnarToRow", "Filter", "Project", "Generate"}


@pytest.mark.parametrize("query", [feeds.feed_flatten, feeds.feed_decode])
def test_only_redelivered_polls_are_shuffled(spark, messy_dir, plan_of, query):
    plan = plan_of(query(spark, messy_dir))
    _, below_exchange = re.split(r"\bExchange\b", plan.split("\n\n")[0])
    (scan_id,) = re.findall(r"Scan parquet\s+\((\d+)\)", below_exchange)
    scan_details = plan.split(f"\n({scan_id}) Scan parquet")[1].split("\n\n")[0]
    assert re.search(
        r"PushedFilters: .*(?<!Not\()(In|EqualTo)\(snapshot_id", scan_details
    )


@pytest.mark.parametrize("query", [feeds.feed_flatten, feeds.feed_decode])
def test_many_redeliveries_do_not_shuffle_other_polls(
    spark, messy_dir, as_if_large, plan_of, query
):
    plan_tree = plan_of(query(spark, messy_dir)).split("\n\n")[0]
    above_exchange, below_exchange = re.split(r"\bExchange\b", plan_tree)
    assert "BroadcastHashJoin LeftAnti" in above_exchange
    assert re.findall(r"\w+Join \w+", below_exchange) == ["BroadcastHashJoin LeftSemi"]


def test_superseded_predictions_are_dropped_before_shuffle(spark, small_dir, plan_of):
    operators = get_plan_operators(
        plan_of(get_latest_predictions(flatten(open_dataset(spark, small_dir).feeds())))
    )
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_daily_summary_prunes_scans_and_aggregates_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(build_daily_summary(open_dataset(spark, small_dir).facts()))
    shuffle_inputs = {
        child
        for child, parent in pairwise(get_plan_operators(plan))
        if parent == "Exchange"
    }
    assert shuffle_inputs == {"HashAggregate", "ObjectHashAggregate"}
    assert plan.count("PushedFilters: [IsNotNull(arrival_delay)") == plan.count(
        "ReadSchema"
    )
    assert "predicted_arrival" not in plan


def test_route_report_prunes_partitions_and_pushes_down_route_filter(
    spark, warehouse, plan_of
):
    import_facts(warehouse.facts, frame(spark, FACTS, [make_fact()]))
    plan = plan_of(
        compute_route_performance(warehouse.facts.read(), ["R1"], MONDAY, MONDAY)
    )
    assert re.search(r"PartitionFilters: .*service_date#\d+ >= 2024-10-07", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(route_id,R1\)", plan)


def test_dataframe_above_size_limit_is_not_broadcast(spark, as_if_large, plan_of):
    assert "Broadcast" not in plan_of(
        spark.range(10).join(measure_size(spark.range(3)).rows, "id")
    )


@pytest.mark.parametrize(
    "module",
    [connection_scan, feed_codec, schedule_files, schedule_zips, snapshot_files],
)
def test_task_code_unpickles_without_package_installed(module):
    functions = [value for value in vars(module).values() if inspect.isfunction(value)]
    task_functions = [
        function for function in functions if inspect.isgeneratorfunction(function)
    ]
    script = "import pickle, sys; sys.modules['stopclock'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task_functions),
        check=True,
    )


def test_cluster_requires_shared_folder_config():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={SHARED_FOLDER_CONFIG_KEY: "hdfs:///work"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONFIG_KEY):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_staged_files_use_shared_folder_and_are_deleted_on_exit(spark):
    with scratch_space(spark):
        staged_df = stage(spark.range(3), "test")
        files = [Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()]
        assert all(file.exists() for file in files) and staged_df.count() == 3
    assert all(
        file.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
        for file in files
    )
    assert not any(file.exists() for file in files)


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))
