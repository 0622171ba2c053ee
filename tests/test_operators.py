"""Test generic operators against native windows and brute force, including hot keys and ties."""

from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lag,
    last,
    lead,
    lit,
    rank,
    spark_partition_id,
    struct,
    when,
)

from stopclock.operators.constraints import ConstraintViolation, require_constraints
from stopclock.operators.graphs import connected_components, shortest_paths
from stopclock.operators.intervals import find_overlapping_periods
from stopclock.operators.ordered import IN_SPLIT_GROUP_COL, CHUNK_COL, ordered_groups
from stopclock.operators.proximity import find_nearby_pairs, cluster_by_proximity
from stopclock.schemas import FACTS
from tests import brute_force
from tests.builders import make_fact, frame
from tests.comparison import assert_rows_equal

POINTS_SCHEMA = "id int, lat double, lon double"


def get_cluster_members(labelled_df) -> set[frozenset]:
    groups = brute_force.group_rows(labelled_df.collect(), lambda row: row[1])
    return {frozenset(row[0] for row in members) for members in groups.values()}


def test_split_groups_match_native_window_functions(spark, as_if_large):
    rng = Random(1)
    keys = ["hot", "hot", None, None, *"abcdefgh"]
    values = [None] * 8 + [1, 2, 3]
    df = spark.createDataFrame(
        [
            (rng.choice(keys), rng.choice([None, *range(20)]), id, rng.choice(values))
            for id in range(120)
        ],
        "key string, time int, id int, value int",
    )
    ordered = ordered_groups(df, ["key"], ["time", "id"])
    assert ordered.is_cut

    window = Window.partitionBy("key").orderBy("time", "id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    assert_rows_equal(
        ordered.with_previous("previous", "value")
        .with_next("next", "value")
        .with_final("final", "id")
        .with_last_known("known", col("value"))
        .with_running_sum("sum", col("id"))
        .with_running_max("max", col("value"))
        .with_rank("rank")
        .rows,
        df.withColumns(
            {
                "previous": lag(struct("value")).over(window),
                "next": lead(struct("value")).over(window),
                "final": last(struct("id")).over(unbounded_window),
                "known": last("value", ignorenulls=True).over(window),
                "sum": F.sum("id").over(window),
                "max": F.max("value").over(window),
                "rank": rank().over(window),
            }
        ),
    )


def test_splits_only_skewed_groups(spark):
    key = when(col("id") < 1_000_000, -1).otherwise(floor(col("id") / 50))
    df = spark.range(3_000_000).withColumn("key", key)
    split_df = ordered_groups(df, ["key"], ["id"]).frame.where(IN_SPLIT_GROUP_COL)
    chunks = split_df.groupBy("key", CHUNK_COL).count().collect()
    assert {chunk.key for chunk in chunks} == {-1}
    assert max(chunk["count"] for chunk in chunks) < 350_000
    assert not ordered_groups(df.where("key >= 0"), ["key"], ["id"]).is_cut


def test_preserves_global_order_across_thousands_of_chunks(spark, as_if_large):
    ordered = ordered_groups(spark.range(60_000), [], ["id"])
    assert ordered.frame.agg(F.max(CHUNK_COL)).first()[0] > 10_000
    result_df = ordered.with_rank("rank").with_previous("previous", "id").rows
    assert result_df.where("rank = id + 1 AND previous.id = id - 1").count() == 59_999


def test_finds_overlaps_between_periods_of_widely_varying_lengths(spark):
    rng = Random(2)
    starts = [rng.randrange(-3000, 3000, 8) for _ in range(150)]
    periods = [
        (
            rng.choice("aab"),
            id,
            start,
            start + rng.choice([0, 1, 8, 9, 64, 500, 10**11]),
        )
        for id, start in enumerate(starts)
    ]
    expected = [
        (a[0], a[1], b[1], overlap)
        for a, b in combinations(periods, 2)
        if a[0] == b[0] and (overlap := min(a[3], b[3]) - max(a[2], b[2])) > 0
    ]
    periods_df = spark.createDataFrame(
        periods, "key string, id int, start bigint, end bigint"
    )
    assert_rows_equal(find_overlapping_periods(periods_df, ["key"]), expected)


def test_hot_key_overlaps_are_complete_and_spread_across_partitions(spark):
    vehicle = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("vehicle")
    start = (col("id") % 7).alias("start")
    periods_df = spark.range(4500).select("id", vehicle, start, lit(7).alias("end"))
    pairs_df = find_overlapping_periods(periods_df, ["vehicle"])
    partition_stats = (
        pairs_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum("overlap"))
        .collect()
    )
    _, counts, overlaps = zip(*partition_stats)
    expected = [7 - max(a % 7, b % 7) for a, b in combinations(range(0, 4500, 3), 2)]
    assert (sum(counts), sum(overlaps)) == (len(expected), sum(expected))
    assert len(counts) > 5 and max(counts) < len(expected) / 3


def test_connected_components_on_chain_and_star_graphs(spark):
    edges = [
        *pairwise(range(200)),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (2001, 2000),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    nodes = {node for edge in edges for node in edge}
    assert get_cluster_members(result_df) == brute_force.components(nodes, edges)


def test_long_chain_contracts_to_single_component(spark):
    chain_df = spark.range(100_000).selectExpr("id AS source", "id + 1 AS target")
    sizes_df = connected_components(chain_df).groupBy("component").count()
    assert_rows_equal(sizes_df.select("count"), [(100_001,)])


def test_shortest_paths_break_ties_by_fewest_edges(spark, as_if_large):
    edges = [
        ("a", "b", 1.0),
        ("b", "c", 1.0),
        ("a", "c", 2.0),
        ("c", "d", 0.5),
        ("a", "d", 9.0),
    ]
    edges += [("d", "a", 1.0), ("unreached", "a", 1.0)]
    result_df = shortest_paths(
        spark.createDataFrame(edges, "source string, target string, cost double"),
        spark.createDataFrame([("a",), ("alone",)], "node string"),
    )
    assert_rows_equal(
        result_df,
        [("a", 0.0, 0), ("alone", 0.0, 0), ("b", 1.0, 1), ("c", 2.0, 1), ("d", 2.5, 2)],
    )


def generate_points() -> list[tuple[float, float]]:
    """Generate sparse points, pole and antimeridian cases, and barely separated dense clusters."""
    rng = Random(3)
    points = [(50 + rng.random() / 60, rng.random() / 40) for _ in range(120)]
    points += [(89.998 + rng.random() / 500, rng.uniform(-180, 180)) for _ in range(8)]
    points += [(10.0, 179.9995), (10.0, -179.9995), *[(20.0, 20.0)] * 5]
    for lat in (30.0, 30.00143, 30.00289):
        points += [
            (lat + rng.random() / 10_000, 30 + rng.random() / 3000) for _ in range(60)
        ]
    return points


def test_proximity_clusters_match_brute_force_components(spark):
    points = generate_points()
    ids = range(len(points))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if brute_force.haversine_metres(points[a], points[b]) <= 150
    ]
    points_df = spark.createDataFrame(
        [(id, *point) for id, point in enumerate(points)], POINTS_SCHEMA
    )
    assert get_cluster_members(
        cluster_by_proximity(points_df, 150)
    ) == brute_force.components(ids, edges)


def test_nearby_pairs_match_brute_force_radius_search(spark):
    points = list(enumerate(generate_points()[:150]))
    distances = [
        (i, j, brute_force.haversine_metres(a, b)) for i, a in points for j, b in points
    ]
    points_df = spark.createDataFrame(
        [(id, *point) for id, point in points], POINTS_SCHEMA
    )
    assert_rows_equal(
        find_nearby_pairs(points_df, 200),
        [pair for pair in distances if pair[2] <= 200],
        tolerance=1e-6,
    )


@pytest.mark.parametrize(
    "rows",
    [[make_fact(), make_fact()], [make_fact(route_id=None)], [make_fact(stop_id=None)]],
)
def test_rejects_duplicate_keys_and_nulls_in_required_columns(spark, rows):
    with pytest.raises(ConstraintViolation):
        require_constraints(frame(spark, FACTS, rows), FACTS)
