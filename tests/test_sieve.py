"""ID filtering preserves every row, with no false negatives and few false positives."""

from contextlib import nullcontext

import pytest
from pyspark.sql.functions import col, explode, lit

from stopclock.ingest.validation import deduplicate_polls
from stopclock.operators.sieve import MAX_LISTED_IDS, bloom_sieve, sieve
from tests.conftest import large_input_paths


def ids_of(rows) -> list:
    return sorted(
        (row[0] for row in rows.collect()), key=lambda value: (value is None, value)
    )


def make_long_column_df(spark, values, column_name="id"):
    return spark.range(1).select(
        explode(lit(values).cast("array<long>")).alias(column_name)
    )


@pytest.mark.parametrize("count", [0, 1, MAX_LISTED_IDS, MAX_LISTED_IDS + 1])
def test_split_is_consistent_across_max_listed_ids_threshold(spark, count):
    matched_df, unmatched_df = sieve(spark.range(-50, 2000), spark.range(count))
    assert ids_of(matched_df) == list(range(count))
    assert ids_of(unmatched_df) == [*range(-50, 0), *range(count, 2000)]


@pytest.mark.parametrize("split", [sieve, bloom_sieve])
def test_matches_boundary_and_duplicate_ids_but_not_nulls(spark, split):
    min_long, max_long = -(2**63), 2**63 - 1
    df = make_long_column_df(spark, [min_long, 5, 7, 7, max_long, None])
    matched_df, unmatched_df = split(
        df, make_long_column_df(spark, [min_long, 7, 7, 9, max_long, None])
    )
    assert (ids_of(matched_df), ids_of(unmatched_df)) == (
        [min_long, 7, 7, max_long],
        [5, None],
    )


def test_undersized_bloom_filter_has_false_positives_but_no_false_negatives(spark):
    lookup_ids_df = spark.range(320).select(col("id").cast("int"))
    matched_ids, unmatched_ids = map(
        ids_of, bloom_sieve(spark.range(5000), lookup_ids_df, word_number_bits=4)
    )
    assert sorted(matched_ids + unmatched_ids) == list(range(5000))
    assert matched_ids[:320] == list(range(320))
    assert 0.1 < len(matched_ids[320:]) / (5000 - 320) < 0.35


@pytest.mark.parametrize("paths", [nullcontext, large_input_paths])
def test_deduplication_preserves_polls_with_null_ids(spark, paths):
    with paths(spark):
        polls_df = deduplicate_polls(
            make_long_column_df(spark, [1, 2, 2, 2, None, None], "snapshot_id")
        )
        assert ids_of(polls_df) == [1, 2, None, None]
