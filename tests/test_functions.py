"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit

from stopclock.functions import geo, parsing, times
from stopclock.functions.punctuality import is_on_time
from stopclock.settings import OnTimeWindow
from tests.comparison import collect_rows


def evaluate(spark, function, inputs, data_type="string") -> dict:
    input_df = spark.range(1).select(
        explode(lit([str(value) for value in inputs])).alias("text")
    )
    results = collect_rows(input_df.select(function(col("text").cast(data_type))))
    return {value: result for value, (result,) in zip(inputs, results)}


@pytest.mark.parametrize(
    ("function", "accepted", "refused"),
    [
        (
            parsing.parse_integer,
            {"3": 3, " -3 ": -3, "+003": 3, "0" * 30 + "7": 7, "2147483647": 2**31 - 1},
            ["3.0", "1e2", "", " ", "- 3", "3\n", "\t3", "٣", "2147483648"],
        ),
        (
            parsing.parse_decimal,
            {"25.5": 25.5, " -.5 ": -0.5, "3.": 3.0, "+1E-2": 0.01},
            ["25,5", "NaN", "Infinity", "1e999", ".", "1d", "0x10", "1e"],
        ),
        (
            parsing.parse_date,
            {
                "20240229": date(2024, 2, 29),
                "00010101": date.min,
                "15821010": date(1582, 10, 10),
            },
            ["20250229", "10000229", "00000101", "2024115", "2024-01-15", "20240115\n"],
        ),
        (
            parsing.parse_clock,
            {"7:05:09": 25_509, "07:05:09": 25_509, "25:10:00": 90_600},
            ["7:60:00", "7:5:09", "100:00:00", " 7:05:09", "7:05", "7:05:09\n"],
        ),
        (parsing.parse_flag, {"1": True, "0": False, "true": False, " 1": False}, []),
    ],
)
def test_strings_are_parsed_strictly(spark, function, accepted, refused):
    expected = accepted | dict.fromkeys(refused)
    assert evaluate(spark, function, expected) == expected


def test_format_clock_supports_times_past_midnight(spark):
    expected = {0: "00:00:00", 25_509: "07:05:09", 90_600: "25:10:00"}
    assert evaluate(spark, parsing.format_clock, expected, "int") == expected


def test_format_clock_handles_edge_cases_without_truncation_or_format_string(spark):
    expected = {
        35_999: "09:59:59",
        36_610: "10:10:10",
        360_000: "100:00:00",
        -61: "-1:-2:-1",
    }
    assert evaluate(spark, parsing.format_clock, expected, "bigint") == expected
    formatted_null = parsing.format_clock(lit(None).cast("int"))
    assert collect_rows(spark.range(1).select(formatted_null)) == [(None,)]
    assert "format_string" not in str(formatted_null)


def test_on_time_window_bounds_are_inclusive(spark):
    expected = {-61: False, -60: True, 0: True, 300: True, 301: False}
    assert evaluate(spark, is_on_time, expected, "int") == expected


def test_on_time_window_rejects_reversed_bounds():
    with pytest.raises(ValueError, match="above late threshold"):
        OnTimeWindow(early=10, late=-10)


def test_to_seconds_floors_fractional_seconds(spark):
    expected = {"1970-01-01 00:00:01.9": 1, "1969-12-31 23:59:59.9": -1}
    assert evaluate(spark, times.to_seconds, expected, "timestamp_ntz") == expected


def test_from_seconds_returns_null_outside_years_1_to_9999(spark):
    expected = {
        times.MIN_EPOCH_SECONDS - 1: None,
        times.MIN_EPOCH_SECONDS: datetime.min,
        times.MAX_EPOCH_SECONDS: datetime(9999, 12, 31, 23, 59, 59),
        2**63 - 1: None,
    }
    assert evaluate(spark, times.from_seconds, expected, "bigint") == expected


def test_time_stamp_preserves_local_time_in_session_dst_gap(spark):
    expected = {"2024-03-10 02:30:05.9": "20240310_023005"}
    assert evaluate(spark, times.time_stamp, expected, "timestamp_ntz") == expected


def test_ambiguous_local_time_resolves_to_earlier_instant(spark):
    expected = {"2024-10-27 01:30:00": datetime(2024, 10, 27, 0, 30, tzinfo=UTC)}
    actual = evaluate(
        spark,
        lambda time: times.to_instant(time, "Europe/London"),
        expected,
        "timestamp_ntz",
    )
    assert actual == expected


def test_distances_along_the_equator(spark):
    zero = lit(0.0)
    actual = evaluate(
        spark, lambda lon: geo.distance_m(zero, zero, zero, lon), [0, 1, 180], "double"
    )
    assert actual == pytest.approx({0: 0, 1: 111_194.93, 180: 20_015_086.8})
