"""Data quality checks beyond load validation: stop time consistency and referential integrity."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from stopclock import schemas
from stopclock.functions.parsing import is_non_empty, parse_clock
from stopclock.operators.ordered import ordered_groups
from stopclock.schemas import TableSpec, text_spec

# The columns that define IDs in each timetable file, and the foreign keys that reference them.
DEFINED_ID_COLUMNS = (
    (schemas.ROUTES, ("route_id",)),
    (schemas.STOPS, ("stop_id",)),
    (schemas.TRIPS, ("trip_id",)),
    (schemas.CALENDAR, ("service_id",)),
    (schemas.CALENDAR_DATES, ("service_id",)),
)
REFERENCED_ID_COLUMNS = (
    (schemas.TRIPS, ("route_id", "service_id")),
    (schemas.STOP_TIMES, ("trip_id", "stop_id")),
)
FACT_ID_COLUMNS = ("route_id", "trip_id", "stop_id")


def find_stop_time_errors(stop_times: DataFrame) -> DataFrame:
    """Return one row per stop time and failed check.

    bad_clock: a time is present but cannot be parsed.
    leaves_before_arrival: the departure is earlier than the arrival.
    runs_backwards: the arrival is earlier than the departure from the previous timed stop.
    untimed_end: the trip's first or last stop has no valid time.
    """
    arrival = col("arrives")
    departure = col("leaves")
    parsed_df = stop_times.withColumns(
        {
            "arrives": parse_clock(col("arrival_time")),
            "leaves": parse_clock(col("departure_time")),
        }
    )
    ordered_stops = (
        ordered_groups(parsed_df, ["trip_id"], ["stop_sequence"])
        .with_last_known("last_left", coalesce(departure, arrival))
        .with_previous("previous", "last_left")
        .with_next("next", "stop_sequence")
    )
    is_terminal_stop = col("previous").isNull() | col("next").isNull()
    error_conditions = {
        "bad_clock": (col("arrival_time").isNotNull() & arrival.isNull())
        | (col("departure_time").isNotNull() & departure.isNull()),
        "leaves_before_arrival": departure < arrival,
        "runs_backwards": coalesce(arrival, departure) < col("previous.last_left"),
        "untimed_end": is_terminal_stop & arrival.isNull() & departure.isNull(),
    }
    error_code = explode(
        array(*(when(condition, name) for name, condition in error_conditions.items()))
    )
    results_df = ordered_stops.rows.select(
        "trip_id", "stop_sequence", error_code.alias("fault"), "stop_id"
    )
    return results_df.dropna(subset="fault")


def find_missing_ids(
    facts: DataFrame, read_raw: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    """Return IDs referenced by the facts or the timetable but never defined, with row counts.

    ``read_raw`` returns a file's unvalidated rows, since an invalid row still defines its ID.
    """
    referenced_dfs = [_ids(facts, schemas.FACTS, FACT_ID_COLUMNS)]
    referenced_dfs += [
        _ids(read_raw(file), text_spec(file), columns)
        for file, columns in REFERENCED_ID_COLUMNS
    ]
    defined_dfs = [
        _ids(read_raw(file), text_spec(file), columns)
        for file, columns in DEFINED_ID_COLUMNS
    ]
    known_ids = (
        reduce(DataFrame.unionByName, defined_dfs)
        .select("column_name", "id")
        .distinct()
    )
    return (
        reduce(DataFrame.unionByName, referenced_dfs)
        .groupBy("table_name", "column_name", "id")
        .agg(count("*").alias("row_count"))
        .join(known_ids, ["column_name", "id"], "left_anti")
        .select("table_name", "column_name", col("id").alias("missing_id"), "row_count")
    )


def _ids(df: DataFrame, spec: TableSpec, columns: Sequence[str]) -> DataFrame:
    wide_df = df.select(lit(spec.name).alias("table_name"), *columns)
    ids_df = wide_df.unpivot("table_name", list(columns), "column_name", "id")
    return ids_df.where(is_non_empty(col("id")))
