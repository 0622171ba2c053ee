"""Type conversion and row-level validation for raw timetable files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, when

from stopclock.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_flag,
    parse_integer,
)
from stopclock.operators.constraints import any_null, any_of
from stopclock.schemas import TableSpec

PARSERS = {
    "string": lambda text: text,
    "boolean": parse_flag,
    "tinyint": lambda text: parse_integer(text, "tinyint"),
    "int": parse_integer,
    "double": parse_decimal,
    "date": parse_date,
}
ALWAYS_VALID_TYPES = ("string", "boolean")


def parse_values(file: TableSpec, raw_cols: Mapping[str, Column]) -> dict[str, Column]:
    """Parse each string column to its schema type. Unparseable values become null."""
    return {
        name: PARSERS[dtype](raw_cols[name]).alias(name)
        for name, dtype in file.columns.items()
    }


def get_value_error(file: TableSpec, raw_cols: Mapping[str, Column]) -> Column:
    """Return the error code for a missing required value or an unparseable value, else null."""
    parsed_cols = parse_values(file, raw_cols)
    is_missing = any_of(raw_cols[name].isNull() for name in file.required)
    is_unparseable = any_of(
        raw_cols[name].isNotNull() & parsed_cols[name].isNull()
        for name, dtype in file.columns.items()
        if dtype not in ALWAYS_VALID_TYPES
    )
    return when(is_missing, "missing_value").when(is_unparseable, "bad_value")


def typed_rows(raw_df: DataFrame, file: TableSpec) -> DataFrame:
    """Parse all rows, adding ``get_value_error`` as ``problem``. Empty strings count as null."""
    raw_cols = {name: nullif(col(name), lit("")) for name in file.columns}
    value_error = get_value_error(file, raw_cols).alias("problem")
    return raw_df.select(*parse_values(file, raw_cols).values(), value_error)


def validate_rows(raw_df: DataFrame, file: TableSpec) -> DataFrame:
    """Parse all rows and add each row's first validation error as ``problem``.

    The checks run in order: missing_value, bad_value, repeated_key. Keys are compared after
    parsing, and invalid rows are included when detecting duplicates.
    """
    parsed_df = typed_rows(raw_df, file)
    duplicate_error = when(col("repeated").isNotNull(), "repeated_key")
    return (
        parsed_df.join(
            _find_duplicate_keys(parsed_df, file),
            struct(*file.key) == col("repeated"),
            "left",
        )
        .withColumn("problem", coalesce("problem", duplicate_error))
        .drop("repeated")
    )


def filter_valid_rows(raw_df: DataFrame, file: TableSpec) -> DataFrame:
    """Return the parsed rows that pass the checks in ``validate_rows``."""
    parsed_df = typed_rows(raw_df, file)
    return (
        parsed_df.where(col("problem").isNull())
        .join(
            _find_duplicate_keys(parsed_df, file),
            struct(*file.key) == col("repeated"),
            "left_anti",
        )
        .drop("problem")
    )


def readings(raw_df: DataFrame, file: TableSpec, column: str) -> DataFrame:
    """Return each distinct non-empty string in a column with its parsed value and row count."""
    raw_col = col(column)
    return (
        raw_df.where(raw_col != "")
        .groupBy(raw_col)
        .count()
        .select(
            lit(file.name).alias("table_name"),
            lit(column).alias("column_name"),
            raw_col.alias("text"),
            PARSERS[file.columns[column]](raw_col).alias("value"),
            col("count").alias("row_count"),
        )
    )


def _find_duplicate_keys(df: DataFrame, file: TableSpec) -> DataFrame:
    # Unlike a window, a grouped count partially aggregates hot keys before the shuffle.
    key_counts = df.where(~any_null(file.key)).groupBy(*file.key).count()
    return key_counts.where(col("count") > 1).select(
        struct(*file.key).alias("repeated")
    )
