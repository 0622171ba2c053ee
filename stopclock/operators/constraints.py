"""Validate primary key and not-null constraints, which Parquet doesn't enforce."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, zeroifnull

from stopclock.schemas import TableSpec


class ConstraintViolation(ValueError):
    """Raised when rows violate a table's primary key or not-null constraints."""


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; the result is false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return any_of(isnull(name) for name in columns)


def build_constraint_report(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a one-row report counting duplicate keys and rows with nulls in required columns."""
    key_counts = rows.groupBy(*spec.key).agg(
        count("*").alias("copies"), count_if(any_null(spec.required)).alias("null_rows")
    )
    is_duplicate = (col("copies") > 1) & ~any_null(spec.key)
    totals = key_counts.agg(
        lit(spec.name).alias("table_name"),
        zeroifnull(F.sum("copies")).alias("row_count"),
        zeroifnull(F.sum("null_rows")).alias("null_rows"),
        count_if(is_duplicate).alias("repeated_keys"),
        zeroifnull(F.sum(when(is_duplicate, col("copies") - 1))).alias("surplus_rows"),
    )
    return totals.withColumn(
        "passes", (col("null_rows") == 0) & (col("repeated_keys") == 0)
    )


def require_values(rows: DataFrame, spec: TableSpec) -> None:
    """Raise ``ConstraintViolation`` if a required column contains a null."""
    if null_row_count := rows.where(any_null(spec.required)).count():
        raise ConstraintViolation(
            f"{spec.name}: {null_row_count} rows lack a required value"
        )


def require_constraints(rows: DataFrame, spec: TableSpec) -> int:
    """Return the row count, or raise ``ConstraintViolation`` if any constraint is violated."""
    report = build_constraint_report(rows, spec).first()
    if not report.passes:
        raise ConstraintViolation(
            f"{spec.name}: {report.null_rows} rows lack a required value "
            f"and {report.repeated_keys} keys are repeated"
        )
    return report.row_count
