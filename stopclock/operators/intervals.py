"""Range joins implemented as equi-joins on time cells, avoiding a cross join within each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from stopclock.functions.times import floor_div
from stopclock.operators.skew import salted_join

# Cell widths grow by a factor of 8; the largest covers the years 1 to 9999 in microseconds.
CELL_WIDTHS = tuple(8**level for level in range(1, 21))


def join_points_to_ranges(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    longest: int | None = None,
) -> DataFrame:
    """Join points to ranges on ``keys`` where ``low <= at <= high``.

    All three columns must be integers, and the inputs must share only the key columns. Each range
    is binned into the one or two cells it overlaps on a grid whose cell width is close to its
    length, and each point probes its cell on every grid in use. If the maximum range length is
    known, pass it as ``longest`` to use a single grid and skip the scan that measures the ranges.
    Skewed cells are salted across tasks. Both inputs are read more than once, so checkpoint them
    first if they are expensive to compute.
    """
    low, high = col("low"), col("high")
    ranges = ranges.where(low <= high)
    if longest is None:
        ranges = ranges.withColumn("_width", _choose_cell_width(high - low))
        # Safe to collect: there are at most len(CELL_WIDTHS) distinct widths.
        widths = [row[0] for row in ranges.select("_width").distinct().collect()]
    else:
        widths = [max(longest, 1)]
        ranges = ranges.withColumn("_width", lit(widths[0]).cast("bigint"))
    width = col("_width")
    overlapping_cells = sequence(floor_div(low, width), floor_div(high, width))
    binned_ranges = ranges.withColumn("_cell", explode(overlapping_cells))
    binned_points = points.withColumn(
        "_width", explode(lit(widths).cast("array<bigint>"))
    )
    binned_points = binned_points.withColumn("_cell", floor_div(col("at"), width))
    candidates = salted_join(binned_points, binned_ranges, [*keys, "_width", "_cell"])
    return candidates.where(col("at").between(low, high)).drop("_width", "_cell")


def find_overlapping_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row for each pair of overlapping periods with the same keys.

    ``periods`` must have a unique ``id`` and integer ``start`` and ``end`` columns. The result has
    the keys, the ids ``a`` < ``b`` and a positive ``overlap``. Two periods overlap if and only if
    the later one starts inside the earlier one.
    """
    periods = periods.where(col("start") < col("end"))
    earlier = periods.select(
        *keys,
        struct("start", "id", "end").alias("earlier"),
        col("start").alias("low"),
        (col("end") - 1).alias("high"),
    )
    later = periods.select(
        *keys, struct("start", "id", "end").alias("later"), col("start").alias("at")
    )
    return (
        join_points_to_ranges(later, earlier, keys)
        .where(col("earlier") < col("later"))
        .select(
            *keys,
            least("earlier.id", "later.id").alias("a"),
            greatest("earlier.id", "later.id").alias("b"),
            (least("earlier.end", "later.end") - col("later.start")).alias("overlap"),
        )
    )


def _choose_cell_width(length: Column) -> Column:
    return coalesce(
        *(when(length <= width, width).cast("bigint") for width in CELL_WIDTHS)
    )
