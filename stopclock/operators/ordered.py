"""Skew-tolerant window functions.

A standard window sorts each group in a single task. ``ordered_groups`` samples the input to detect
groups that are too large for that, and splits them into ordered chunks. Each function runs within
a chunk, and state from neighbouring chunks is carried over through one summary row per chunk.
Sampling affects only the split points, never the result. If no group is oversized, the query plan
is the same as for a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    rank,
    size,
    sort_array,
    struct,
    when,
)

from stopclock.operators.sizing import prepare_lookup_table
from stopclock.workspace import checkpoint

GROUP_ROWS_SETTING = "spark.stopclock.maxGroupRows"
DEFAULT_GROUP_ROWS = 100_000
SAMPLES_PER_FULL_GROUP = 32
SPLITS_PER_FULL_GROUP = 2
MAX_SPLIT_POINTS = 32_768

CHUNK_COL = "_piece"
IN_SPLIT_GROUP_COL = "_in_cut_group"
GLOBAL_GROUP_COL = "_only_group"
START = Window.unboundedPreceding
END = Window.unboundedFollowing

type WindowFunction = Callable[[Column, WindowSpec], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``; see ``ordered_groups``."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding internal columns."""
        return self.frame.drop(CHUNK_COL, IN_SPLIT_GROUP_COL, GLOBAL_GROUP_COL)

    def where(self, condition: Column) -> Self:
        """Filter the rows that subsequent window functions operate on."""
        return replace(self, frame=self.frame.where(condition))

    def subdivide(
        self, expand: Callable[[DataFrame], DataFrame], *extra_keys: str
    ) -> Self:
        """Expand each group into subgroups no larger than the original, such as one per date.

        ``expand`` must preserve all columns. Split points are reused, so no resampling is needed.
        """
        expanded = expand(self.frame)
        df = checkpoint(expanded) if self.is_cut else expanded
        return replace(self, frame=df, keys=(*self.keys, *extra_keys))

    def with_previous(self, name: str, *columns: Column | str) -> Self:
        """Add the previous row's columns as a struct; null for a group's first row."""
        return self._add(name, struct(*columns), _lag, self._last, _lag, coalesce)

    def with_next(self, name: str, *columns: Column | str) -> Self:
        """Add the next row's columns as a struct; null for a group's last row."""
        return self._add(name, struct(*columns), _lead, self._first, _lead, coalesce)

    def with_final(self, name: str, *columns: Column | str) -> Self:
        """Add the columns of the group's last row as a struct."""
        return self._add(
            name,
            struct(*columns),
            _last_value,
            self._last,
            _last_value,
            _prefer_carried,
        )

    def with_last_known(self, name: str, value: Column) -> Self:
        """Add the last non-null value up to and including the current row (forward fill)."""
        last_non_null = partial(last, ignorenulls=True)
        return self._add(
            name,
            value,
            _running_aggregate(last_non_null),
            self._last,
            _preceding_aggregate(last_non_null),
            coalesce,
        )

    def with_running_sum(self, name: str, value: Column) -> Self:
        """Add the running sum of a non-null numeric value, including the current row."""
        return self._add(
            name,
            value,
            _running_aggregate(F.sum),
            F.sum,
            _preceding_aggregate(F.sum),
            _add_carried,
        )

    def with_running_max(self, name: str, value: Column) -> Self:
        """Add the running maximum, including the current row."""
        return self._add(
            name,
            value,
            _running_aggregate(F.max),
            F.max,
            _preceding_aggregate(F.max),
            greatest,
        )

    def with_rank(self, name: str) -> Self:
        """Add the row's rank: 1 plus the number of rows in its group that sort strictly earlier."""
        return self._add(
            name, lit(1), _rank, F.sum, _preceding_aggregate(F.sum), _add_carried
        )

    def _first(self, value: Column) -> Column:
        return min_by(value, struct(*self.order))

    def _last(self, value: Column) -> Column:
        return max_by(value, when(value.isNotNull(), struct(*self.order)))

    def _add(
        self,
        name: str,
        value: Column,
        within_chunk: WindowFunction,
        summarize_chunk: Callable[[Column], Column],
        across_chunks: WindowFunction,
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        if not self.is_cut:
            group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return replace(
                self,
                frame=self.frame.withColumn(name, within_chunk(value, group_window)),
            )

        chunk_keys = (*self.keys, IN_SPLIT_GROUP_COL, CHUNK_COL)
        summary_window = Window.partitionBy(*self.keys).orderBy(CHUNK_COL)
        carried = prepare_lookup_table(
            self.frame.where(IN_SPLIT_GROUP_COL)
            .groupBy(*chunk_keys)
            .agg(summarize_chunk(value).alias("_summary"))
            .select(
                _identity(chunk_keys).alias("_identity"),
                across_chunks(col("_summary"), summary_window).alias("_carried"),
            )
        )
        chunk_window = Window.partitionBy(*chunk_keys).orderBy(*self.order)
        df = (
            self.frame.withColumn(name, within_chunk(value, chunk_window))
            .join(carried, _identity(chunk_keys) == col("_identity"), "left")
            .withColumn(name, combine(col(name), col("_carried")))
            .drop("_identity", "_carried")
        )
        return replace(self, frame=df)


def ordered_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedGroups:
    """Prepare a DataFrame for skew-tolerant window functions.

    Null is a valid key value, and empty ``keys`` puts all rows in one group. The input is scanned
    once here for sampling, so checkpoint it first if it is expensive to compute. Groups larger
    than the session setting ``spark.stopclock.maxGroupRows`` are split into chunks.
    """
    if not keys:
        # Use a constant that Spark can't fold, so joins on the group key remain hash joins.
        df = df.withColumn(GLOBAL_GROUP_COL, F.hash(*order) % 1)
        keys = [GLOBAL_GROUP_COL]
    split_points = _choose_split_points(df, keys, order)
    chunked_df = (
        df if split_points is None else _assign_chunk_ids(df, keys, order, split_points)
    )
    return OrderedGroups(
        chunked_df, tuple(keys), tuple(order), is_cut=split_points is not None
    )


def _choose_split_points(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Return sorted split points for each oversized group, or None if no group is oversized.

    The total number of split points is capped at ``MAX_SPLIT_POINTS``.
    """
    max_group_rows = int(
        df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS))
    )
    fraction = min(1.0, SAMPLES_PER_FULL_GROUP / max_group_rows)
    sample = df.sample(fraction, seed=0).select(
        _identity(keys).alias("_identity"), struct(*order).alias("_cut")
    )
    large_groups = (
        sample.groupBy("_identity")
        .count()
        .where(col("count") > fraction * max_group_rows)
    )
    sampled_rows = large_groups.agg(F.sum("count")).first()[0]
    if not sampled_rows:
        return None
    target_splits = min(
        SPLITS_PER_FULL_GROUP * sampled_rows / (fraction * max_group_rows),
        MAX_SPLIT_POINTS / 2,
    )
    return checkpoint(
        sample.sample(min(1.0, target_splits / sampled_rows), seed=1_000_003)
        .join(large_groups, "_identity", "left_semi")
        .limit(MAX_SPLIT_POINTS)
        .groupBy("_identity")
        .agg(sort_array(collect_set("_cut")).alias("_cuts"))
    )


def _assign_chunk_ids(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], split_points: DataFrame
) -> DataFrame:
    """Assign chunk ids by binary search, counting the group's split points at or before each row."""
    max_splits = split_points.agg(F.max(size("_cuts"))).first()[0] or 0
    chunked_df = df.join(
        broadcast(split_points), _identity(keys) == col("_identity"), "left"
    )
    chunked_df = chunked_df.withColumns(
        {IN_SPLIT_GROUP_COL: col("_cuts").isNotNull(), CHUNK_COL: lit(0)}
    )
    for bit in reversed(range(max_splits.bit_length())):
        candidate_id = col(CHUNK_COL) + 2**bit
        should_advance = get("_cuts", candidate_id - 1) <= struct(*order)
        chunked_df = chunked_df.withColumn(
            CHUNK_COL, when(should_advance, candidate_id).otherwise(col(CHUNK_COL))
        )
    # The single-element explode is an optimizer barrier. Without it, Catalyst would inline every
    # search step into a join or filter on the chunk id, building an exponentially large expression.
    return chunked_df.drop("_identity", "_cuts").withColumn(
        CHUNK_COL, explode(array(CHUNK_COL))
    )


def _identity(keys: Sequence[str]) -> Column:
    """Build a null-safe join key."""
    return struct(*keys)


def _lag(value: Column, window: WindowSpec) -> Column:
    return lag(value).over(window)


def _lead(value: Column, window: WindowSpec) -> Column:
    return lead(value).over(window)


def _last_value(value: Column, window: WindowSpec) -> Column:
    return last(value).over(window.rowsBetween(START, END))


def _running_aggregate(aggregate: Callable[[Column], Column]) -> WindowFunction:
    return lambda value, window: aggregate(value).over(window.rowsBetween(START, 0))


def _preceding_aggregate(aggregate: Callable[[Column], Column]) -> WindowFunction:
    return lambda value, window: aggregate(value).over(window.rowsBetween(START, -1))


def _rank(_: Column, window: WindowSpec) -> Column:
    return rank().over(window).cast("bigint")


def _add_carried(own: Column, carried: Column) -> Column:
    return own + coalesce(carried, lit(0))


def _prefer_carried(own: Column, carried: Column) -> Column:
    return coalesce(carried, own)
