"""Choose broadcasts and partition counts from row counts when Spark can't estimate data size."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from stopclock.workspace import checkpoint

BROADCAST_ROWS_SETTING = "spark.stopclock.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 200_000
TASK_ROWS_SETTING = "spark.stopclock.rowsPerTask"
DEFAULT_TASK_ROWS = 250_000


@dataclass(frozen=True)
class SizedDataFrame:
    """A DataFrame and its row count, with a broadcast hint if it is small enough."""

    rows: DataFrame
    count: int
    is_broadcast: bool


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the row limit for broadcasting narrow tables, ``spark.stopclock.maxBroadcastRows``."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def get_task_count(spark: SparkSession, row_count: float) -> int:
    """Return the shuffle partition count, raised as needed for ``spark.stopclock.rowsPerTask``."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(row_count / rows_per_task),
    )


def measure_size(df: DataFrame) -> SizedDataFrame:
    """Count a narrow, checkpointed DataFrame and broadcast it if within ``get_broadcast_limit``."""
    limit = get_broadcast_limit(df.sparkSession)
    row_count = df.count()
    return SizedDataFrame(
        broadcast(df) if row_count <= limit else df, row_count, row_count <= limit
    )


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Prepare the lookup side of a join whose other side may have skewed keys.

    A small table is broadcast. A large one is read from a checkpoint, which enables Spark's skew
    join handling: Spark won't split skewed partitions when the join shares a stage with the
    aggregation that feeds it.
    """
    return measure_size(checkpoint(df)).rows
