"""Select the top N rows per group.

Spark applies a row-number limit in each map task before the shuffle, so even a skewed group
shuffles at most N rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return each group's first ``limit`` rows by ``order``, numbered from 1 in column ``rank``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).where(col(rank) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the latest row by ``order``. Nulls are treated as oldest."""
    newest_first = [desc_nulls_last(name) for name in order]
    return top_per_group(df, keys, newest_first, 1, "_recency").drop("_recency")
