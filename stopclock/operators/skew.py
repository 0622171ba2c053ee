"""Joins for skewed data, where a few keys produce most of the output rows.

Adaptive query execution detects skew from input bytes, so it misses keys with few input rows but
high join fan-out. This module counts the output rows per key before joining.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stopclock.operators.ordered import DEFAULT_GROUP_ROWS, GROUP_ROWS_SETTING
from stopclock.operators.sizing import measure_size
from stopclock.workspace import checkpoint

SALTS_PER_TASK = 4


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, salting skewed keys to spread them across tasks.

    If a key would produce more than ``spark.stopclock.maxGroupRows`` rows, its left rows are hashed
    into salt buckets and its right rows are replicated to every bucket. Both inputs are read twice,
    so checkpoint them first.
    """
    keys, conf = list(keys), left.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    max_rows = int(conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))
    keys_df = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    left_count = count_if("_left")
    right_count = count_if(~col("_left"))
    required_salts = least(
        ceil(left_count * (right_count / max_rows)),
        left_count,
        lit(SALTS_PER_TASK * num_partitions),
    )
    skewed_keys = measure_size(
        checkpoint(
            keys_df.groupBy(keys)
            .agg(required_salts.alias("_salts"))
            .where("_salts > 1")
        )
    )
    if not skewed_keys.count:
        return left.join(right, keys)

    num_salts = coalesce("_salts", lit(1))
    salted_keys = [*keys, "_salt"]
    left_salt = pmod(xxhash64(*left.columns), num_salts)
    right_salt = explode(sequence(lit(0), num_salts - 1))
    left, right = (
        df.join(skewed_keys.rows, keys, "left")
        .withColumn("_salt", salt)
        .drop("_salts")
        .repartition(num_partitions, *salted_keys)
        for df, salt in ((left, left_salt), (right, right_salt))
    )
    return left.join(right, salted_keys).drop("_salt")
