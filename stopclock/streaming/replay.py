"""Replay historical polls through a streaming job."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stopclock.schemas import TableSpec
from stopclock.sources.files import Location
from stopclock.streaming.job import StreamJob, read_table_stream
from stopclock.workspace import make_unique_path


def replay(
    job: StreamJob, polls_df: DataFrame, spec: TableSpec, num_batches: int = 3
) -> DataFrame:
    """Stream all polls through a job in their original arrival order and return its result.

    The job is stopped before the last batch lands and then resumes from its checkpoint,
    as it would after a deployment.
    """
    spark = polls_df.sparkSession
    landing_path = make_unique_path(spark, "landing")
    Location(spark, landing_path).make_folder()
    *initial_batches, final_batch_df = (
        df.hint("rebalance") for df in split_into_batches(polls_df, num_batches)
    )
    for batch_df in initial_batches:
        batch_df.write.parquet(landing_path, mode="append")
    num_files = len(spark.read.schema(spec.ddl).parquet(landing_path).inputFiles())
    initial_stream_df = read_table_stream(
        spark, landing_path, spec, math.ceil(num_files / max(num_batches - 1, 1))
    )
    # Rebalanced files match the target partition size, so use their count to partition the state.
    state_partitions = max(num_files, spark.sparkContext.defaultParallelism)
    job.start(initial_stream_df, None, state_partitions).awaitTermination()

    final_batch_df.write.parquet(landing_path, mode="append")
    job.start(read_table_stream(spark, landing_path, spec), None).awaitTermination()
    return job.result()


def split_into_batches(polls_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split polls into roughly equal batches by snapshot ID, which is assigned on arrival."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    bounds = [
        -math.inf,
        *polls_df.approxQuantile("snapshot_id", probabilities, 0.01),
        math.inf,
    ]
    snapshot_id = col("snapshot_id").cast("double")
    return [
        polls_df.where((snapshot_id > low) & (snapshot_id <= high))
        for low, high in pairwise(bounds)
    ]
