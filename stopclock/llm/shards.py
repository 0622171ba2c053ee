"""Sharded hash lookups for document blocks, against a table that is too large to broadcast.

The table is range-partitioned into shards by hash. A block sends each shard one request with its
distinct hashes in that range and receives one value per hash, in the same order. A shard therefore
sees each hash at most once per block, however frequent it is. The number of shard replicas scales
with the number of blocks, so the load per task does not grow with the corpus.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from stopclock.llm.arrays import from_list_array, find_run_bounds, to_list_array
from stopclock.llm.frames import BatchColumns

# Each shard replica serves roughly as many lookups as this many blocks send across all shards.
BLOCKS_PER_COPY = 2


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each hash, using range partitioning."""
    return ((hashes >> 32) * num_shards >> 32).view(np.int64)


def build_shard_requests(
    block: pa.RecordBatch, shard: np.ndarray, **columns: np.ndarray
) -> BatchColumns:
    """Build one request row per shard with its slice of each column. ``shard`` must be sorted."""
    bounds = find_run_bounds(shard)
    return {
        "block": np.full(len(bounds) - 1, block["block"][0].as_py()),
        "shard": shard[bounds[:-1]],
        **{name: to_list_array(values, bounds) for name, values in columns.items()},
    }


def replicate_shards(
    requests: DataFrame, table: DataFrame, num_blocks: int, num_shards: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each request with a shard replica id (``copy``) and repeat table rows per replica."""
    num_replicas = max(math.ceil(num_blocks / (BLOCKS_PER_COPY * num_shards)), 1)
    first_replica = col("shard") * num_replicas
    return (
        requests.withColumn(
            "copy", first_replica + pmod(xxhash64("block"), lit(num_replicas))
        ),
        table.withColumn(
            "copy", explode(sequence(first_replica, first_replica + num_replicas - 1))
        ),
    )


def build_shard_responses(
    requests: pa.RecordBatch, values: np.ndarray, bounds: np.ndarray
) -> BatchColumns:
    """Build one response row for each request to a shard."""
    return {
        "block": requests["block"],
        "shard": requests["shard"],
        "values": to_list_array(values, bounds),
    }


def collect_response_values(responses: pa.RecordBatch) -> np.ndarray:
    """Concatenate a block's response values in the order of its requested hashes."""
    return from_list_array(responses.sort_by("shard")["values"])[0]
