"""Python task execution for formats that Spark can't read itself: protobuf, gzip and zip."""

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stopclock import sources

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sources)

Records = Iterator[tuple]


def map_records(
    df: DataFrame, func: Callable[[Records], Records], schema: str, batch_size: int
) -> DataFrame:
    """Apply a generator to each partition's rows as tuples, using Arrow for input and output.

    Output is emitted in batches of ``batch_size``, so an input row may yield any number of rows.
    """
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*(column.to_pylist() for column in batch.columns))
        )
        for output_records in batched(func(records), batch_size):
            yield pa.RecordBatch.from_struct_array(pa.array(output_records, row_type))

    return df.mapInArrow(map_partition, schema)
