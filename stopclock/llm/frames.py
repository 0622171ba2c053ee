"""What the operators share on the Spark side: clean inputs, staging and the bridge to Arrow."""

import ctypes
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from functools import wraps
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopclock.llm.arrays import split_by_weight
from stopclock.operators.sieve import bloom_sieve
from stopclock.operators.sizing import measure_size
from stopclock.session import overridden
from stopclock.workspace import make_unique_path, scratch_space

# A task works on this much text at a time, which bounds its arrays. A longer text comes alone.
SLICE_BYTES = 1 << 20
BLOCK_BYTES = 4 << 20
ROW_BYTES = 64
ROW_GROUP_BYTES = 16 << 20

STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A batch is held several times over, outside the heap and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES * 7 // 8),
}

BatchColumns = Mapping[str, Any]


def to_utf8_bytes(column: str) -> Column:
    """A text as valid UTF-8 bytes, under the same name. Null is the empty text."""
    text = coalesce(col(column).cast("string"), lit(""))
    return make_valid_utf8(text).cast("binary").alias(column)


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """One row for each id, which operators that compare rows with each other rely on.

    Rows without an id are left out. Of rows that share one, that with the greatest content stays,
    so a repeated row counts once. Only ids and the repeated rows are shuffled.
    """
    rows = rows.where(col(key).isNotNull())
    repeated = rows.groupBy(key).count().where("count > 1").select(key)
    if repeated.isEmpty():
        return rows
    repeated = lookup(repeated)
    whole = struct("*")
    best = max_by(whole, struct(content, to_json(whole))).alias("best")
    chosen = (
        rows.join(repeated, key, "left_semi").groupBy(key).agg(best).select("best.*")
    )
    return (
        rows.join(repeated, key, "left_anti")
        .unionByName(chosen)
        .to(rows.schema.toNullable())
    )


def select_document_texts(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id`` and the bytes of ``text``, once for each id, and any ``carried`` columns."""
    carried = [struct(*carry).alias("carried")] if carry else []
    chosen = docs.select(col("doc_id").cast("long"), "text", *carried)
    return deduplicate_by_id(chosen).withColumn("text", to_utf8_bytes("text"))


def extend_schema(rows: DataFrame, more: str) -> StructType:
    """The schema of some rows, followed by more fields."""
    return StructType([*rows.schema, *StructType.fromDDL(more)])


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to the shared folder and read them back, releasing the shuffles behind them."""
    return _materialize_to_parquet(rows, make_unique_path(rows.sparkSession, label))


def staged_result(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Stage what a function of some rows returns, and remove all that it staged on the way."""

    @wraps(function)
    def run(rows: DataFrame, *arguments: Any) -> DataFrame:
        folder = make_unique_path(rows.sparkSession, function.__name__.strip("_"))
        with scratch_space(rows.sparkSession):
            return _materialize_to_parquet(function(rows, *arguments), folder)

    return run


def lookup(rows: DataFrame) -> DataFrame:
    """Narrow rows as the side of a join: broadcast if counted few, else open to skew splitting."""
    return measure_size(stage(rows, "lookup")).rows


def join_annotations(docs: DataFrame, notes: DataFrame) -> DataFrame:
    """Left-join staged notes, one at most for each ``doc_id``, onto documents.

    Documents without a note skip the shuffle. They are told by the noted ids if those are few
    enough to broadcast, and else by a Bloom filter of bounded size.
    """
    ids = measure_size(notes.select("doc_id"))
    if ids.is_broadcast:
        joined = docs.join(ids.rows, "doc_id", "left_semi").join(
            notes.hint("merge"), "doc_id"
        )
        others = docs.join(ids.rows, "doc_id", "left_anti")
    else:
        likely, others = bloom_sieve(docs, ids.rows)
        joined = likely.join(notes.hint("merge"), "doc_id", "left")
    return joined.unionByName(others, allowMissingColumns=True)


def assign_blocks(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, int]:
    """Deal documents by their ids into blocks of about equal size; also tell how many there are.

    A document's ``block`` depends neither on the layout of the input nor on which tasks are rerun.
    """
    total = docs.agg(F.sum(octet_length("text").cast("long") + ROW_BYTES)).first()[0]
    blocks = math.ceil((total or 1) / block_bytes)
    return docs.withColumn("block", pmod(xxhash64("doc_id"), lit(blocks))), blocks


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each slice holds about ``limit`` bytes of a column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy() + ROW_BYTES
        yield from (batch[portion] for portion in split_by_weight(sizes, limit))


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[BatchColumns]],
    schema: str | StructType,
) -> DataFrame:
    """Run a generator over each task's batches. It yields lists or arrays by column name."""
    schema, to_batch = _make_batch_converter(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        return map(to_batch, function(batches))

    return rows.mapInArrow(run, schema)


def map_slices(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], BatchColumns],
    schema: str | StructType,
    column: str = "text",
) -> DataFrame:
    """Apply a function to slices of bounded size. Columns that it doesn't return pass through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in slice_batches(batches, column):
            yield batch_to_columns(batch) | function(batch)

    return map_batches(rows, run, schema)


def map_groups(
    key: str,
    function: Callable[..., BatchColumns],
    schema: str | StructType,
    *sides: DataFrame
) -> DataFrame:
    """Apply a function to the rows that one or two frames have for each key, one batch a frame."""
    schema, to_batch = _make_batch_converter(schema)

    def run(*tables: pa.Table) -> pa.Table:
        release_memory()
        batches = [
            pa.record_batch(
                [column.combine_chunks() for column in table.columns], table.schema
            )
            for table in tables
        ]
        return pa.Table.from_batches([to_batch(function(*batches))])

    # Fresh column identities keep the two sides apart when one is derived from the other.
    first, *others = (side.toDF(*side.columns).groupBy(key) for side in sides)
    if others:
        return first.cogroup(*others).applyInArrow(
            lambda left, right: run(left, right), schema
        )
    return first.applyInArrow(lambda table: run(table), schema)


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """The columns of a batch by name."""
    return dict(zip(batch.schema.names, batch.columns))


def release_memory() -> None:
    """Give back what earlier work freed. A reused worker would keep the peak of each allocator."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    with overridden(spark, STAGING_SETTINGS):
        rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            folder, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(folder)


def _make_batch_converter(
    schema: str | StructType,
) -> tuple[StructType, Callable[[BatchColumns], pa.RecordBatch]]:
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    fields = to_arrow_schema(schema)

    def to_array(values: Any, kind: pa.DataType) -> pa.Array:
        return (
            values.cast(kind)
            if isinstance(values, pa.Array)
            else pa.array(values, kind)
        )

    def to_batch(columns: BatchColumns) -> pa.RecordBatch:
        return pa.record_batch(
            [to_array(columns[f.name], f.type) for f in fields], fields
        )

    return schema, to_batch
