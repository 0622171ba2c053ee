"""Parquet tables with partition-level overwrites, for data that can be recomputed.

New files replace old ones only after every task of a write has succeeded, so a failed write
leaves the table unchanged. Concurrent writes to the same partition are not supported.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from stopclock.schemas import TableSpec
from stopclock.sources.files import Location
from stopclock.workspace import checkpoint

# Tables are partitioned by date or by agency, so these lists stay short.
type Partitions = Collection[date | str]


def get_partitions(df: DataFrame, spec: TableSpec) -> Partitions:
    """Return the sorted distinct partition values in ``df``."""
    return sorted(row[0] for row in df.select(spec.partition_by).distinct().collect())


def create_empty_df(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Create an empty DataFrame with the table's schema."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in spec.columns.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).where(lit(False))


def build_table_writer(
    df: DataFrame, spec: TableSpec, compression: str = "snappy"
) -> DataFrameWriter:
    """Build a Parquet writer that applies the table's schema, partitioning and sort order."""
    partition_cols = [spec.partition_by] if spec.partition_by else []
    cast_exprs = [
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in spec.columns.items()
    ]
    df = df.selectExpr(*cast_exprs)
    # Rebalancing writes a small partition as one file and splits a large one across tasks.
    # It requires adaptive query execution (AQE), which stateful streaming queries disable.
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        df = df.hint("rebalance", *partition_cols)
    sorted_df = df.sortWithinPartitions(*partition_cols, *(spec.sort_by or spec.key))
    writer = sorted_df.write.format("parquet").option("compression", compression)
    return writer.partitionBy(*partition_cols)


class Table:
    """A Parquet table in the folder ``spec.name`` under ``root``, created if it is missing."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        compression: str = "snappy",
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{root.rstrip('/')}/{spec.name}"
        self._compression = compression
        self._location = Location(spark, self.path)
        self._location.make_folder()

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return self._read([self.path])

    def read_partitions(self, partitions: Partitions) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        paths = [self.partition_path(value) for value in self.stored_among(partitions)]
        return self._read(paths) if paths else create_empty_df(self.spark, self.spec)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._writer(df).mode("append").save(self.path)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``df``, which may read this table."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").save(self.path)

    def replace_partitions(self, df: DataFrame, partitions: Partitions) -> None:
        """Overwrite the given partitions with ``df``, truncating those it has no rows for."""
        partitions_to_truncate = set(self.stored_among(partitions))
        if partitions_to_truncate:
            df = checkpoint(df)
            partitions_to_truncate -= set(get_partitions(df, self.spec))
        if partitions:
            self.overwrite_partitions(df)
        for value in sorted(partitions_to_truncate):
            empty_df = create_empty_df(self.spark, self.spec).drop(
                self.spec.partition_by
            )
            empty_df.write.mode("overwrite").parquet(self.partition_path(value))

    def compact(self, partitions: Partitions) -> None:
        """Compact the small files left by repeated appends to the given partitions."""
        self.overwrite_partitions(self.read_partitions(partitions))

    def stored_among(self, partitions: Partitions) -> Partitions:
        """Return the subset of ``partitions`` whose folders exist."""
        existing_folders = set(self._location.names())
        return [
            value
            for value in partitions
            if self._folder_name(value) in existing_folders
        ]

    def partition_path(self, value: date | str) -> str:
        """Return the path of a partition."""
        return f"{self.path}/{self._folder_name(value)}"

    def _folder_name(self, value: date | str) -> str:
        return f"{self.spec.partition_by}={value}"

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.spec.ddl).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.spec.columns)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return build_table_writer(df, self.spec, self._compression)
