"""Intermediate storage under ``spark.checkpoint.dir`` that survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stopclock.sources.files import ManagedFolder

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stopclock-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active scratch folder, falling back to the shared folder."""
    parent = _scratch_folder.get() or get_shared_folder(spark).rstrip("/")
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Scope this thread's staged data and unique paths to a folder that is deleted on exit."""
    path = make_unique_path(spark, "scratch")
    folder = ManagedFolder(spark, path)
    token = _scratch_folder.set(path)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder and truncate its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def stage(df: DataFrame, prefix: str, partition_by: str | None = None) -> DataFrame:
    """Materialize ``df`` like ``checkpoint``, but as Parquet for pruning and accurate size stats.

    Iterative self-joins require this. A checkpoint retains Spark's size estimate, whose number
    of digits would multiply with every iteration.
    """
    return _materialize_to_parquet(
        df, make_unique_path(df.sparkSession, prefix), partition_by
    )


def store_report(
    df: DataFrame, prefix: str, path: str | None = None
) -> tuple[DataFrame, str]:
    """Write a job's side output to a new path (in the shared folder by default) and return both."""
    path = path or make_unique_path(df.sparkSession, prefix)
    return _materialize_to_parquet(df, path), path


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _materialize_to_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
