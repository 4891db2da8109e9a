"""Intermediate tables in the folder that the cluster names in ``spark.checkpoint.dir``.

Lineage is cut by writing Parquet there. Such a table outlives any executor, lets each reader prune
columns, and has a true size, so Spark broadcasts it only while it really is small.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fragledger.files import HadoopDirectory

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_temporary_paths: ContextVar[list[str]] = ContextVar("temporary_paths")
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return (
        f"{_get_shared_dir(spark).rstrip('/')}/fragledger/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(
    df: DataFrame, *partition_by: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed only once.

    Pass ``spark`` to read the result in a different session from ``df``'s. A micro-batch's session
    has adaptive query execution disabled, which also disables skew join handling.
    """
    spark = spark or df.sparkSession
    path = make_scratch_path(spark, "table")
    _temporary_paths.get([]).append(path)
    df.write.partitionBy(*partition_by).parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _table_paths[table] = path
    return table


def materialize_measured(
    df: DataFrame, spark: SparkSession | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the named aggregates in the same pass."""
    observation = Observation()
    observed = df.observe(
        observation, *(value.alias(name) for name, value in aggregates.items())
    )
    return materialize(observed, spark=spark), observation.get


def discard(*tables: DataFrame) -> None:
    """Delete :func:`materialize` results that are no longer needed; ignore other DataFrames."""
    for table in tables:
        if path := _table_paths.pop(table, None):
            HadoopDirectory(table.sparkSession, path).remove_all()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in the block on exit, so long-running streams don't leak them."""
    created_paths: list[str] = []
    token = _temporary_paths.set(created_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in created_paths:
            HadoopDirectory(spark, path).remove_all()


def _get_shared_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{Path(_get_local_temp_dir().name).as_posix()}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for the shared directory. It is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="fragledger-", ignore_cleanup_errors=True)
