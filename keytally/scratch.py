"""Scratch storage shared by all executors, and helpers for materializing and caching DataFrames."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from keytally.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Folders created by ``materialize`` in this process. Cleanup never deletes any others.
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_CURRENT_BUILD_FOLDERS: ContextVar[list[str]] = ContextVar("folders_of_build")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    return f"{_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Write ``rows`` to the shared folder, partitioned by ``partition_cols``, and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics for choosing a join strategy.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.partitionBy(*partition_cols).parquet(path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_FOLDERS[materialized] = path
    _CURRENT_BUILD_FOLDERS.get([]).append(path)
    return materialized


def materialize_result(build: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize the result of ``build(*args)`` and delete the intermediate results it materialized."""
    intermediate_paths: list[str] = []
    token = _CURRENT_BUILD_FOLDERS.set(intermediate_paths)
    try:
        rows = build(*args)
    finally:
        _CURRENT_BUILD_FOLDERS.reset(token)
    result = materialize(rows)
    for path in intermediate_paths:
        Folder(rows.sparkSession, path).delete()
    return result


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := _MATERIALIZED_FOLDERS.pop(df, None):
            Folder(df.sparkSession, path).delete()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_folder().name


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode. It is removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="keytally-", ignore_cleanup_errors=True)
