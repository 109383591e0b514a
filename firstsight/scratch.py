"""Store intermediate data in the cluster's shared checkpoint directory so it survives executor loss."""

import functools
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from firstsight.folders import Folder, child_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="firstsight-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_process_temp_dir().name


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch directory, or the checkpoint directory if there is none."""
    return child_path(
        _scoped_scratch_dir.get() or get_checkpoint_dir(spark),
        f"{prefix}-{uuid.uuid4().hex}",
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate data to a temporary directory that is deleted on exit.

    Without cleanup, a job that runs every few minutes would fill the shared directory. DataFrames materialized
    inside the block cannot be read after it exits.
    """
    with Folder(spark, get_checkpoint_dir(spark)).temporary_subfolder() as folder:
        token = _scoped_scratch_dir.set(folder.path)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def materialize(df: DataFrame, prefix: str = "step") -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed only once.

    This truncates lineage and gives Spark accurate size statistics for choosing join strategies.
    """
    path = make_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Use instead of ``materialize`` to preserve partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()
