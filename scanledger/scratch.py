"""Scratch storage in the cluster's shared checkpoint directory, so intermediate results survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_get_app_scratch_root(spark).rstrip('/')}/scanledger-{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield the URI of a new scratch folder and delete it on exit. Use for large files that no result references."""
    path = spark._jvm.org.apache.hadoop.fs.Path(new_scratch_path(spark, label))
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    filesystem.mkdirs(path)
    try:
        yield filesystem.makeQualified(path).toString()
    finally:
        filesystem.delete(path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data that this thread materialized or checkpointed inside the block.

    Results needed after the block must be written elsewhere or passed through `durable_checkpoint`.
    """
    with temporary_folder(spark, "scope") as folder:
        token = _SCRATCH_SCOPE.set(folder)
        try:
            yield
        finally:
            _SCRATCH_SCOPE.reset(token)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back using `spark`, which defaults to the DataFrame's own session.

    This computes `df` once, enables column pruning and gives Spark accurate size statistics for join planning.
    That matters after a Python transformation, whose output Spark would estimate to be as small as its input.
    """
    spark = spark or df.sparkSession
    scope_dir = _SCRATCH_SCOPE.get()
    path = (
        f"{scope_dir}/rows-{uuid.uuid4().hex}"
        if scope_dir
        else new_scratch_path(spark, "rows")
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage. Outside a scope, cheaper than `materialize` for narrow rows."""
    return materialize(df) if _SCRATCH_SCOPE.get() else durable_checkpoint(df)


def durable_checkpoint(df: DataFrame) -> DataFrame:
    """Like `checkpoint`, but the result outlives any `scratch_scope` and always preserves its partitioning."""
    _get_app_scratch_root(df.sparkSession)
    return df.checkpoint()


def _get_app_scratch_root(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="scanledger-"))
    return sc.getCheckpointDir()
