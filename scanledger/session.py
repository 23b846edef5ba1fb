"""Spark session setup and recommended configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Static settings that must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A micro-batch generates more classes than the default cache size of 100, forcing recompilation every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression slows down the planning of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, so have Spark split the generated code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state has one row per series or image and does not fit in executor memory.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("scanledger").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for work whose cost Spark cannot estimate from input size, such as lists of paths."""
    return max(
        spark.sparkContext.defaultParallelism,
        _get_configured_shuffle_partitions(spark) or 1,
    )


@contextmanager
def shuffles_sized_to_cluster(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one shuffle partition per core, unless a count is configured or dynamic allocation is on.

    A streaming query's state store count is fixed to the partition count of its first run, and every store
    writes files in every micro-batch. Adaptive query execution cannot coalesce the default 200 partitions there.
    """
    if _get_configured_shuffle_partitions(spark):
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)


def _get_configured_shuffle_partitions(spark: SparkSession) -> int | None:
    """Return the shuffle partition count if it is set or dynamic allocation may change the core count, else None."""
    uses_dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    is_set = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is not None
    return (
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        if is_set or uses_dynamic_allocation
        else None
    )
