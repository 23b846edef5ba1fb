"""Streaming queries, each run until it has consumed its entire input table in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from scanledger.queries.export import AS_OF, Export
from scanledger.schemas import FILE_INDEX
from scanledger.streaming.attempts import RetryBudgetStream, TransferWindowStream
from scanledger.streaming.catalog import CatalogSyncStream
from scanledger.streaming.images import SliceCountStream, StoreInstancesStream
from scanledger.streaming.status import (
    ArchivesDueStream,
    DownloadProgressStream,
    DownloadStatusStream,
    TransferTimeoutStream,
)


def stream_catalog_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming responses into the catalog, handling child records that arrive before their parents."""
    export = Export(spark, data_dir)
    job = CatalogSyncStream(
        export.catalog(), export.cohort(), export.output("state"), clock=lambda: AS_OF
    )
    return job.drain(export.stream("responses"))


def stream_download_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the download status of each series from worker status events."""
    export = Export(spark, data_dir)
    job = DownloadStatusStream(
        export.catalog(), export.output("state"), clock=lambda: AS_OF
    )
    return job.drain(export.stream("status_events"))


def stream_download_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update per-patient download progress as status events arrive."""
    export = Export(spark, data_dir)
    return DownloadProgressStream(export.catalog(), export.output("state")).drain(
        export.stream("status_events")
    )


def stream_archives_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each patient as due for archiving once, as soon as all their series are downloaded."""
    export = Export(spark, data_dir)
    job = ArchivesDueStream(
        export.catalog(), export["archive_files"], export.output("state")
    )
    return job.drain(export.stream("status_events"))


def stream_transfer_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each transfer start to its completion and flag transfers that exceed the network timeout."""
    export = Export(spark, data_dir)
    return TransferTimeoutStream(spark, export.output("state")).drain(
        export.stream("status_events")
    )


def stream_retry_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track retry counts for series with failed attempts and flag those that exhaust their retry budget."""
    export = Export(spark, data_dir)
    return RetryBudgetStream(spark, export.output("state")).drain(
        export.stream("transfer_attempts")
    )


def stream_transfer_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transfer volume and failures per worker over a one-hour sliding window."""
    export = Export(spark, data_dir)
    return TransferWindowStream(spark, export.output("state")).drain(
        export.stream("transfer_attempts")
    )


def stream_store_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incoming images to the download tree and return one row per file in the tree."""
    export = Export(spark, data_dir)
    job = StoreInstancesStream(
        spark, export.output("downloads"), export.output("state")
    )
    return job.drain(export.stream("inbox_files")).drop("received_at")


def stream_slice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count slices per series as files arrive and flag series that reach their expected count."""
    export = Export(spark, data_dir)
    job = SliceCountStream(export.catalog(), export.output("state"))
    return job.drain(export.stream("stored_files", *FILE_INDEX.names))
