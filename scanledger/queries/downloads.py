"""Queries for the download queue, download progress and transfer health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.functions import numbers
from scanledger.operators import claims, link, progress, status, worklist
from scanledger.plans import transfer
from scanledger.queries.export import AS_OF, Export
from scanledger.sources.catalog import PROGRESS_VIEW, register_views


def download_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each patient's imaging is downloaded. Also offered as the view `series_download_status`."""
    return register_views(*Export(spark, data_dir).hierarchy())[PROGRESS_VIEW]


def complete_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients whose series are all downloaded."""
    return progress.filter_complete_patients(
        progress.compute_download_progress(*Export(spark, data_dir).hierarchy())
    )


def percent_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of series downloaded for each study."""
    counts = (
        Export(spark, data_dir)["series"]
        .groupBy("studyinstanceuid")
        .agg(
            F.count("*").alias("total_series"),
            F.count_if(progress.is_downloaded()).alias("series_downloaded"),
        )
    )
    return counts.withColumn(
        "percentage_downloaded",
        numbers.percent_complete("series_downloaded", "total_series"),
    )


def progress_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up download and validation status by institution and modality, with subtotals."""
    return progress.compute_progress_rollup(Export(spark, data_dir)["series"])


def backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of catalogued, completed and outstanding series."""
    export = Export(spark, data_dir)
    return progress.compute_daily_backlog(export["series"], export["status_events"])


def pending_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series that no worker has claimed."""
    return worklist.filter_pending_downloads(Export(spark, data_dir)["series"])


def download_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pending series with the keys required by the download client."""
    return worklist.build_download_worklist(*Export(spark, data_dir).hierarchy())


def next_download_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the next batch of pending series as one worklist per worker."""
    batch = worklist.get_next_download_batch(download_worklist(spark, data_dir))
    return transfer.write_shards(batch, Export(spark, data_dir).output("worklists"))


def balanced_download_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full backlog as shards balanced by image count, keeping each patient in a single shard."""
    shards = worklist.assign_balanced_shards(download_worklist(spark, data_dir))
    return transfer.write_shards(shards, Export(spark, data_dir).output("worklists"))


def transfer_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the download job: store the images of pending series and record each transfer's outcome."""
    export = Export(spark, data_dir)
    attempts = export["transfer_attempts"]
    inbox = export["inbox_files"]
    return transfer.transfer_series(
        export.catalog(),
        attempts,
        inbox,
        export.output("downloads"),
        export.output("reports"),
        AS_OF,
    )


def transfer_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each series' status from the attempt log, flagging exhausted retries and completions with failures."""
    return status.compute_transfer_outcomes(
        Export(spark, data_dir)["transfer_attempts"]
    ).drop("attempts")


def set_download_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all status events to the series table in one batch."""
    export = Export(spark, data_dir)
    series = transfer.set_download_status(
        export.catalog(), export["status_events"], AS_OF
    )
    return series.select(
        "series_id",
        "seriesinstanceuid",
        "download_status",
        "validation",
        "date_modified",
        "updated",
    )


def requeue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue series that stalled, failed or gained images."""
    export = Export(spark, data_dir)
    attempts = export["transfer_attempts"]
    responses = export["responses"]
    return transfer.requeue_series(
        export.catalog(), attempts, responses, export.output("requeued"), AS_OF
    )


def status_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series whose status differs between the catalog, the status events and the attempt log."""
    export = Export(spark, data_dir)
    return status.find_status_drift(
        export["series"], export["status_events"], export["transfer_attempts"]
    )


def failures_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transfer failures and per-worker speed by hour of day."""
    return link.summarize_failures_by_hour(Export(spark, data_dir)["transfer_attempts"])


def link_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages of the network link to the remote archive."""
    return link.detect_link_outages(Export(spark, data_dir)["transfer_attempts"])


def request_rate_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's peak request rate with the remote archive's rate limit."""
    return link.compute_request_rate_peaks(Export(spark, data_dir)["transfer_attempts"])


def double_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attempts in which two workers downloaded the same series concurrently."""
    return claims.find_overlapping_claims(Export(spark, data_dir)["transfer_attempts"])


def approx_transfer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate transfer time quantiles per modality, for tuning timeouts."""
    export = Export(spark, data_dir)
    return link.approx_transfer_quantiles(export["transfer_attempts"], export["series"])
