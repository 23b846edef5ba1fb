"""Download jobs: assign work, store received images, and record transfer outcomes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.functions.times import timestamp_literal
from scanledger.operators import status, worklist
from scanledger.operators.keyed import flag_members
from scanledger.operators.placement import (
    build_ingest_manifest,
    build_ingest_routes,
    deduplicate_ingest_routes,
    reject_blocked_routes,
)
from scanledger.schemas import PENDING
from scanledger.scratch import materialize
from scanledger.sources.catalog import Catalog
from scanledger.sources.tables import save
from scanledger.sources.trees import (
    copy_files,
    find_existing_destinations,
    read_headers,
)


def write_shards(assignments: DataFrame, path: str) -> DataFrame:
    """Write a worklist with one `shard=<n>` partition per worker."""
    return save(assignments, path, partition_by=["shard"])


def store_instances(
    inbox: DataFrame,
    download_root: str,
    manifest_path: str,
    index: DataFrame | None = None,
) -> DataFrame:
    """Copy received images to tag-derived paths in the download tree and write an ingest manifest.

    `index` is used to detect overwritten files. If it is omitted, the destinations are looked up on disk.
    """
    routes = materialize(build_ingest_routes(read_headers(inbox)))
    deduplicated_routes = deduplicate_ingest_routes(routes).select("src", "dest")
    existing_files = (
        find_existing_destinations(routes, download_root) if index is None else index
    )
    return save(
        build_ingest_manifest(
            routes,
            copy_files(deduplicated_routes, inbox, download_root),
            existing_files,
        ),
        manifest_path,
    )


def transfer_series(
    catalog: Catalog,
    attempts: DataFrame,
    inbox: DataFrame,
    download_root: str,
    reports: str,
    now: datetime,
    max_retries: int = status.MAX_RETRIES,
    include_stalled: bool = False,
    since_requeue: bool = False,
) -> DataFrame:
    """Store the images received for pending series, then update their download status.

    The catalog is written last, so an interrupted run leaves its series pending and none is marked complete
    before its images are stored. For the same reason, open a live attempt log before listing a live inbox.

    `include_stalled` also processes series that an earlier run left in progress. `since_requeue` ignores
    attempts made before a series was requeued, so a stale success cannot mark it complete again.
    Writes `worklist`, `refused_files` and `transfers` under `reports`, and returns `transfers`.
    """
    patients, studies, series = catalog.read()
    pending = save(
        worklist.build_download_worklist(patients, studies, series, include_stalled),
        f"{reports}/worklist",
    )

    routes = materialize(build_ingest_routes(read_headers(inbox)))
    routes = flag_members(
        routes, "seriesinstanceuid", pending.select("seriesinstanceuid"), "wanted"
    )
    copy_results = copy_files(
        deduplicate_ingest_routes(routes.filter("wanted")), inbox, download_root
    )
    save(_find_rejected_files(routes, copy_results), f"{reports}/refused_files")

    if since_requeue:
        attempts = status.since_requeue(attempts, catalog.requeues.read())
    outcomes = status.compute_transfer_outcomes(attempts, max_retries)
    transfers = save(
        _build_transfer_report(pending, series, outcomes, copy_results),
        f"{reports}/transfers",
    )
    status_updates = transfers.select(
        "seriesinstanceuid", F.col("download_status").alias("status")
    ).filter("status != ''")
    catalog.series.replace(status.apply_statuses(series, status_updates, now))
    return transfers


def _find_rejected_files(routes: DataFrame, copy_results: DataFrame) -> DataFrame:
    masked_routes = routes.withColumn("dest", F.when(F.col("wanted"), F.col("dest")))
    checked_routes = reject_blocked_routes(
        masked_routes.join(copy_results.select("dest", "dest_md5"), "dest", "left"),
        "reason",
    )
    return checked_routes.filter(F.col("dest").isNull()).select(
        "src",
        "seriesinstanceuid",
        F.coalesce("reason", F.lit("not_pending")).alias("reason"),
    )


def _build_transfer_report(
    pending: DataFrame, series: DataFrame, outcomes: DataFrame, copy_results: DataFrame
) -> DataFrame:
    storage_totals = copy_results.groupBy("seriesinstanceuid").agg(
        F.count("n_bytes").alias("files_stored"), F.sum("n_bytes").alias("bytes_stored")
    )
    new_status = F.when(F.col("status") != PENDING, F.col("status")).otherwise(
        F.col("download_status")
    )
    old_statuses = series.select("seriesinstanceuid", "download_status")
    return (
        pending.join(old_statuses, "seriesinstanceuid")
        .join(outcomes, "seriesinstanceuid", "left")
        .join(storage_totals, "seriesinstanceuid", "left")
        .select(
            "seriesinstanceuid",
            "patient_id",
            new_status.alias("download_status"),
            "attempts",
            "exhausted",
            "files_stored",
            "bytes_stored",
        )
        .fillna(
            {"attempts": 0, "exhausted": False, "files_stored": 0, "bytes_stored": 0}
        )
    )


def set_download_status(
    catalog: Catalog, events: DataFrame, now: datetime
) -> DataFrame:
    """Apply worker status events and return the new series table with an `updated` flag."""
    return catalog.series.replace(
        status.set_download_status(catalog.series.read(), events, now)
    )


def requeue_series(
    catalog: Catalog,
    attempts: DataFrame,
    responses: DataFrame,
    report_path: str,
    now: datetime,
) -> DataFrame:
    """Requeue series that stalled, failed or gained images, and report the reason for each."""
    series = catalog.series.read()
    requeued = save(
        worklist.find_series_to_requeue(series, attempts, responses, now), report_path
    )
    catalog.requeues.amend(
        requeued.select(
            "seriesinstanceuid", timestamp_literal(now).alias("requeued_at")
        )
    )
    catalog.series.replace(worklist.reset_to_pending(series, requeued, now))
    return requeued
