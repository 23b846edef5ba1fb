"""Queries for patient archives and the pipelines that produce them."""

from pyspark.sql import DataFrame, SparkSession

from scanledger.functions import names
from scanledger.operators import archives
from scanledger.operators.progress import compute_download_progress
from scanledger.plans import archive, cycle
from scanledger.plans.site import Site
from scanledger.queries.export import AS_OF, Export
from scanledger.sources.catalog import COMPLETE_VIEW, register_views
from scanledger.sources.downloads import DownloadTree
from scanledger.streaming.assembly_line import StreamingPipeline, Feeds


def archive_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's expected archive name, based on their current series count."""
    progress = compute_download_progress(*Export(spark, data_dir).hierarchy())
    name_col = names.archive_name("patient_id", "total_series")
    return progress.select("patient_id", "total_series", name_col.alias("archive_name"))


def archive_source_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the source patient directory from each file name in the archive directory."""
    archive_files = Export(spark, data_dir)["archive_files"]
    return archive_files.select(
        "file_name", names.archive_source_dir("file_name").alias("source_dir")
    )


def archives_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which complete patients still need an archive. All are offered as `patients_with_complete_downloads`."""
    export = Export(spark, data_dir)
    return archives.archives_due(
        register_views(*export.hierarchy())[COMPLETE_VIEW], export["archive_files"]
    )


def archive_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pending ZIP archives and their manifest."""
    export = Export(spark, data_dir)
    archive_dir = export.output("archives")
    manifest_path = export.output("manifest")
    downloads = DownloadTree(index=export["stored_files"])
    return archive.archive_patients(
        export.catalog(), downloads, archive_dir, manifest_path, export["archive_files"]
    )


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify ZIP archives as current, superseded, stale or unmatched."""
    export = Export(spark, data_dir)
    return archives.archive_audit(
        export["archive_files"], export["patients"], export["stored_files"]
    )


def full_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages in order, from responses and raw images to archives and inventory. Returns one row per patient."""
    export = Export(spark, data_dir)
    inputs = export["responses"], export["transfer_attempts"], export["inbox_files"]
    return cycle.full_cycle(_build_site(export), *inputs, now=AS_OF)


def concurrent_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run catalog sync, transfer and archiving concurrently. Returns one row per patient with series."""
    export = Export(spark, data_dir)
    input_streams = Feeds(
        export.stream("responses"),
        export.stream("status_events"),
        export.stream("inbox_files"),
    )
    return StreamingPipeline(
        _build_site(export), input_streams, clock=lambda: AS_OF
    ).run()


def _build_site(export: Export) -> Site:
    """Build a site in the workspace, seeded with the export's catalog, stored files and archives."""
    return Site(
        catalog=export.catalog(),
        cohort=export.cohort(),
        downloads=DownloadTree(export.output("downloads"), export["stored_files"]),
        archives=export.output("archives"),
        inventory=export.output("inventory"),
        state=export.output("state"),
        shipped=export["archive_files"],
    )
