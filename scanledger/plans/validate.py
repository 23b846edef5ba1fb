"""Validation jobs: compare expected and stored slice counts, and write the results to the catalog."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.functions.paths import download_folder
from scanledger.operators import validation
from scanledger.operators.files import STATE_WHOLE, classify_pixel_data
from scanledger.operators.merge import update_rows
from scanledger.operators.placement import (
    build_ingest_routes,
    deduplicate_ingest_routes,
)
from scanledger.operators.progress import STUDY_KEY
from scanledger.scratch import materialize
from scanledger.sources.catalog import Catalog
from scanledger.sources.csv_files import CsvReport
from scanledger.sources.dicom import COMPRESSED_SYNTAXES, UNCOMPRESSED_SYNTAXES
from scanledger.sources.downloads import DownloadTree
from scanledger.sources.listing import list_inbox
from scanledger.sources.tables import save
from scanledger.sources.trees import (
    copy_files,
    index_tree,
    read_headers,
    read_pixel_extents,
)


def validate_slices(
    catalog: Catalog,
    downloads: DownloadTree,
    reports_dir: str,
    now: datetime,
    study_key: str = STUDY_KEY,
) -> DataFrame:
    """Validate newly downloaded series by folder and return the series table with an `updated` flag.

    Writes `missing_slices` and `without_verdict` under `reports_dir` before updating the catalog, because a
    series with a verdict is not revalidated. A run with no verdicts preserves the previous `missing_slices`.
    """
    patients, studies, series = catalog.read()
    expected_counts = validation.count_expected_slices(
        patients, studies, series, study_key
    )
    index = downloads.headers_in(
        expected_counts.select(download_folder("patient_id", "seriesdescription"))
    )
    verdicts = materialize(validation.compute_folder_verdicts(expected_counts, index))
    is_unresolved = F.col("verdict").isNull()
    has_verdicts = not verdicts.filter(~is_unresolved).isEmpty()

    CsvReport(catalog.spark, f"{reports_dir}/without_verdict").replace(
        verdicts.filter(is_unresolved).drop("verdict")
    )
    missing_slices_report = CsvReport(catalog.spark, f"{reports_dir}/missing_slices")
    if has_verdicts or not missing_slices_report.is_written():
        missing_slices_report.replace(validation.build_missing_slices_report(verdicts))

    updated_series = validation.set_validation_status(
        series, studies, verdicts, now, study_key
    )
    return catalog.series.replace(updated_series) if has_verdicts else updated_series


def validate_by_series(
    catalog: Catalog, index: DataFrame, report_path: str, now: datetime
) -> DataFrame:
    """Validate newly downloaded series by series UID and return the verdicts."""
    series = catalog.series.read()
    verdicts = save(validation.compute_series_verdicts(series, index), report_path)
    validation_updates = verdicts.filter(F.col("validation").isNotNull()).select(
        "seriesinstanceuid", "validation"
    )
    catalog.series.replace(
        update_rows(series, validation_updates, "seriesinstanceuid", now)
    )
    return verdicts


def validate_received_tree(
    series: DataFrame, attempts: DataFrame, inbox: DataFrame, root: str
) -> DataFrame:
    """Store the received images under `root`, then validate finished transfers against the files on disk."""
    routes = materialize(build_ingest_routes(read_headers(inbox)))
    copy_files(deduplicate_ingest_routes(routes).select("src", "dest"), inbox, root)
    return validation.compute_transfer_verdicts(
        series, attempts, index_tree(series.sparkSession, root)
    )


def check_pixel_data(
    spark: SparkSession,
    root: str,
    report_path: str,
    syntaxes: Collection[str] = UNCOMPRESSED_SYNTAXES + COMPRESSED_SYNTAXES,
) -> DataFrame:
    """Return the pixel data state of every file under `root`, and write a report of those that are not intact.

    Slice validation only reads headers, so it passes images whose pixel data is missing, truncated or undersized.
    """
    pixel_states = materialize(
        classify_pixel_data(
            read_pixel_extents(list_inbox(spark, root), syntaxes), UNCOMPRESSED_SYNTAXES
        )
    )
    save(pixel_states.filter(F.col("state") != STATE_WHOLE), report_path)
    return pixel_states
