"""The archive job: writes one versioned zip for each fully downloaded patient."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.functions.names import DELIMITER, archive_name
from scanledger.operators import archives
from scanledger.operators.keyed import union_by_name
from scanledger.scratch import materialize
from scanledger.sources.catalog import COMPLETE_VIEW, Catalog
from scanledger.sources.downloads import DownloadTree
from scanledger.sources.tables import save
from scanledger.sources.zips import list_archives, write_zips


def archive_patients(
    catalog: Catalog,
    downloads: DownloadTree,
    archive_folder: str,
    manifest_path: str,
    shipped: DataFrame | None = None,
    delimiter: str = DELIMITER,
) -> DataFrame:
    """Zip the folder of each fully downloaded patient who has no valid archive for their series count.

    Older versions are retained. Returns the manifest, which has one row per patient due for archiving.
    """
    due_patients = find_patients_to_archive(catalog, archive_folder, shipped, delimiter)
    return save(write_archives(due_patients, downloads, archive_folder), manifest_path)


def list_existing_archives(
    spark: SparkSession,
    archive_folder: str,
    shipped: DataFrame | None = None,
    archive_names: DataFrame | None = None,
) -> DataFrame:
    """List the zips in the folder that match `archive_names`, plus the `shipped` zips stored elsewhere."""
    folder_archives = list_archives(spark, archive_folder, archive_names)
    return (
        folder_archives if shipped is None else union_by_name(folder_archives, shipped)
    )


def find_patients_to_archive(
    catalog: Catalog,
    archive_folder: str,
    shipped: DataFrame | None = None,
    delimiter: str = DELIMITER,
) -> DataFrame:
    """Return fully downloaded patients who have no valid zip for their series count, with the target archive name."""
    complete_patients = catalog.scan(COMPLETE_VIEW)
    archive_names = complete_patients.select(
        archive_name("patient_id", "total_series", delimiter)
    )
    existing_archives = list_existing_archives(
        catalog.spark, archive_folder, shipped, archive_names
    )
    return (
        archives.archives_due(complete_patients, existing_archives, delimiter)
        .filter("due")
        .drop("state", "due")
    )


def write_archives(
    due_patients: DataFrame, downloads: DownloadTree, archive_folder: str
) -> DataFrame:
    """Write a zip for each of `due_patients` and return a manifest with each zip's `outcome` and contents."""
    files = downloads.files_below(due_patients.select("patient_id"))
    archive_tasks = materialize(archives.archive_orders(due_patients, files))
    archives_to_write = archive_tasks.filter(
        F.col("outcome") == archives.WRITTEN
    ).select("patient_id", "archive_name")
    zips = write_zips(
        archives_to_write,
        archives.files_of_patients(files, archives_to_write),
        archive_folder,
    )
    return archives.archive_manifest(archive_tasks, zips)
