"""Maintenance jobs for the catalog and the download tree's file index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.operators import integrity
from scanledger.schemas import FILE_INDEX
from scanledger.sources.catalog import Catalog
from scanledger.sources.tables import Table, save
from scanledger.sources.trees import index_tree


def cascade_delete(
    catalog: Catalog, delete_requests: DataFrame, report_path: str
) -> DataFrame:
    """Delete the requested patients and studies with their child records, and report each row's outcome.

    Child tables are written before their parents, so an interrupted run leaves no orphans and a rerun completes it.
    """
    patients, studies, series = integrity.cascade_delete(
        *catalog.read(), delete_requests
    )
    report = save(
        integrity.build_deletion_report(patients, studies, series), report_path
    )
    for table, df in (
        (catalog.series, series),
        (catalog.studies, studies),
        (catalog.patients, patients),
    ):
        table.replace(df.filter(F.col("fate") == integrity.KEPT).drop("fate"))
    return report


def refresh_file_index(spark: SparkSession, root: str, index_path: str) -> DataFrame:
    """Incrementally refresh the file index of `root`, reading only new or modified files."""
    index = Table(spark, index_path, FILE_INDEX)
    return index.replace(index_tree(spark, root, previous=index.read()))
