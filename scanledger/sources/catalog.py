"""Catalog tables (patients, studies and series) and their derived views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.operators.progress import (
    filter_complete_patients,
    compute_download_progress,
)
from scanledger.schemas import TABLES, STRING, TIMESTAMP, struct
from scanledger.sources.tables import Table, get_latest_delta_rows

TABLE_NAMES = ("patients", "studies", "series")
PROGRESS_VIEW = "series_download_status"
COMPLETE_VIEW = "patients_with_complete_downloads"

_STATUS_VERSION_KIND = "status"
_STATUS_CHANGES_SCHEMA = struct(
    seriesinstanceuid=STRING, download_status=STRING, date_modified=TIMESTAMP
)
_REQUEUES_SCHEMA = struct(seriesinstanceuid=STRING, requeued_at=TIMESTAMP)


class SeriesTable(Table):
    """A table that also supports status-only updates, written without reading the table and merged on read."""

    def set_statuses(self, changes: DataFrame) -> None:
        """Update `download_status` and `date_modified` by series UID. Unknown UIDs are ignored, even if added later."""
        self.amend(changes.select(*_STATUS_CHANGES_SCHEMA.names), _STATUS_VERSION_KIND)

    def _rows_of(self, folders: list[str]) -> DataFrame:
        status_folders = [
            folder for folder in folders if folder.endswith(f"-{_STATUS_VERSION_KIND}")
        ]
        series = super()._rows_of(
            [folder for folder in folders if folder not in status_folders]
        )
        if not status_folders:
            return series
        # Full rows also contain these columns, so a later full row overrides an earlier status update.
        deltas = self.spark.read.schema(_STATUS_CHANGES_SCHEMA).parquet(
            *folders[folders.index(status_folders[0]) :]
        )
        latest_changes = get_latest_delta_rows(deltas, self.key).select(
            *self.key, F.struct("*").alias("change")
        )
        change = F.col("change")
        updates = {
            name: F.when(change.isNull(), F.col(name)).otherwise(change[name])
            for name in deltas.columns[1:]
        }
        return (
            series.join(latest_changes, self.key, "left")
            .withColumns(updates)
            .select(*series.columns)
        )


class Catalog:
    """The three catalog tables under `root`, plus a table with the last requeue time of each series.

    `seed` is a folder containing `patients.parquet`, `studies.parquet` and `series.parquet`. The tables use
    that export as their initial data without copying it, which is useful for trial runs. A seeded catalog
    must always be opened with the same seed.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        def build_table(name: str, key: str, table_cls: type[Table] = Table) -> Table:
            return table_cls(
                spark,
                f"{root}/{name}",
                TABLES[name],
                [key],
                f"{seed}/{name}.parquet" if seed else None,
            )

        self.spark = spark
        self.patients = build_table("patients", "patient_id")
        self.studies = build_table("studies", "studyinstanceuid")
        self.series = build_table("series", "seriesinstanceuid", SeriesTable)
        self.requeues = Table(
            spark, f"{root}/requeues", _REQUEUES_SCHEMA, ["seriesinstanceuid"]
        )

    def read(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the current patients, studies and series tables."""
        # A sync writes parents first, so reading children first avoids returning orphaned rows.
        series = self.series.read()
        studies = self.studies.read()
        return self.patients.read(), studies, series

    def scan(self, name: str, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Select `columns` from the named table or view."""
        relations = dict(zip(TABLE_NAMES, self.read()))
        if name not in relations:
            relations |= build_views(**relations)
        if name not in relations:
            raise ValueError(f"{name!r} is not one of {', '.join(relations)}")
        return relations[name].select(*columns)


def build_views(
    patients: DataFrame, studies: DataFrame, series: DataFrame
) -> dict[str, DataFrame]:
    """Build the views of per-patient progress and patients with complete downloads, keyed by view name."""
    progress = compute_download_progress(patients, studies, series)
    return {PROGRESS_VIEW: progress, COMPLETE_VIEW: filter_complete_patients(progress)}


def register_views(
    patients: DataFrame, studies: DataFrame, series: DataFrame
) -> dict[str, DataFrame]:
    """Register the catalog views as Spark SQL temporary views and return them, keyed by name."""
    views = build_views(patients, studies, series)
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views
