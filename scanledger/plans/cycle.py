"""The end-to-end pipeline: runs every batch stage in order for one site."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.functions.numbers import null_to_zero
from scanledger.operators.archives import WRITTEN
from scanledger.operators.keyed import skew_join
from scanledger.operators.progress import is_downloaded
from scanledger.plans.archive import find_patients_to_archive, write_archives
from scanledger.plans.publish import publish_inventory
from scanledger.plans.site import Site
from scanledger.plans.sync import sync_catalog
from scanledger.plans.transfer import transfer_series
from scanledger.plans.validate import validate_slices
from scanledger.schemas import FAILED
from scanledger.scratch import scratch_scope
from scanledger.sources.locations import Location
from scanledger.sources.tables import Table


def full_cycle(
    site: Site,
    responses: DataFrame,
    attempts: DataFrame,
    inbox: DataFrame,
    now: datetime,
    include_stalled: bool = False,
    since_requeue: bool = False,
) -> DataFrame:
    """Sync, transfer, validate, archive and publish. Returns each patient's resulting state.

    `now` identifies the run. Rerunning with the same value resumes from the first unfinished stage.
    The run's reports are written to `<state>/runs/<now>`.
    """
    catalog, spark = site.catalog, site.catalog.spark
    run_folder = f"{site.state}/runs/{now:%Y-%m-%d_%H-%M-%S}"
    due_table = Table(spark, f"{run_folder}/archives_due")
    manifest_table = Table(spark, f"{run_folder}/archive_manifest")

    def run_transfer() -> None:
        options = {"include_stalled": include_stalled, "since_requeue": since_requeue}
        transfer_series(
            catalog, attempts, inbox, site.downloads.root, run_folder, now, **options
        )

    def run_archive() -> None:
        # Save the list so a restart does not treat zips from this run as pre-existing and omit them from the manifest.
        if not due_table.is_written():
            due_table.replace(
                find_patients_to_archive(
                    catalog, site.archives, site.shipped, site.delimiter
                )
            )
        manifest_table.replace(
            write_archives(due_table.read(), site.downloads, site.archives)
        )

    stages: dict[str, Callable[[], object]] = {
        "sync": lambda: sync_catalog(
            catalog, responses, site.cohort, f"{run_folder}/staged_studies", now
        ),
        "transfer": run_transfer,
        "validate": lambda: validate_slices(catalog, site.downloads, run_folder, now),
        "archive": run_archive,
        "publish": lambda: publish_inventory(catalog, site.inventory, now),
    }
    for name, stage in stages.items():
        marker = Location(spark, f"{run_folder}/{name}.done")
        if not marker.exists():
            with scratch_scope(spark):
                stage()
            marker.touch()
    return _summarize_patient_states(*catalog.read(), manifest_table.read())


def _summarize_patient_states(
    patients: DataFrame, studies: DataFrame, series: DataFrame, manifest: DataFrame
) -> DataFrame:
    count_exprs = {
        "total_series": F.count("*"),
        "series_downloaded": F.count_if(is_downloaded()),
        "series_failed": F.count_if(F.col("validation") == FAILED),
    }
    counts_by_study_id = series.groupBy("studyid").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    counts_by_patient = (
        skew_join(studies, counts_by_study_id, "studyid")
        .groupBy("patient_id")
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            F.sum(F.coalesce("total_series", F.lit(1))).alias("rows"),
        )
    )
    written_archives = manifest.filter(F.col("outcome") == WRITTEN).select(
        "patient_id", "archive_name", "n_files"
    )
    return (
        patients.join(counts_by_patient, "patient_id", "left")
        .join(written_archives, "patient_id", "left")
        .select(
            "patient_id",
            *[null_to_zero(name).alias(name) for name in count_exprs],
            "archive_name",
            F.col("n_files").alias("archived_files"),
            F.coalesce("rows", F.lit(1)).alias("inventory_rows"),
        )
    )
