"""The catalog sync job: upserts the remote archive's responses into patients, studies and series."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scanledger.operators.cohort import Cohort, filter_to_cohort
from scanledger.operators.inventory import rank_study_counts, study_id_counts
from scanledger.operators.merge import upsert_patients, upsert_series, upsert_studies
from scanledger.operators.records import (
    ACQUISITION_TAGS,
    TagMap,
    attach_study_id,
    patient_records,
    series_records,
    format_staged_studies,
    filter_studies_of_known_patients,
    study_records,
)
from scanledger.scratch import materialize
from scanledger.sources.catalog import Catalog
from scanledger.sources.csv_files import (
    scan_studies_csv,
    write_studies_csv,
    write_study_counts_csv,
)

log = logging.getLogger(__name__)


def sync_patients(
    catalog: Catalog, responses: DataFrame, cohort: Cohort, now: datetime
) -> DataFrame:
    """Upsert the reported cohort members. Returns the new table with each row's `action`."""
    batch = filter_to_cohort(patient_records(responses), cohort)
    return catalog.patients.replace(
        upsert_patients(catalog.patients.read(), batch, now)
    )


def sync_studies(
    catalog: Catalog, responses: DataFrame, dump_path: str, now: datetime
) -> DataFrame:
    """Upsert the studies of catalogued patients, after dumping the batch as CSV for debugging."""
    batch = materialize(
        filter_studies_of_known_patients(
            study_records(responses), catalog.patients.read()
        )
    )
    write_studies_csv(format_staged_studies(batch), dump_path)
    return catalog.studies.replace(upsert_studies(catalog.studies.read(), batch, now))


def sync_series(
    catalog: Catalog,
    responses: DataFrame,
    now: datetime,
    tag_map: TagMap = ACQUISITION_TAGS,
) -> DataFrame:
    """Upsert the series of catalogued studies. Acquisition columns not in `tag_map` are left unchanged."""
    for column, tag in tag_map.items():
        if (
            column not in ACQUISITION_TAGS
            or tag.dtype != ACQUISITION_TAGS[column].dtype
        ):
            raise ValueError(
                f"the series table has no acquisition column {column} of type {tag.dtype}"
            )
    batch = attach_study_id(series_records(responses, tag_map), catalog.studies.read())
    return catalog.series.replace(upsert_series(catalog.series.read(), batch, now))


def sync_catalog(
    catalog: Catalog,
    responses: DataFrame,
    cohort: Cohort,
    dump_path: str,
    now: datetime,
    tag_map: TagMap = ACQUISITION_TAGS,
) -> list[DataFrame]:
    """Sync patients, studies, then series, so that a new patient's child records load in the same run.

    A level that fails keeps its previous table and does not stop the next. The failures are raised
    together at the end.
    """
    sync_steps = {
        "patients": lambda: sync_patients(catalog, responses, cohort, now),
        "studies": lambda: sync_studies(catalog, responses, dump_path, now),
        "series": lambda: sync_series(catalog, responses, now, tag_map),
    }
    tables, failures = [], {}
    for name, sync in sync_steps.items():
        try:
            tables.append(sync())
        except Exception as exc:
            log.error("syncing %s failed with %s", name, type(exc).__name__)
            failures[name] = exc
    if failures:
        raise ExceptionGroup(
            f"could not sync {', '.join(failures)}", list(failures.values())
        )
    return tables


def diagnose_study_ids(
    spark: SparkSession, dump_path: str, counts_path: str
) -> DataFrame:
    """Count the study IDs in a staged dump and write the counts as CSV, most frequent first."""
    ranked_counts = rank_study_counts(
        study_id_counts(scan_studies_csv(spark, dump_path))
    )
    write_study_counts_csv(ranked_counts, counts_path)
    return ranked_counts
