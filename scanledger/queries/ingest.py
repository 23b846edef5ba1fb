"""Queries that ingest remote archive responses into the catalog, as individual steps and as end-to-end jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.functions import tags
from scanledger.operators import cohort, inventory, merge, records
from scanledger.plans import sync
from scanledger.queries.export import AS_OF, Export
from scanledger.schemas import SERIES
from scanledger.sources import csv_files, responses


def scan_patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read patient-level match responses as records."""
    return responses.scan_patient_records(
        spark, Export(spark, data_dir).path("responses")
    )


def scan_study_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read study-level match responses as records, with both parsed and raw times."""
    return responses.scan_study_records(
        spark, Export(spark, data_dir).path("responses")
    )


def scan_series_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read series-level match responses as typed records, listing the fields that failed to parse."""
    return responses.scan_series_records(
        spark, Export(spark, data_dir).path("responses")
    )


def keep_match_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that contain a record, with the record key."""
    matches = records.filter_match_responses(Export(spark, data_dir)["responses"])
    return (
        matches.withColumn("record_key", records.record_key()).drop("tags").distinct()
    )


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study records that have a study ID, patient ID and study UID."""
    return records.require_keys(
        scan_study_records(spark, data_dir), "studyid", "patient_id", "studyinstanceuid"
    )


def tag_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a string, an integer, a decimal and a binary tag from every series-level match."""
    matches = records.filter_match_responses(
        Export(spark, data_dir)["responses"], SERIES
    )
    columns = ("protocol_name", "number_of_slices", "slice_thickness", "vol")
    tag_cols = [
        tags.get_tag_value("tags", *records.ACQUISITION_TAGS[column]).alias(column)
        for column in columns
    ]
    return matches.select("seq", *tag_cols).distinct()


def combine_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw date and time tags of every series-level match with their combined timestamp."""
    matches = records.filter_match_responses(
        Export(spark, data_dir)["responses"], SERIES
    )
    raw_tags = matches.select(
        "seq",
        records.tag("SeriesDate").alias("date"),
        records.tag("SeriesTime").alias("time"),
    )
    return raw_tags.distinct().withColumn(
        "series_datetime", tags.combine_date_time("date", "time")
    )


def cohort_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient records whose ID is in the cohort."""
    return _build_patient_batch(Export(spark, data_dir)).distinct()


def cohort_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cohort inclusion or exclusion reason for each known patient ID."""
    export = Export(spark, data_dir)
    return cohort.build_cohort_screening_report(
        export["responses"], export["patients"], export.cohort()
    )


def studies_of_known_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study records eligible for loading into the catalog."""
    return _build_study_batch(Export(spark, data_dir)).distinct()


def study_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table from each catalogued study UID to its `studyid`."""
    return records.build_study_lookup(Export(spark, data_dir)["studies"])


def attach_study_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series records eligible for loading into the catalog, with the parent study's `studyid`."""
    return _build_series_batch(Export(spark, data_dir)).distinct()


def upsert_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the upserted patients table, with the source response for each change. Nothing is written."""
    export = Export(spark, data_dir)
    return merge.upsert_patients(
        export["patients"], _build_patient_batch(export), AS_OF
    )


def upsert_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the upserted studies table, with the source response for each change. Nothing is written."""
    export = Export(spark, data_dir)
    return merge.upsert_studies(export["studies"], _build_study_batch(export), AS_OF)


def upsert_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the upserted series table, with the source response for each change. Nothing is written."""
    export = Export(spark, data_dir)
    return merge.upsert_series(export["series"], _build_series_batch(export), AS_OF)


def assign_series_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the IDs that would be assigned to incoming series not yet in the catalog."""
    export = Export(spark, data_dir)
    incoming_uids = _build_series_batch(export).select("seriesinstanceuid").distinct()
    return merge.assign_series_ids(
        export["series"],
        incoming_uids.join(export["series"], "seriesinstanceuid", "left_anti"),
    )


def stamp_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the audit timestamps that a sync would set on each series."""
    export = Export(spark, data_dir)
    incoming_uids = (
        _build_series_batch(export)
        .select("seriesinstanceuid", F.lit(True).alias("reported"))
        .distinct()
    )
    joined = export["series"].join(incoming_uids, "seriesinstanceuid", "full")
    action = F.when(F.col("series_id").isNull(), merge.INSERTED).when(
        F.col("reported"), merge.UPDATED
    )
    with_audit_cols = merge.stamp_audit_columns(
        joined.withColumn("action", action.otherwise(merge.KEPT)), AS_OF
    )
    return with_audit_cols.select(
        "seriesinstanceuid", "action", "date_created", "date_modified"
    )


def sync_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cohort's patients into the patients table."""
    export = Export(spark, data_dir)
    return sync.sync_patients(
        export.catalog(), _read_responses(export), export.cohort(), AS_OF
    ).drop("seq")


def sync_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the studies of catalogued patients into the studies table, keeping a CSV dump of the batch."""
    export = Export(spark, data_dir)
    return sync.sync_studies(
        export.catalog(),
        _read_responses(export),
        export.output("staged_studies"),
        AS_OF,
    ).drop("seq")


def sync_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the series of catalogued studies into the series table, preserving IDs and download state."""
    export = Export(spark, data_dir)
    return sync.sync_series(export.catalog(), _read_responses(export), AS_OF).drop(
        "seq"
    )


def sync_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full catalog sync from responses landed as JSON Lines. Returns one row per record of the new catalog."""
    export = Export(spark, data_dir)
    responses.write_response_lines(export["responses"], export.output("landed"))
    landed_responses = responses.read_responses(spark, export.output("landed"), "json")
    tables = sync.sync_catalog(
        export.catalog(),
        landed_responses,
        export.cohort(),
        export.output("staged_studies"),
        AS_OF,
    )
    return inventory.catalog_outline(
        *tables, "studyid", "numberofimages", "download_status", "action"
    )


def stage_studies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the incoming study batch as CSV and read it back with all IDs preserved."""
    return csv_files.scan_studies_csv(spark, _dump_studies(Export(spark, data_dir)))


def study_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each study ID in the incoming study batch."""
    return inventory.study_id_counts(
        records.format_staged_studies(_build_study_batch(Export(spark, data_dir)))
    )


def rank_study_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the incoming study IDs by descending frequency."""
    return inventory.rank_study_counts(study_id_counts(spark, data_dir))


def write_study_counts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranked study ID counts as a CSV report and read it back."""
    path = Export(spark, data_dir).output("study_counts")
    return csv_files.write_study_counts_csv(rank_study_counts(spark, data_dir), path)


def diagnose_study_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the study batch as CSV and report the study ID counts in that file, most frequent first."""
    export = Export(spark, data_dir)
    return sync.diagnose_study_ids(
        spark, _dump_studies(export), export.output("study_counts")
    )


def _read_responses(export: Export) -> DataFrame:
    return responses.read_responses(export.spark, export.path("responses"))


def _build_patient_batch(export: Export) -> DataFrame:
    return cohort.filter_to_cohort(
        records.patient_records(_read_responses(export)), export.cohort()
    )


def _build_study_batch(export: Export) -> DataFrame:
    return records.filter_studies_of_known_patients(
        records.study_records(_read_responses(export)), export["patients"]
    )


def _build_series_batch(export: Export) -> DataFrame:
    return records.attach_study_id(
        records.series_records(_read_responses(export)), export["studies"]
    )


def _dump_studies(export: Export) -> str:
    path = export.output("staged_studies")
    csv_files.write_studies_csv(
        records.format_staged_studies(_build_study_batch(export)), path
    )
    return path
