"""Audits of a catalog sync: records that are rejected, overwritten or missing from the source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanledger.functions.numbers import null_to_zero
from scanledger.functions.text import is_blank, concat_matching_labels
from scanledger.operators.cohort import Cohort, filter_to_cohort, with_cohort_decision
from scanledger.operators.keyed import (
    flag_members,
    latest_per_key,
    skew_join,
    union_by_name,
)
from scanledger.operators.ordered import (
    running_count_before,
    running_max_before,
    running_min_after,
    running_sum_after,
    with_running_aggregates,
)
from scanledger.operators.records import (
    KEY_COLUMNS,
    SUCCESS_STATUS,
    filter_match_responses,
    patient_records,
    record_key,
    require_keys,
    series_records,
    filter_studies_of_known_patients,
    study_records,
    tag,
)
from scanledger.schemas import PATIENT, SERIES, STUDY
from scanledger.scratch import materialize


def find_rejected_responses(
    responses: DataFrame, patients: DataFrame, studies: DataFrame, cohort: Cohort
) -> DataFrame:
    """Return the deduplicated match responses that a sync would reject, with their `record_key` and `reason`."""
    accepted_patients = union_by_name(
        patients, filter_to_cohort(patient_records(responses), cohort)
    ).select("patient_id")
    accepted_patients = materialize(
        require_keys(accepted_patients, "patient_id").distinct()
    )
    accepted_studies = union_by_name(
        studies,
        filter_studies_of_known_patients(study_records(responses), accepted_patients),
    )

    def get_matches(level: str) -> DataFrame:
        return filter_match_responses(responses, level).withColumn(
            "record_key", record_key()
        )

    def with_reason(df: DataFrame, reason: Column) -> DataFrame:
        reason = F.when(is_blank("record_key"), "missing_key").otherwise(reason)
        return df.select(*responses.columns, "record_key", reason.alias("reason"))

    is_orphan = ~F.col("has_parent")
    checked_responses = union_by_name(
        with_reason(
            with_cohort_decision(
                get_matches(PATIENT).withColumn("patient_id", F.col("record_key")),
                cohort,
            ),
            F.when(~F.col("in_cohort"), "outside_cohort"),
        ),
        with_reason(
            flag_members(
                get_matches(STUDY), "query_key", accepted_patients, "has_parent"
            ),
            F.when(is_blank(tag("StudyID")), "missing_study_id").when(
                is_orphan, "unknown_patient"
            ),
        ),
        with_reason(
            flag_members(
                get_matches(SERIES),
                "query_key",
                accepted_studies.select("studyinstanceuid"),
                "has_parent",
            ),
            F.when(is_orphan, "unknown_study"),
        ),
    )
    return checked_responses.filter(F.col("reason").isNotNull()).dropDuplicates(["seq"])


def preview_catalog_changes(
    responses: DataFrame, patients: DataFrame, studies: DataFrame, series: DataFrame
) -> DataFrame:
    """Return the catalog records that differ from their latest match response, with the changed columns."""
    return union_by_name(
        _diff_records(PATIENT, patients, patient_records(responses)),
        _diff_records(STUDY, studies, study_records(responses)),
        _diff_records(SERIES, series, series_records(responses)),
    )


def _diff_records(level: str, existing: DataFrame, incoming: DataFrame) -> DataFrame:
    key = KEY_COLUMNS[level]
    compared_columns = [
        name for name in incoming.columns if name in existing.columns and name != key
    ]
    latest_records = latest_per_key(
        incoming.select(key, "seq", F.struct(*compared_columns).alias("new")), [key]
    )
    changed_flags = {
        name: ~F.col(name).eqNullSafe(F.col("new")[name]) for name in compared_columns
    }
    nulled_flags = [
        (F.col(name).isNotNull() & F.col("new")[name].isNull()).cast("int")
        for name in compared_columns
    ]
    changed_records = existing.join(latest_records, key).filter(
        F.struct(*compared_columns) != F.col("new")
    )
    return changed_records.select(
        F.lit(level).alias("level"),
        F.col(key).alias("record_key"),
        "seq",
        concat_matching_labels(changed_flags).alias("changed_columns"),
        sum(nulled_flags).alias("n_erased"),
    )


def build_series_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each series' description and image count across sync runs."""
    observations = filter_match_responses(responses, SERIES).select(
        tag("SeriesInstanceUID").alias("seriesinstanceuid"),
        "seq",
        "received_at",
        F.struct(
            tag("SeriesDescription").alias("seriesdescription"),
            tag("NumberOfSeriesRelatedInstances", "int").alias("numberofimages"),
        ).alias("state"),
    )
    with_previous = with_running_aggregates(
        require_keys(observations, "seriesinstanceuid").distinct(),
        ["seriesinstanceuid"],
        ["seq"],
        previous=running_max_before(F.struct("seq", "state")),
        later_sightings=running_sum_after(F.lit(1)),
    )
    version_starts = with_previous.filter(
        ~F.col("state").eqNullSafe(F.col("previous.state"))
    ).drop("previous")
    versions = with_running_aggregates(
        version_starts.withColumn("remaining", F.col("later_sightings") + 1),
        ["seriesinstanceuid"],
        ["seq"],
        earlier_versions=running_count_before(),
        next=running_min_after(F.struct("seq", "received_at", "remaining")),
    )
    return versions.select(
        "seriesinstanceuid",
        (F.col("earlier_versions") + 1).cast("int").alias("version"),
        "state.*",
        F.col("seq").alias("first_seq"),
        F.col("received_at").alias("valid_from"),
        F.col("next.received_at").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
        (F.col("remaining") - null_to_zero("next.remaining")).alias("sightings"),
    )


def find_missing_source_records(
    responses: DataFrame, studies: DataFrame, series: DataFrame
) -> DataFrame:
    """Find catalog studies and series that the last successful request for their parent did not return."""
    catalog_records = union_by_name(
        _select_level_records(
            STUDY, studies, record_key="studyinstanceuid", parent_key="patient_id"
        ),
        _select_level_records(
            SERIES,
            series,
            record_key="seriesinstanceuid",
            parent_key="studyinstanceuid",
        ),
    )
    child_responses = responses.filter(
        F.col("level").isin(STUDY, SERIES)
    ).withColumnRenamed("query_key", "parent_key")
    last_success = (
        child_responses.filter(F.col("status") == SUCCESS_STATUS)
        .groupBy("level", "parent_key")
        .agg(F.max("run_id").alias("run_id"))
    )
    queried_records = materialize(
        skew_join(catalog_records, last_success, ["level", "parent_key"], "inner")
    )

    join_keys = ["level", "record_key"]
    request_key = F.struct("parent_key", "run_id")
    source_records = filter_match_responses(child_responses).select(
        "level", record_key().alias("record_key"), request_key.alias("listed_in")
    )
    source_presence = (
        skew_join(source_records, queried_records, join_keys, "inner")
        .groupBy(*join_keys)
        .agg(
            F.max("listed_in.run_id").alias("last_seen_run"),
            F.bool_or(F.col("listed_in") == request_key).alias("listed"),
        )
    )
    return (
        queried_records.join(source_presence, join_keys, "left")
        .filter(~F.col("listed").eqNullSafe(True))
        .select(*join_keys, "parent_key", "run_id", "last_seen_run")
    )


def _select_level_records(level: str, df: DataFrame, **columns: str) -> DataFrame:
    return df.select(
        F.lit(level).alias("level"),
        *[F.col(source).alias(name) for name, source in columns.items()]
    )
