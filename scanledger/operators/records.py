"""Typed patient, study and series records from the remote archive's responses."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanledger.functions.tags import combine_date_time, concat_date_time, get_tag_value
from scanledger.functions.text import (
    blank_to_null,
    is_not_blank,
    concat_matching_labels,
)
from scanledger.operators.keyed import skew_join
from scanledger.schemas import PATIENT, SERIES, STUDY


class Tag(NamedTuple):
    """A column's source tag (a DICOM keyword or eight hex digits) and the data type to parse it as."""

    key: str
    dtype: str = "string"


TagMap = Mapping[str, Tag]

# DICOM query statuses: the two that carry a match, and the one that closes a request successfully.
MATCH_STATUSES = (0xFF00, 0xFF01)
SUCCESS_STATUS = 0x0000

KEY_TAGS = {
    PATIENT: "PatientID",
    STUDY: "StudyInstanceUID",
    SERIES: "SeriesInstanceUID",
}
KEY_COLUMNS = {
    PATIENT: "patient_id",
    STUDY: "studyinstanceuid",
    SERIES: "seriesinstanceuid",
}

# The standard attributes of a series.
SERIES_TAGS: TagMap = {
    "seriesnumber": Tag("SeriesNumber", "int"),
    "modality": Tag("Modality"),
    "institutionname": Tag("InstitutionName"),
    "institutionaldepartmentname": Tag("InstitutionalDepartmentName"),
    "seriesdescription": Tag("SeriesDescription"),
    "bodypartexamined": Tag("BodyPartExamined"),
    "numberofimages": Tag("NumberOfSeriesRelatedInstances", "int"),
}

# The acquisition columns and their tag numbers. Some are vendor-specific private tags, so the map
# is a parameter wherever series are read.
ACQUISITION_TAGS: TagMap = {
    "comments_on_radiation_dose": Tag("00400310"),
    "convolution_kernel": Tag("00181210"),
    "protocol_name": Tag("00181030"),
    "slice_thickness": Tag("00180050", "double"),
    "number_of_slices": Tag("00540081", "int"),
    "spacing_between_slices": Tag("00180088", "double"),
    "kvp": Tag("00180060", "double"),
    "detector_configuration": Tag("00187005"),
    "aice": Tag("10927005"),
    "aidr_3d_estd": Tag("100B7005"),
    "patient_comments": Tag("00104000"),
    "scan_options": Tag("00180022"),
    "vol": Tag("10117005", "binary"),
}


def is_match() -> Column:
    return F.col("status").isin(*MATCH_STATUSES)


def record_key() -> Column:
    """Return the record key for a response's query level, or null if the level is unknown."""
    return F.coalesce(
        *[F.when(F.col("level") == level, tag(key)) for level, key in KEY_TAGS.items()]
    )


def tag(key: str, dtype: str = "string") -> Column:
    """Extract a tag value from a response."""
    return get_tag_value("tags", key, dtype)


def filter_match_responses(responses: DataFrame, level: str | None = None) -> DataFrame:
    """Return the responses that contain a record, optionally filtered to one query level."""
    matches = responses.filter(is_match())
    return matches.filter(F.col("level") == level) if level else matches


def require_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows in which any of the given columns is blank."""
    for column in columns:
        df = df.filter(is_not_blank(column))
    return df


def patient_records(responses: DataFrame) -> DataFrame:
    """Return one record per patient-level match, including duplicates."""
    return filter_match_responses(responses, PATIENT).select(
        "seq",
        tag("PatientID").alias("patient_id"),
        tag("PatientName").alias("patient_name"),
        tag("PatientSex").alias("patient_sex"),
    )


def study_records(responses: DataFrame) -> DataFrame:
    """Return one record per study-level match. The patient ID comes from `query_key`, not a returned tag."""
    date, time = tag("StudyDate"), tag("StudyTime")
    return filter_match_responses(responses, STUDY).select(
        "seq",
        tag("StudyInstanceUID").alias("studyinstanceuid"),
        tag("StudyID").alias("studyid"),
        F.col("query_key").alias("patient_id"),
        combine_date_time(date, time).alias("study_datetime"),
        tag("AccessionNumber").alias("accession_number"),
        concat_date_time(date, time).alias("datetime_text"),
    )


def series_records(
    responses: DataFrame, tag_map: TagMap = ACQUISITION_TAGS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one record per series-level match. The study UID comes from `query_key`.

    `bad_columns` lists the columns that are null because their tag could not be parsed. The columns
    in `keep` are passed through from the responses.
    """
    tags = {**SERIES_TAGS, **tag_map}
    date, time = tag("SeriesDate"), tag("SeriesTime")
    records = filter_match_responses(responses, SERIES).select(
        "tags",
        "seq",
        F.col("query_key").alias("studyinstanceuid"),
        tag("SeriesInstanceUID").alias("seriesinstanceuid"),
        combine_date_time(date, time).alias("series_datetime"),
        *[tag(*source).alias(column) for column, source in tags.items()],
        *keep,
    )
    presence_checks = {
        column: is_not_blank(tag(source.key))
        for column, source in tags.items()
        if source.dtype != "string"
    }
    presence_checks["series_datetime"] = is_not_blank(date) | is_not_blank(time)
    parse_failures = {
        column: F.col(column).isNull() & is_present
        for column, is_present in presence_checks.items()
    }
    return records.withColumn(
        "bad_columns", concat_matching_labels(parse_failures)
    ).drop("tags")


def filter_studies_of_known_patients(
    records: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return the study records that have all required keys and belong to a catalogued patient."""
    valid_records = require_keys(records, "studyid", "patient_id", "studyinstanceuid")
    return valid_records.join(patients, "patient_id", "left_semi").select(
        *records.columns
    )


def build_study_lookup(studies: DataFrame) -> DataFrame:
    """Return one `studyid` per study UID, taking the maximum if a UID is duplicated."""
    return studies.groupBy("studyinstanceuid").agg(F.max("studyid").alias("studyid"))


def attach_study_id(
    records: DataFrame, studies: DataFrame, keep_orphans: bool = False
) -> DataFrame:
    """Return the series records that have a UID and a catalogued study, adding that study's `studyid`.

    With `keep_orphans`, records without a matching study are also retained and flagged `is_orphan`.
    """
    valid_records = require_keys(records, "seriesinstanceuid")
    lookup = build_study_lookup(studies)
    if not keep_orphans:
        return skew_join(valid_records, lookup, "studyinstanceuid", "inner").select(
            *records.columns, "studyid"
        )
    joined = skew_join(
        valid_records, lookup.withColumn("_known", F.lit(True)), "studyinstanceuid"
    )
    return joined.select(
        *records.columns, "studyid", F.col("_known").isNull().alias("is_orphan")
    )


def format_staged_studies(batch: DataFrame) -> DataFrame:
    """Format a batch of study records for CSV export: one row per response, with unparsed timestamps."""
    csv_rows = batch.select(
        "seq",
        F.col("studyid").alias("StudyID"),
        F.col("patient_id").alias("PatientID"),
        F.col("datetime_text").alias("StudyDatetime"),
        F.col("studyinstanceuid").alias("StudyInstanceUID"),
        blank_to_null("accession_number").alias("AccessionNumber"),
    )
    return csv_rows.distinct().drop("seq")
