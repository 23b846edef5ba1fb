"""The catalog's unique key, foreign key and length constraints. Jobs enforce them because Parquet does not."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.functions.numbers import null_to_zero
from scanledger.functions.text import blank_to_null
from scanledger.operators.keyed import (
    flag_members,
    latest_per_key,
    skew_join,
    union_by_name,
)
from scanledger.operators.records import (
    patient_records,
    require_keys,
    series_records,
    study_records,
)
from scanledger.schemas import PATIENT, STUDY
from scanledger.scratch import materialize

REQUESTED = "requested"
CASCADED = "cascaded"
KEPT = "kept"


class TableConstraints(NamedTuple):
    """A table's constraints. Each of `keys` is unique and non-null; the first identifies a record in reports."""

    keys: tuple[str, ...]
    parents: tuple[str, ...]
    max_lengths: dict[str, int]


# The constraints of the catalog's relational schema; lengths are in characters.
TABLE_CONSTRAINTS = {
    "patients": TableConstraints(keys=("patient_id",), parents=(), max_lengths={}),
    "studies": TableConstraints(
        keys=("studyinstanceuid", "studyid"),
        parents=("patient_id",),
        max_lengths={
            "studyid": 64,
            "patient_id": 64,
            "studyinstanceuid": 64,
            "accession_number": 64,
        },
    ),
    "series": TableConstraints(
        keys=("seriesinstanceuid", "series_id"),
        parents=("studyid", "studyinstanceuid"),
        max_lengths={
            "studyid": 64,
            "seriesinstanceuid": 64,
            "modality": 16,
            "institutionname": 255,
            "institutionaldepartmentname": 255,
            "seriesdescription": 255,
            "bodypartexamined": 64,
            "download_status": 16,
        },
    ),
}


def check_constraints(
    patients: DataFrame,
    studies: DataFrame,
    series: DataFrame,
    responses: DataFrame | None = None,
) -> DataFrame:
    """Return all violations of `TABLE_CONSTRAINTS`, one row per record, rule and column.

    If `responses` is given, records not yet in the catalog are checked as if they had been inserted, and
    are flagged as `waiting`.
    """
    levels = zip(
        TABLE_CONSTRAINTS.items(),
        (patients, studies, series),
        (patient_records, study_records, series_records),
    )
    parent_df, violations = None, []
    for (name, constraints), table, extract_records in levels:
        df = table.withColumn("waiting", F.lit(False))
        if responses is not None:
            df = union_by_name(
                df, _get_pending_records(table, extract_records(responses), constraints)
            )
        violations.append(_find_violations(name, df, constraints, parent_df))
        parent_df = df
    return union_by_name(*violations)


def _get_pending_records(
    table: DataFrame, records: DataFrame, constraints: TableConstraints
) -> DataFrame:
    key = constraints.keys[0]
    constrained_cols = [
        name
        for name in records.columns
        if name in {*constraints.keys, *constraints.parents, *constraints.max_lengths}
    ]
    new_records = skew_join(
        require_keys(records.select("seq", *constrained_cols), key),
        table,
        key,
        "left_anti",
    )
    return materialize(latest_per_key(new_records, [key])).withColumn(
        "waiting", F.lit(True)
    )


def _find_violations(
    table_name: str,
    df: DataFrame,
    constraints: TableConstraints,
    parent_df: DataFrame | None,
) -> DataFrame:
    violation_conditions = {
        ("too_long", column): F.length(column) > limit
        for column, limit in constraints.max_lengths.items()
    }
    flagged = df
    for column in constraints.keys:
        duplicate_keys = (
            df.groupBy(column).count().filter(F.col("count") > 1).select(column)
        )
        flagged = flag_members(flagged, column, duplicate_keys, f"{column}_repeats")
        violation_conditions["duplicate_key", column] = F.col(f"{column}_repeats")
        assigned_on_insert = F.col("waiting") & F.lit(column == "series_id")
        violation_conditions["null_key", column] = (
            F.col(column).isNull() & ~assigned_on_insert
        )
    for column in constraints.parents:
        flagged = flag_members(
            flagged, column, parent_df.select(column), f"{column}_found"
        )
        violation_conditions["orphan", column] = F.col(column).isNotNull() & ~F.col(
            f"{column}_found"
        )

    check_results = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            condition.alias("broken"),
        )
        for (rule, column), condition in violation_conditions.items()
    ]
    id_cols = [
        F.lit(table_name).alias("table_name"),
        F.col(constraints.keys[0]).alias("record_key"),
    ]
    return (
        flagged.select(*id_cols, F.inline(F.array(*check_results)), "waiting")
        .filter("broken")
        .drop("broken")
    )


def cascade_delete(
    patients: DataFrame,
    studies: DataFrame,
    series: DataFrame,
    delete_requests: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the three tables with each row's deletion status in `fate`: 'requested', 'cascaded' or 'kept'.

    Deletion cascades to a series when the study referenced by its study UID is deleted, or when all
    studies with its `studyid` are deleted.
    """

    def get_target_keys(level: str) -> DataFrame:
        return delete_requests.filter(F.col("level") == level).select("target_key")

    is_requested = F.col("_named")
    is_cascaded = F.col("_inherited")
    is_deleted = F.col("fate") != KEPT

    marked_patients = flag_members(
        patients, "patient_id", get_target_keys(PATIENT), "_named"
    ).select(
        *patients.columns, F.when(is_requested, REQUESTED).otherwise(KEPT).alias("fate")
    )

    flagged = flag_members(
        studies, "studyinstanceuid", get_target_keys(STUDY), "_named"
    )
    flagged = flag_members(
        flagged,
        "patient_id",
        marked_patients.filter(is_deleted).select("patient_id"),
        "_inherited",
    )
    deletion_status = (
        F.when(is_requested, REQUESTED).when(is_cascaded, CASCADED).otherwise(KEPT)
    )
    marked_studies = materialize(
        flagged.select(*studies.columns, deletion_status.alias("fate"))
    )

    deleted_ids = (
        marked_studies.groupBy("studyid")
        .agg(F.bool_and(is_deleted).alias("lost"))
        .filter("lost")
        .select("studyid")
    )
    deleted_uids = marked_studies.filter(is_deleted).select("studyinstanceuid")
    flagged = flag_members(series, "studyinstanceuid", deleted_uids, "_inherited")
    marked_series = flag_members(flagged, "studyid", deleted_ids, "_unheld").select(
        *series.columns,
        F.when(is_cascaded | F.col("_unheld"), CASCADED).otherwise(KEPT).alias("fate"),
    )
    return marked_patients, marked_studies, marked_series


def build_deletion_report(
    patients: DataFrame, studies: DataFrame, series: DataFrame
) -> DataFrame:
    """Union the deletion statuses from `cascade_delete` into a single report."""
    return union_by_name(
        *[
            table.select(
                F.lit(name).alias("table_name"),
                F.col(constraints.keys[0]).alias("record_key"),
                "fate",
            )
            for (name, constraints), table in zip(
                TABLE_CONSTRAINTS.items(), (patients, studies, series)
            )
        ]
    )


def find_study_id_collisions(
    studies: DataFrame, responses: DataFrame, series: DataFrame
) -> DataFrame:
    """Return study IDs shared by multiple catalogued or reported studies, with counts of the affected records."""
    study_keys = union_by_name(studies, study_records(responses)).select(
        "studyid", "studyinstanceuid", "patient_id"
    )
    collisions = (
        require_keys(study_keys, "studyid", "studyinstanceuid")
        .groupBy("studyid")
        .agg(
            F.count_distinct("studyinstanceuid").alias("n_studies"),
            F.count_distinct(blank_to_null("patient_id")).alias("n_patients"),
            F.min("studyinstanceuid").alias("first_uid"),
        )
        .filter(F.col("n_studies") > 1)
    )
    catalog_counts = (
        union_by_name(studies.select("studyid"), series.select("studyid", "series_id"))
        .groupBy("studyid")
        .agg(
            F.count_if(F.col("series_id").isNull()).alias("n_catalogued"),
            F.count("series_id").alias("n_series"),
        )
    )
    return (
        collisions.join(catalog_counts, "studyid", "left")
        .select(
            "studyid",
            "n_studies",
            "n_patients",
            "n_catalogued",
            "n_series",
            "first_uid",
        )
        .fillna(0)
    )


def find_study_key_mismatches(series: DataFrame, studies: DataFrame) -> DataFrame:
    """Return the series whose study UID and `studyid` do not resolve to the same unique study.

    Downloads use the UID while reports use the ID, so they attribute these series differently.
    """
    patient_study_counts = studies.groupBy(
        "studyid", F.col("patient_id").alias("patient_by_uid")
    ).agg(F.count("*").alias("held"))
    counts_by_id = patient_study_counts.groupBy("studyid").agg(
        F.sum("held").alias("studies_by_id"),
        F.count("patient_by_uid").alias("patients_by_id"),
    )
    uid_lookup = studies.select(
        "studyinstanceuid",
        F.col("studyid").alias("id_by_uid"),
        F.col("patient_id").alias("patient_by_uid"),
    )
    series_keys = series.select(
        "seriesinstanceuid", "studyid", "studyinstanceuid"
    ).join(uid_lookup, "studyinstanceuid", "left")

    uid_unmatched = F.col("id_by_uid").isNull()
    id_unmatched = F.col("studies_by_id").isNull()
    mismatch_type = (
        F.when(uid_unmatched & id_unmatched, "no_study")
        .when(uid_unmatched, "uid_unmatched")
        .when(id_unmatched, "id_unmatched")
        .when(F.col("id_by_uid") != F.col("studyid"), "different_study")
        .when(F.col("studies_by_id") > 1, "shared_id")
    )
    mismatched = (
        skew_join(series_keys, counts_by_id, "studyid")
        .withColumn("problem", mismatch_type)
        .filter(F.col("problem").isNotNull())
    )
    return skew_join(
        mismatched, patient_study_counts, ["studyid", "patient_by_uid"]
    ).select(
        "seriesinstanceuid",
        "problem",
        null_to_zero("studies_by_id").alias("studies_by_id"),
        "patient_by_uid",
        (null_to_zero("patients_by_id") - F.col("held").isNotNull().cast("long")).alias(
            "other_patients"
        ),
    )
