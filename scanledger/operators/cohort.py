"""Determines which patient IDs belong to the research cohort."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.functions.tags import parse_integer
from scanledger.operators.keyed import flag_members, union_by_name
from scanledger.operators.records import filter_match_responses, require_keys, tag
from scanledger.schemas import PATIENT

# Cohort IDs look like "0042-A": a four-character number below this limit, a dash, and any non-empty suffix.
COHORT_LIMIT = 5000


@dataclass(frozen=True)
class Cohort:
    """Inclusion criteria: `patient_id` matches the ID pattern with a number below `limit`, or is in `allowlist`."""

    allowlist: DataFrame | None = None
    limit: int = COHORT_LIMIT


def with_cohort_decision(df: DataFrame, cohort: Cohort) -> DataFrame:
    """Add `decision`, the first rule that matches a row's `patient_id`, and the `in_cohort` flag."""
    if cohort.allowlist is None:
        flagged = df.withColumn("_listed", F.lit(False))
    else:
        flagged = flag_members(
            df, "patient_id", cohort.allowlist.select("patient_id"), "_listed"
        )
    patient_id = F.col("patient_id")
    numeric_prefix = parse_integer(patient_id.substr(1, 4))
    decision = (
        F.when(F.col("_listed"), "allow_list")
        .when(F.length(patient_id) <= 5, "too_short")
        .when(patient_id.substr(5, 1) != "-", "no_dash")
        .when(numeric_prefix.isNull(), "not_a_number")
        .when(numeric_prefix >= cohort.limit, "over_limit")
        .otherwise("pattern")
    )
    classified = flagged.withColumn("decision", decision).drop("_listed")
    return classified.withColumn(
        "in_cohort", F.col("decision").isin("allow_list", "pattern")
    )


def filter_to_cohort(df: DataFrame, cohort: Cohort) -> DataFrame:
    """Return the rows whose `patient_id` is in the cohort."""
    classified = with_cohort_decision(require_keys(df, "patient_id"), cohort)
    return classified.filter("in_cohort").select(*df.columns)


def build_cohort_screening_report(
    responses: DataFrame, patients: DataFrame, cohort: Cohort
) -> DataFrame:
    """List the inclusion or exclusion reason for each reported or catalogued patient ID, to catch mistyped IDs."""
    reported = filter_match_responses(responses, PATIENT).select(
        "seq", tag("PatientID").alias("patient_id"), "received_at"
    )
    occurrences = require_keys(
        union_by_name(reported.distinct(), patients.select("patient_id")), "patient_id"
    )
    patient_stats = occurrences.groupBy("patient_id").agg(
        F.bool_or(F.col("seq").isNull()).alias("in_catalog"),
        F.count("seq").alias("n_matches"),
        F.min("received_at").alias("first_seen"),
    )
    return with_cohort_decision(patient_stats, cohort).select(
        "patient_id", "decision", "in_cohort", "in_catalog", "n_matches", "first_seen"
    )
