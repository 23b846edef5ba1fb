"""Analytics and model prediction queries for imaging researchers."""

from pyspark.sql import DataFrame, SparkSession

from scanledger.models import (
    body_part,
    descriptions,
    families,
    transfer_time,
    validation_risk,
)
from scanledger.operators import acquisitions
from scanledger.queries.export import Export


def follow_up_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort member's studies as visits, with the days between visits and image readiness."""
    export = Export(spark, data_dir)
    return acquisitions.compute_follow_up_intervals(
        *export.hierarchy(), export["cohort_allowlist"]
    )


def protocol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize acquisition settings by CT protocol, site and year."""
    return acquisitions.summarize_protocols(Export(spark, data_dir)["series"])


def patient_dose_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's total radiation dose, parsed from the free-text dose comments."""
    return acquisitions.compute_patient_dose_totals(
        *Export(spark, data_dir).hierarchy()
    )


def latest_phantom_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each patient CT series to its institution's latest calibration scan."""
    export = Export(spark, data_dir)
    return acquisitions.match_latest_phantom_scan(
        export["series"], export["studies"], export["cohort_allowlist"]
    )


def predict_body_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the body part for unlabelled series and for a holdout set used to evaluate the model."""
    return body_part.predict_body_part(Export(spark, data_dir)["series"])


def predict_transfer_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict download time for pending series and for a holdout set used to evaluate the model."""
    export = Export(spark, data_dir)
    return transfer_time.predict_transfer_time(
        export["series"], export["transfer_attempts"]
    )


def predict_validation_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict validation failure risk for unvalidated downloads and for a holdout set used to evaluate the model."""
    export = Export(spark, data_dir)
    return validation_risk.predict_validation_failure(
        export["series"], export["transfer_attempts"]
    )


def cluster_acquisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster CT series by their acquisition settings."""
    return families.cluster_acquisitions(Export(spark, data_dir)["series"])


def harmonize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each free-text series description to a canonical name and search facets."""
    return descriptions.harmonize_descriptions(Export(spark, data_dir)["series"])
