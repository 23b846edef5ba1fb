"""Queries for catalog integrity checks, maintenance and reporting."""

from pyspark.sql import DataFrame, SparkSession

from scanledger.functions import names
from scanledger.operators import identity, integrity, profile, requests, sync_audit
from scanledger.operators import inventory as flat
from scanledger.plans import publish, upkeep
from scanledger.queries.export import AS_OF, Export
from scanledger.sources.tables import save


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the key and status columns of the series table."""
    columns = (
        "series_id",
        "seriesinstanceuid",
        "studyinstanceuid",
        "studyid",
        "download_status",
        "validation",
    )
    return Export(spark, data_dir).catalog().scan("series", columns)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key, referential integrity and length violations in the catalog and in incoming records."""
    export = Export(spark, data_dir)
    return integrity.check_constraints(*export.hierarchy(), export["responses"])


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested patients and studies with their child records, and return each record's outcome."""
    export = Export(spark, data_dir)
    return upkeep.cascade_delete(
        export.catalog(), export["delete_requests"], export.output("deletions")
    )


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the match responses that a catalog sync would reject, with the rejection reason."""
    export = Export(spark, data_dir)
    patients, studies, _ = export.hierarchy()
    rejected = sync_audit.find_rejected_responses(
        export["responses"], patients, studies, export.cohort()
    )
    return save(rejected, export.output("quarantine")).select(
        "seq", "level", "query_key", "record_key", "reason"
    )


def catalog_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which catalog records and columns a sync would change."""
    export = Export(spark, data_dir)
    return sync_audit.preview_catalog_changes(export["responses"], *export.hierarchy())


def series_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of each series' description and image count, which upserts would overwrite."""
    export = Export(spark, data_dir)
    return save(
        sync_audit.build_series_history(export["responses"]),
        export.output("series_history"),
    )


def vanished_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find studies and series in the catalog that the remote archive no longer lists."""
    export = Export(spark, data_dir)
    return sync_audit.find_missing_source_records(
        export["responses"], export["studies"], export["series"]
    )


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients and studies whose requests must be retried."""
    return requests.filter_unanswered_requests(
        _get_request_states(Export(spark, data_dir))
    )


def request_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request worklist for the next catalog sync, throttled to the remote archive's rate limit."""
    return requests.build_request_worklist(_get_request_states(Export(spark, data_dir)))


def study_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find study IDs shared by more than one study."""
    export = Export(spark, data_dir)
    return integrity.find_study_id_collisions(
        export["studies"], export["responses"], export["series"]
    )


def study_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series whose two study keys are inconsistent."""
    export = Export(spark, data_dir)
    return integrity.find_study_key_mismatches(export["series"], export["studies"])


def patient_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patient IDs that are linked by reassigned studies."""
    export = Export(spark, data_dir)
    return identity.group_patient_identities(
        export["patients"], export["studies"], export["responses"]
    )


def catalog_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of the patients, studies and series tables."""
    patients, studies, series = Export(spark, data_dir).hierarchy()
    return profile.profile_columns(patients=patients, studies=studies, series=series)


def inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a denormalized inventory of all patients, studies and series."""
    return flat.inventory(*Export(spark, data_dir).hierarchy())


def cap_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic subset of the inventory that fits the spreadsheet row limit."""
    return flat.cap_inventory(*Export(spark, data_dir).hierarchy())


def publish_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the inventory as a CSV snapshot, and read it back."""
    export = Export(spark, data_dir)
    return publish.publish_inventory(
        export.catalog(), export.output("inventory"), AS_OF
    )


def snapshot_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series count and snapshot name for each `date_created` timestamp."""
    series_counts = (
        Export(spark, data_dir)["series"]
        .groupBy("date_created")
        .count()
        .withColumnRenamed("count", "n_series")
    )
    return series_counts.withColumn(
        "snapshot_name", names.snapshot_name("date_created")
    )


def _get_request_states(export: Export) -> DataFrame:
    return requests.get_request_states(
        export["responses"], export["patients"], export["studies"]
    )
