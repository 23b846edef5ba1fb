"""Validation of stored slice counts against expected slice counts."""

from pyspark.sql import DataFrame, SparkSession

from scanledger.operators import validation
from scanledger.plans import validate
from scanledger.queries.export import AS_OF, Export
from scanledger.sources.downloads import DownloadTree

_STATE_COLUMNS = (
    "series_id",
    "seriesinstanceuid",
    "download_status",
    "validation",
    "date_modified",
    "updated",
)


def awaiting_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downloaded series that have not been validated yet."""
    return validation.filter_awaiting_validation(Export(spark, data_dir)["series"])


def expected_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count expected slices per patient and description for series awaiting validation."""
    return validation.count_expected_slices(*Export(spark, data_dir).hierarchy())


def downloaded_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the slices stored directly in each folder of the download tree."""
    return validation.count_downloaded_slices(Export(spark, data_dir)["stored_files"])


def reconcile_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected and stored slice counts, with a verdict and reason, for each folder awaiting validation."""
    return validation.compute_folder_verdicts(
        expected_slices(spark, data_dir), Export(spark, data_dir)["stored_files"]
    )


def missing_slices_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report downloaded folders that contain fewer slices than the catalog expects."""
    return validation.build_missing_slices_report(reconcile_slices(spark, data_dir))


def validation_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series that a validation run would assign a verdict to, with their current state."""
    export = Export(spark, data_dir)
    targets = validation.get_validation_targets(
        export["series"], export["studies"], reconcile_slices(spark, data_dir)
    )
    return targets.select(
        "series_id", "seriesinstanceuid", "download_status", "validation", "verdict"
    )


def set_validation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the state of each series after a validation run, without writing anything."""
    export = Export(spark, data_dir)
    verdicts = reconcile_slices(spark, data_dir)
    series = validation.set_validation_status(
        export["series"], export["studies"], verdicts, AS_OF
    )
    return series.select(*_STATE_COLUMNS)


def validate_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run validation, write folder verdicts to the catalog and report missing slices."""
    export = Export(spark, data_dir)
    downloads = DownloadTree(index=export["stored_files"])
    series = validate.validate_slices(
        export.catalog(), downloads, export.output("reports"), AS_OF
    )
    return series.select(*_STATE_COLUMNS)


def validate_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each downloaded series by UID and write the verdicts to the catalog."""
    export = Export(spark, data_dir)
    return validate.validate_by_series(
        export.catalog(), export["stored_files"], export.output("verdicts"), AS_OF
    )


def validate_received_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the received images, then use the written files to check each finished transfer for completeness."""
    export = Export(spark, data_dir)
    return validate.validate_received_tree(
        export["series"],
        export["transfer_attempts"],
        export["inbox_files"],
        export.output("received"),
    )


def missing_instance_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of instance numbers missing from downloaded series."""
    export = Export(spark, data_dir)
    return validation.find_missing_instance_ranges(
        export["series"], export["stored_files"]
    )


def hidden_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete series whose folder appears complete because it contains images from other series."""
    export = Export(spark, data_dir)
    return validation.find_masked_incomplete_series(
        export["series"], export["studies"], export["stored_files"]
    )
