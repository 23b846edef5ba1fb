"""Validation of stored images against the catalog's expected counts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanledger.functions.numbers import null_to_zero
from scanledger.functions.paths import download_folder, folder_of
from scanledger.functions.text import blank_to_null, is_blank
from scanledger.operators.files import (
    image_frame_count,
    is_image,
    filter_readable_images,
    file_slice_count,
)
from scanledger.operators.keyed import skew_join, union_by_name
from scanledger.operators.merge import update_rows
from scanledger.operators.ordered import running_max_before, with_running_aggregates
from scanledger.operators.progress import STUDY_KEY, is_downloaded, count_study_links
from scanledger.schemas import COMPLETE, FAILED, FINISHED
from scanledger.scratch import checkpoint

_BITMASK_WIDTH = 64


def filter_awaiting_validation(series: DataFrame) -> DataFrame:
    """Return the downloaded series that have not been validated yet."""
    return series.filter(is_downloaded() & is_blank("validation"))


def count_expected_slices(
    patients: DataFrame,
    studies: DataFrame,
    series: DataFrame,
    study_key: str = STUDY_KEY,
) -> DataFrame:
    """Sum the expected images per patient and description for the series awaiting validation.

    Series with the same description share a download folder, even across studies, so they are checked together.
    """
    image_counts = (
        filter_awaiting_validation(series)
        .groupBy(study_key, "seriesdescription")
        .agg(F.sum("numberofimages").alias("images"))
    )
    return (
        image_counts.join(count_study_links(patients, studies, study_key), study_key)
        .groupBy("patient_id", "seriesdescription")
        .agg(F.sum(F.col("images") * F.col("links")).alias("expected"))
    )


def count_downloaded_slices(index: DataFrame) -> DataFrame:
    """Count the slices in the '*.dcm' files directly in each folder. An empty folder has a count of 0."""
    is_folder = F.col("is_dir")
    return (
        index.filter(is_folder | is_image(ignore_case=False))
        .groupBy(
            F.when(is_folder, F.col("path"))
            .otherwise(folder_of("path"))
            .alias("folder")
        )
        .agg(
            F.sum(F.when(is_folder, 0).otherwise(file_slice_count())).alias("stored"),
            F.bool_or(is_folder).alias("listed"),
        )
        .filter("listed")
        .drop("listed")
    )


def reconcile_slices(expected: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Join expected and stored slice counts. `stored` is null if the folder is missing and 0 if it is empty."""
    expected_with_folder = expected.withColumn(
        "folder", download_folder("patient_id", "seriesdescription")
    )
    return skew_join(expected_with_folder, downloaded, "folder").select(
        "patient_id", "seriesdescription", "expected", "stored"
    )


def with_validation_verdict(reconciled: DataFrame) -> DataFrame:
    """Add `reason` and `verdict`. Extra slices pass; 'no_description' and 'no_count' give a null verdict."""
    stored = F.col("stored")
    expected = F.col("expected")
    reason = (
        F.when(F.col("seriesdescription").isNull(), "no_description")
        .when(stored.isNull(), "no_folder")
        .when(expected.isNull(), "no_count")
        .when(stored < expected, "short")
        .when(stored == expected, "exact")
        .otherwise("surplus")
    )
    failed = F.col("reason").isin("no_folder", "short")
    passed = F.col("reason").isin("exact", "surplus")
    return reconciled.withColumn("reason", reason).withColumn(
        "verdict", F.when(failed, FAILED).when(passed, COMPLETE)
    )


def compute_folder_verdicts(expected: DataFrame, index: DataFrame) -> DataFrame:
    """Validate each folder from `count_expected_slices` against the file index."""
    return with_validation_verdict(
        reconcile_slices(expected, count_downloaded_slices(index))
    )


def build_missing_slices_report(reconciled: DataFrame) -> DataFrame:
    """Report the folders that exist but contain fewer slices than expected."""
    return reconciled.filter(F.col("stored") < F.col("expected")).select(
        "patient_id",
        F.col("seriesdescription").alias("series_name"),
        F.col("expected").alias("expected_num_images"),
        F.col("stored").alias("downloaded_num_images"),
    )


def get_validation_targets(
    series: DataFrame,
    studies: DataFrame,
    verdicts: DataFrame,
    study_key: str = STUDY_KEY,
) -> DataFrame:
    """Return all series that match a verdict's patient and description, in any status, with that `verdict`."""
    return skew_join(
        series,
        _aggregate_verdicts_by_description(series, studies, verdicts, study_key),
        [study_key, "seriesdescription"],
        "inner",
    ).select(*series.columns, "verdict")


def set_validation_status(
    series: DataFrame,
    studies: DataFrame,
    verdicts: DataFrame,
    now: datetime,
    study_key: str = STUDY_KEY,
) -> DataFrame:
    """Return the series table with each verdict applied to its target rows (see `get_validation_targets`)."""
    updates = _aggregate_verdicts_by_description(
        series, studies, verdicts, study_key
    ).withColumnRenamed("verdict", "validation")
    return update_rows(
        series, updates, [study_key, "seriesdescription"], now, key_repeats=True
    )


def _aggregate_verdicts_by_description(
    series: DataFrame, studies: DataFrame, verdicts: DataFrame, study_key: str
) -> DataFrame:
    """Return one verdict per study key and description: 'failed' if it failed for any patient sharing the key.

    Joins can fan out on both sides: a study key may have many patients and descriptions, and a patient
    many studies and verdicts. Each (key, patient) pair is therefore joined to its smaller side first, the
    key's descriptions or the patient's verdicts, and then filtered by the other.
    """
    description_keys = [study_key, "seriesdescription"]
    folder_keys = ["patient_id", "seriesdescription"]
    verdicts = checkpoint(
        verdicts.filter(F.col("verdict").isNotNull()).select(*folder_keys, "verdict")
    )
    descriptions = series.select(*description_keys).distinct()
    description_counts = descriptions.groupBy(study_key).agg(
        F.count("*").alias("names")
    )
    verdict_counts = verdicts.groupBy("patient_id").agg(F.count("*").alias("verdicts"))
    study_patients = skew_join(
        studies.select(study_key, "patient_id").distinct(),
        verdict_counts,
        "patient_id",
        "inner",
    )
    study_patients = checkpoint(
        skew_join(study_patients, description_counts, study_key, "inner")
    )
    joined_via_key = (
        study_patients.filter("names <= verdicts")
        .join(descriptions, study_key)
        .join(verdicts, folder_keys)
    )
    joined_via_patient = (
        study_patients.filter("names > verdicts")
        .join(verdicts, "patient_id")
        .join(descriptions, description_keys, "left_semi")
    )
    return (
        union_by_name(joined_via_key, joined_via_patient)
        .groupBy(study_key, "seriesdescription")
        .agg(
            F.when(F.bool_or(F.col("verdict") == FAILED), FAILED)
            .otherwise(COMPLETE)
            .alias("verdict")
        )
    )


def compute_series_verdicts(series: DataFrame, index: DataFrame) -> DataFrame:
    """Validate each series by the UID in its image headers, so shared folders and duplicates cannot mask gaps.

    Duplicates of an instance count once. An image without an instance UID counts as a separate instance.
    """
    instance_keys = [
        blank_to_null("sopinstanceuid"),
        F.when(is_blank("sopinstanceuid"), F.col("path")),
    ]
    stored_counts = (
        filter_readable_images(index)
        .groupBy("seriesinstanceuid", *instance_keys)
        .agg(F.max(image_frame_count()).alias("frames"))
        .groupBy("seriesinstanceuid")
        .agg(F.count("*").alias("instances"), F.sum("frames").alias("stored"))
    )
    return (
        filter_awaiting_validation(series)
        .select("seriesinstanceuid", F.col("numberofimages").alias("expected"))
        .join(stored_counts, "seriesinstanceuid", "left")
        .fillna(0, ["instances", "stored"])
        .withColumn("validation", _slice_count_verdict(F.col("stored")))
    )


def compute_transfer_verdicts(
    series: DataFrame, attempts: DataFrame, index: DataFrame
) -> DataFrame:
    """Validate the slice counts of finished transfers that are not yet marked complete in the catalog."""
    finished_series = (
        attempts.filter(F.col("outcome") == FINISHED)
        .select("seriesinstanceuid")
        .distinct()
    )
    received_counts = (
        filter_readable_images(index)
        .groupBy("seriesinstanceuid")
        .agg(F.count("*").alias("files"), F.sum(image_frame_count()).alias("slices"))
    )
    return (
        series.filter(~is_downloaded())
        .select("seriesinstanceuid", F.col("numberofimages").alias("expected"))
        .join(finished_series, "seriesinstanceuid")
        .join(received_counts, "seriesinstanceuid", "left")
        .fillna(0, ["files", "slices"])
        .withColumn("verdict", _slice_count_verdict(F.col("slices")))
    )


def _slice_count_verdict(stored_count: Column) -> Column:
    return F.when(stored_count < F.col("expected"), FAILED).when(
        F.col("expected").isNotNull(), COMPLETE
    )


def find_masked_incomplete_series(
    series: DataFrame, studies: DataFrame, index: DataFrame
) -> DataFrame:
    """Find downloaded series whose missing slices are masked by other series' images in the same folder."""
    series_counts = (
        index.filter(is_image(ignore_case=False))
        .groupBy(folder_of("path").alias("folder"), "seriesinstanceuid")
        .agg(F.sum(file_slice_count()).alias("own_slices"))
    )
    folder_counts = series_counts.groupBy("folder").agg(
        F.sum("own_slices").alias("folder_slices")
    )
    incomplete_series = (
        series.filter(is_downloaded())
        .join(studies.select("studyinstanceuid", "patient_id"), "studyinstanceuid")
        .select(
            "seriesinstanceuid",
            download_folder("patient_id", "seriesdescription").alias("folder"),
            F.col("numberofimages").alias("expected"),
            "validation",
        )
        .join(series_counts, ["folder", "seriesinstanceuid"], "left")
        .fillna(0, ["own_slices"])
        .filter(F.col("own_slices") < F.col("expected"))
    )
    return (
        skew_join(incomplete_series, folder_counts, "folder", "inner")
        .filter(F.col("folder_slices") >= F.col("expected"))
        .select(
            "seriesinstanceuid",
            "folder",
            "expected",
            "own_slices",
            "folder_slices",
            "validation",
        )
    )


def find_missing_instance_ranges(series: DataFrame, index: DataFrame) -> DataFrame:
    """Find the ranges of instance numbers, from 1 to the expected count, missing from downloaded series.

    Series with an unnumbered or multi-frame image are excluded, since their numbering cannot reliably show gaps.
    """
    expected = series.filter(is_downloaded() & (F.col("numberofimages") >= 1)).select(
        "seriesinstanceuid", F.col("numberofimages").cast("long").alias("last")
    )
    bitmasks = checkpoint(
        _build_instance_bitmasks(filter_readable_images(index), expected)
    )
    instance_counts = bitmasks.groupBy("seriesinstanceuid").agg(
        F.sum(F.bit_count("bits")).alias("present"),
        F.bool_or(F.col("block").isNull()).alias("unnumbered"),
    )
    series_with_gaps = expected.join(
        instance_counts, "seriesinstanceuid", "left"
    ).filter(
        ~F.col("unnumbered").eqNullSafe(True)
        & (null_to_zero("present") < F.col("last"))
    )
    present_numbers = (
        skew_join(bitmasks, series_with_gaps, "seriesinstanceuid", "left_semi")
        .select("*", F.explode(F.lit(list(range(_BITMASK_WIDTH)))).alias("bit"))
        .filter(F.bit_get("bits", "bit") == 1)
        .select(
            "seriesinstanceuid", (F.col("block") + F.col("bit") + 1).alias("number")
        )
    )
    # Add a sentinel at `last + 1` to detect trailing gaps and give empty series a row.
    with_sentinels = union_by_name(
        present_numbers,
        series_with_gaps.select(
            "seriesinstanceuid", (F.col("last") + 1).alias("number")
        ),
    )
    with_previous = with_running_aggregates(
        with_sentinels,
        ["seriesinstanceuid"],
        ["number"],
        previous=running_max_before("number"),
    )

    number = F.col("number")
    first_missing = null_to_zero("previous") + 1
    return with_previous.filter(number > first_missing).select(
        "seriesinstanceuid",
        first_missing.cast("int").alias("first_missing"),
        (number - 1).cast("int").alias("last_missing"),
        (number - first_missing).cast("int").alias("n_missing"),
    )


def _build_instance_bitmasks(images: DataFrame, expected: DataFrame) -> DataFrame:
    """Encode which expected instance numbers are present as bitmasks, typically one row per series.

    Bit `n` of `bits` represents instance number `block + n + 1`. Unnumbered and multi-frame images have a null block.
    """
    position = F.when(
        image_frame_count() <= 1, F.col("instance_number").cast("long") - 1
    )
    bit_offset = F.pmod(position, F.lit(_BITMASK_WIDTH))
    expected_bits = F.col("last") - F.col("block")
    mask = F.when(expected_bits >= _BITMASK_WIDTH, -1).otherwise(
        F.bitwise_not(_shift_left(-1, expected_bits))
    )
    return (
        images.groupBy("seriesinstanceuid", (position - bit_offset).alias("block"))
        .agg(F.bit_or(_shift_left(1, bit_offset)).alias("bits"))
        .transform(skew_join, expected, "seriesinstanceuid", "inner")
        .filter(F.col("block").isNull() | F.col("block").between(0, F.col("last") - 1))
        .select(
            "seriesinstanceuid", "block", F.col("bits").bitwiseAND(mask).alias("bits")
        )
    )


def _shift_left(value: int, num_bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("long"), num_bits.cast("int"))
