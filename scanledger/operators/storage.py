"""Audits of the download tree: disk usage, duplicate images and misplaced files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.functions.numbers import null_to_zero
from scanledger.functions.paths import (
    path_depth,
    folder_of,
    ingest_folder,
    with_ancestors,
)
from scanledger.functions.text import blank_to_null, is_blank
from scanledger.functions.times import epoch_micros
from scanledger.operators.files import (
    is_image,
    filter_readable_images,
    file_slice_count,
    with_digest,
)
from scanledger.operators.keyed import find_duplicate_candidates, union_by_name
from scanledger.operators.progress import is_downloaded
from scanledger.operators.records import require_keys

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
HLL_REGISTER_BITS = 14


def compute_storage_rollup(index: DataFrame) -> DataFrame:
    """Compute recursive disk usage for every folder, including the root ''.

    Files are pre-aggregated by folder, so only folder rows are exploded to their ancestors.
    """
    is_file = ~F.col("is_dir")
    root = index.sparkSession.range(1, numPartitions=1).select(
        F.lit("").alias("path"), F.lit(True).alias("is_dir")
    )
    direct_totals = (
        union_by_name(index, root)
        .groupBy(
            F.when(is_file, folder_of("path")).otherwise(F.col("path")).alias("home")
        )
        .agg(
            F.bool_or("is_dir").alias("listed"),
            F.count_if(is_file).alias("n_files"),
            F.sum(F.when(is_file, F.col("length"))).alias("n_bytes"),
            F.max(F.when(is_file, F.col("modified_at"))).alias("newest"),
            F.sum(F.when(is_image(ignore_case=False), file_slice_count())).alias(
                "slices"
            ),
        )
    )
    is_same_folder = F.col("folder") == F.col("home")
    recursive_totals = (
        direct_totals.withColumn("folder", F.explode(with_ancestors("home")))
        .groupBy("folder")
        .agg(
            F.bool_or(is_same_folder & F.col("listed")).alias("listed"),
            F.sum("n_files").alias("n_files"),
            null_to_zero(F.sum("n_bytes")).alias("n_bytes"),
            F.max("newest").alias("newest"),
            null_to_zero(F.sum(F.when(is_same_folder, F.col("slices")))).alias(
                "direct_slices"
            ),
        )
    )
    return recursive_totals.filter("listed").select(
        "folder",
        path_depth("folder").alias("depth"),
        "n_files",
        "n_bytes",
        "newest",
        "direct_slices",
    )


def find_duplicate_instances(index: DataFrame) -> DataFrame:
    """Find duplicate images, reporting the latest copy to keep and the bytes used by its exact duplicates."""
    images = find_duplicate_candidates(
        require_keys(filter_readable_images(with_digest(index)), "sopinstanceuid"),
        "sopinstanceuid",
    )
    sort_key = F.struct(-epoch_micros("modified_at"), "path", "length")
    versions = images.groupBy("sopinstanceuid", "digest").agg(
        F.count("*").alias("copies"),
        F.sum("length").alias("bytes"),
        F.min(sort_key).alias("best"),
    )
    duplicates = (
        versions.groupBy("sopinstanceuid")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("best")["path"].alias("keep_path"),
            F.min_by(F.col("bytes") - F.col("best.length"), "best").alias(
                "reclaimable_bytes"
            ),
        )
        .filter(F.col("copies") > 1)
    )
    folder_counts = images.groupBy("sopinstanceuid").agg(
        F.count_distinct(folder_of("path")).alias("folders")
    )
    return duplicates.join(folder_counts, "sopinstanceuid").select(
        "sopinstanceuid",
        "copies",
        "folders",
        "versions",
        "keep_path",
        "reclaimable_bytes",
    )


def audit_files_against_catalog(
    index: DataFrame, series: DataFrame, studies: DataFrame
) -> DataFrame:
    """Find images that would be archived under the wrong patient or not at all, with the first failed check."""
    study_patients = studies.select(
        "studyinstanceuid", F.col("patient_id").alias("catalog_patient")
    )
    catalog_series = series.join(study_patients, "studyinstanceuid", "left").select(
        "seriesinstanceuid",
        "catalog_patient",
        ingest_folder("catalog_patient", "seriesdescription").alias("right_folder"),
        is_downloaded().alias("downloaded"),
    )
    problem = (
        F.when(F.col("error").isNotNull(), "unreadable")
        .when(is_blank("seriesinstanceuid"), "no_series_uid")
        .when(F.col("downloaded").isNull(), "unknown_series")
        .when(F.col("catalog_patient").isNull(), "no_owner")
        .when(
            ~F.col("patient_id").eqNullSafe(F.col("catalog_patient")), "wrong_patient"
        )
        .when(folder_of("path") != F.col("right_folder"), "wrong_folder")
        .when(~F.col("downloaded"), "not_complete")
    )
    return (
        index.filter(is_image())
        .join(catalog_series, "seriesinstanceuid", "left")
        .select(
            "path", problem.alias("problem"), "seriesinstanceuid", "catalog_patient"
        )
        .filter(F.col("problem").isNotNull())
    )


def estimate_storage_usage(index: DataFrame) -> DataFrame:
    """Return monthly and overall file counts, bytes and approximate distinct patients, series and images.

    The overall row merges the monthly sketches, so the index is scanned once.
    """
    metric_columns = {
        "n_patients": "patient_id",
        "n_series": "seriesinstanceuid",
        "n_instances": "sopinstanceuid",
    }
    monthly = (
        filter_readable_images(index)
        .groupBy(F.trunc(F.col("modified_at").cast("date"), "month").alias("month"))
        .agg(
            F.count("*").alias("n_files"),
            F.sum("length").alias("n_bytes"),
            *[
                F.hll_sketch_agg(blank_to_null(column), HLL_REGISTER_BITS).alias(name)
                for name, column in metric_columns.items()
            ],
        )
    )
    overall = monthly.agg(
        *[F.sum(name).alias(name) for name in ("n_files", "n_bytes")],
        *[F.hll_union_agg(name).alias(name) for name in metric_columns],
    )
    return union_by_name(monthly, overall).select(
        F.coalesce(
            F.substring_index(F.col("month").cast("string"), "-", 2), F.lit("all")
        ).alias("period"),
        *[null_to_zero(name).alias(name) for name in ("n_files", "n_bytes")],
        *[F.hll_sketch_estimate(name).alias(name) for name in metric_columns],
    )


def estimate_high_volume_folders(
    index: DataFrame, min_fraction: float = 0.005
) -> DataFrame:
    """Find folders holding at least `min_fraction` of all files, in one pass with a frequent-items sketch.

    The sketch is sized to keep the count error well under a quarter of `min_fraction`. A threshold of
    `0.75 * min_fraction` therefore misses no qualifying folder and includes none below half of `min_fraction`.
    """
    max_results = int(2 / min_fraction)
    top_folders = F.call_function(
        "approx_top_k", folder_of("path"), F.lit(max_results), F.lit(10 * max_results)
    )
    summary = index.filter(~F.col("is_dir")).agg(
        top_folders.alias("top"), F.count("*").alias("total_files")
    )
    return summary.select(
        F.inline("top").alias("folder", "n_files"), "total_files"
    ).filter(F.col("n_files") >= F.col("total_files") * (0.75 * min_fraction))
