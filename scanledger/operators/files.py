"""Filters and counts over a file index: one row per file or folder in a directory tree, with its header tags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanledger.functions.paths import (
    IMAGE_SUFFIX,
    folder_of,
    has_suffix,
    path_basename,
)
from scanledger.operators.keyed import union_by_name

STATE_WHOLE = "whole"


def is_image(ignore_case: bool = True, suffix: str = IMAGE_SUFFIX) -> Column:
    """Return whether a row is a file with the image suffix, regardless of its content."""
    return ~F.col("is_dir") & has_suffix("path", suffix, ignore_case)


def filter_readable_images(file_index: DataFrame) -> DataFrame:
    """Return the '*.dcm' files (case-insensitive) with a readable header."""
    return file_index.filter(is_image() & F.col("error").isNull())


def image_frame_count() -> Column:
    """Return an image's frame count, defaulting to 1 if it is null."""
    return F.coalesce("number_of_frames", F.lit(1))


def file_slice_count() -> Column:
    """Return a file's frame count, or 0 if the file is unreadable."""
    return F.when(F.col("error").isNull(), image_frame_count()).otherwise(0)


def classify_pixel_data(
    pixel_metadata: DataFrame, uncompressed_syntaxes: Sequence[str]
) -> DataFrame:
    """Classify each file's pixel data `state` as 'unreadable', 'no_pixels', 'cut', 'short' or 'whole'.

    'short' means fewer bytes than the dimensions require, and only applies to uncompressed pixel data.
    A missing or malformed dimension defaults to 1.
    """
    expected_bits = image_frame_count().cast("decimal(38,0)")
    for dimension in ("samples", "rows", "columns", "bits"):
        expected_bits *= F.coalesce(dimension, F.lit(1))
    state = (
        F.when(F.col("error").isNotNull(), "unreadable")
        .when(~F.col("has_pixels"), "no_pixels")
        .when(F.col("pixel_bytes").isNull(), "cut")
        .when(
            F.col("transfer_syntax").isin(*uncompressed_syntaxes)
            & (F.col("pixel_bytes") * 8 < expected_bits),
            "short",
        )
        .otherwise(STATE_WHOLE)
    )
    detail_cols = (
        "transfer_syntax",
        "seriesinstanceuid",
        "number_of_frames",
        "pixel_bytes",
    )
    return pixel_metadata.select("path", state.alias("state"), *detail_cols)


def with_digest(files: DataFrame) -> DataFrame:
    """Replace `content` with a SHA-256 `digest`, so files can be compared without shuffling their contents."""
    if "digest" in files.columns:
        return files
    return files.withColumn(
        "digest", F.unhex(F.sha2(F.coalesce("content", F.lit(b"")), 256))
    ).drop("content")


def enrich_listing(
    listing: DataFrame, suffix: str | None = None, ignore_case: bool = False
) -> DataFrame:
    """Add folder, name and image flags to a directory listing. `suffix` filters files but keeps all folders."""
    if suffix:
        listing = listing.filter(F.col("is_dir") | is_image(ignore_case, suffix))
    return listing.select(
        "path",
        folder_of("path").alias("folder"),
        path_basename("path").alias("name"),
        "is_dir",
        "length",
        is_image(ignore_case=False).alias("dcm_exact"),
        is_image(ignore_case=True).alias("dcm_any_case"),
    )


def merge_file_indexes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the `existing` file index by path."""
    return union_by_name(existing.join(updates, "path", "left_anti"), updates)
