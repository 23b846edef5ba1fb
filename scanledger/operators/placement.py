"""Assign destination paths to image files and resolve path collisions.

Planning works on header tables. A *route* is a file's `src` with its `dest`, or with the reason
it was rejected.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanledger.functions import paths
from scanledger.functions.codegen import expand_struct_once
from scanledger.functions.text import is_blank
from scanledger.operators.files import is_image, filter_readable_images, with_digest
from scanledger.operators.keyed import latest_per_key, find_duplicate_candidates
from scanledger.operators.records import require_keys

LAYOUT_TAGS = ("patient_id", "seriesdescription", "seriesinstanceuid")


@dataclass(frozen=True)
class Layout:
    """A rule for reorganizing images into one folder per patient and series."""

    path: Callable[..., Column]
    ignore_case: bool
    fill_absent_tags: bool
    overwrite: bool


LENIENT = Layout(
    paths.layout_path_tail, ignore_case=True, fill_absent_tags=True, overwrite=False
)
STRICT = Layout(
    paths.layout_path_strip, ignore_case=False, fill_absent_tags=False, overwrite=True
)
LAYOUTS = {"lenient": LENIENT, "strict": STRICT}


def build_ingest_routes(headers: DataFrame) -> DataFrame:
    """Derive each received file's path in the download tree from its tags, or set a rejection `reason`."""
    dest = paths.ingest_path("patient_id", "seriesdescription", "sopinstanceuid")
    reason = _header_rejection_reason(
        "patient_id", "seriesinstanceuid", "sopinstanceuid"
    )
    return _assign_destination(
        headers.withColumn("reason", reason), dest, "reason"
    ).select("src", "dest", "reason", "received_at", "seriesinstanceuid")


def deduplicate_ingest_routes(routes: DataFrame) -> DataFrame:
    """Keep the most recently received route per destination, breaking ties by the greatest source path."""
    return latest_per_key(
        routes.filter(F.col("dest").isNotNull()).drop("reason"),
        ["dest"],
        ["received_at", "src"],
    )


def build_ingest_manifest(
    routes: DataFrame, written: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the outcome for each received file, given the `written` routes and the previously `existing` paths."""
    existing_dests = existing.select(
        F.col("path").alias("dest"), F.lit(True).alias("taken")
    )
    written_dests = written.select(
        "dest", F.col("src").alias("winner"), "dest_md5"
    ).join(existing_dests, "dest", "left")
    action = (
        F.when(F.col("dest_md5").isNull(), "rejected")
        .when(F.col("src") != F.col("winner"), "superseded")
        .when(F.col("taken"), "replaced")
        .otherwise("stored")
    )
    return reject_blocked_routes(
        routes.join(written_dests, "dest", "left"), "reason"
    ).select("src", "dest", action.alias("action"), "reason", "dest_md5")


def reject_blocked_routes(copy_results: DataFrame, reason_column: str) -> DataFrame:
    """Reject routes that have no `dest_md5` because their destination file could not be created."""
    is_blocked = F.col("dest").isNotNull() & F.col("dest_md5").isNull()
    return copy_results.withColumns(
        {
            reason_column: F.when(is_blocked, "blocked_path").otherwise(
                F.col(reason_column)
            ),
            "dest": F.when(~is_blocked, F.col("dest")),
        }
    )


def require_layout_tags(headers: DataFrame, layout: Layout) -> DataFrame:
    """Add `skip_reason`, null for valid files. A lenient layout fills defaults for null tags, but not empty ones."""
    if layout.fill_absent_tags:
        headers = headers.fillna(
            {
                "patient_id": paths.UNKNOWN_PATIENT,
                "seriesdescription": paths.NO_DESCRIPTION,
            }
        )
    return headers.withColumn("skip_reason", _header_rejection_reason(*LAYOUT_TAGS))


def build_layout_routes(
    headers: DataFrame, layout: Layout, *passthrough_columns: str
) -> DataFrame:
    """Route image files into the reorganized tree, preserving their file names and any `passthrough_columns`."""
    validated = require_layout_tags(
        headers.filter(is_image(layout.ignore_case)), layout
    )
    dest = layout.path(*LAYOUT_TAGS, paths.path_basename("path"))
    return _assign_destination(validated, dest, "skip_reason").select(
        "src", "dest", "skip_reason", *passthrough_columns
    )


def resolve_layout_collisions(
    routes: DataFrame, existing: DataFrame, layout: Layout
) -> DataFrame:
    """Add each route's `action`, as if files were processed in source path order.

    The first file for a destination is moved unless that path is in `existing`. All other files
    overwrite the destination or are dropped, depending on `layout.overwrite`.
    """
    first_sources = (
        find_duplicate_candidates(routes, "dest")
        .groupBy("dest")
        .agg(F.min("src").alias("first"))
    )
    existing_dests = existing.select(F.col("path").alias("dest"))
    return _with_collision_action(routes, first_sources, existing_dests, layout).select(
        *routes.columns, "action"
    )


def deduplicate_layout_routes(routes: DataFrame, layout: Layout) -> DataFrame:
    """Select one source to copy per destination: the last by path if the layout overwrites, otherwise the first."""
    selected_src = F.max("src") if layout.overwrite else F.min("src")
    return (
        routes.filter(F.col("dest").isNotNull())
        .groupBy("dest")
        .agg(selected_src.alias("src"))
    )


def plan_layout_dry_run(index: DataFrame, organized: DataFrame) -> DataFrame:
    """Plan the lenient reorganization and flag dropped sources whose digest differs from the retained file's."""
    routes = build_layout_routes(with_digest(index), LENIENT, "digest")
    existing_dests = with_digest(organized).select(
        F.col("path").alias("dest"), F.col("digest").alias("in_place")
    )
    first_sources = (
        find_duplicate_candidates(routes, "dest")
        .groupBy("dest")
        .agg(F.min("src").alias("first"), F.min_by("digest", "src").alias("arriving"))
    )
    loses_data = (F.col("action") == "drop_source") & (
        F.col("digest") != F.coalesce("in_place", "arriving")
    )
    return _with_collision_action(
        routes, first_sources, existing_dests, LENIENT
    ).select("src", "dest", "action", "skip_reason", loses_data.alias("loses_data"))


def find_layout_folder_conflicts(index: DataFrame) -> DataFrame:
    """Find the folders that would contain multiple series under each of the three naming rules."""
    valid_images = require_keys(filter_readable_images(index), *LAYOUT_TAGS)
    folder_by_layout = F.create_map(
        F.lit("download"),
        paths.download_folder("patient_id", "seriesdescription"),
        F.lit("tail"),
        paths.layout_folder_tail(*LAYOUT_TAGS),
        F.lit("strip"),
        paths.layout_folder_strip(*LAYOUT_TAGS),
    )
    exploded_folders = F.explode(folder_by_layout).alias("layout", "folder")
    folder_conflicts = (
        valid_images.groupBy(*LAYOUT_TAGS)
        .count()
        .select("*", exploded_folders)
        .groupBy("layout", "folder")
        .agg(
            F.count_distinct("seriesinstanceuid").alias("n_series"),
            F.sum("count").alias("n_files"),
        )
        .filter(F.col("n_series") > 1)
    )
    name_collisions = (
        find_duplicate_candidates(
            valid_images.withColumn("name", paths.path_basename("path")), "name"
        )
        .select("name", "seriesinstanceuid", exploded_folders)
        .groupBy("layout", "folder", "name")
        .agg((F.min("seriesinstanceuid") != F.max("seriesinstanceuid")).alias("clash"))
        .groupBy("layout", "folder")
        .agg(F.count_if("clash").alias("name_clashes"))
    )
    return folder_conflicts.join(name_collisions, ["layout", "folder"], "left").fillna(
        {"name_clashes": 0}
    )


def _header_rejection_reason(*required_tags: str) -> Column:
    has_missing_tag = F.greatest(*[is_blank(name) for name in required_tags])
    return F.when(F.col("error").isNotNull(), "unreadable").when(
        has_missing_tag, "missing_tag"
    )


def _assign_destination(
    headers: DataFrame, dest: Column, reason_column: str
) -> DataFrame:
    """Assign `dest` to files whose `reason_column` is null, rejecting paths that would escape the root."""
    rejection_reason = F.coalesce(
        reason_column, F.when(~paths.is_plain_path("_wanted"), "unsafe_path")
    )
    validated = (
        headers.withColumn("_wanted", dest)
        .withColumn("_problem", rejection_reason)
        .drop(reason_column)
    )
    valid_dest = F.when(F.col("_problem").isNull(), F.col("_wanted"))
    route = F.struct(valid_dest.alias("dest"), F.col("_problem").alias(reason_column))
    return (
        validated.select("*", expand_struct_once(route))
        .drop("_wanted", "_problem")
        .withColumnRenamed("path", "src")
    )


def _with_collision_action(
    routes: DataFrame,
    first_sources: DataFrame,
    existing_dests: DataFrame,
    layout: Layout,
) -> DataFrame:
    """Add `action`, given the `first` source of each colliding destination and the destinations that already exist."""
    is_first = F.col("first").isNull() | (F.col("src") == F.col("first"))
    action = (
        F.when(F.col("dest").isNull(), "skip")
        .when(is_first & F.col("taken").isNull(), "move")
        .otherwise("overwrite" if layout.overwrite else "drop_source")
    )
    collisions = first_sources.join(
        existing_dests.withColumn("taken", F.lit(True)), "dest", "full"
    )
    return routes.join(collisions, "dest", "left").withColumn("action", action)
