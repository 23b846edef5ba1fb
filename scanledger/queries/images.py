"""Queries for listing, storing, reorganizing and auditing image files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.functions import paths
from scanledger.operators import placement, storage
from scanledger.operators.files import is_image, filter_readable_images
from scanledger.operators.keyed import union_by_name
from scanledger.plans import regroup, transfer, upkeep, validate
from scanledger.queries.export import Export
from scanledger.scratch import materialize
from scanledger.sources import listing, trees
from scanledger.sources.tables import save


def list_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the inbox to disk and list it, including directories, hidden entries and empty files."""
    return listing.list_image_files(spark, Export(spark, data_dir).tree("inbox_files"))


def extract_image_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inbox's image headers to a table so that downstream jobs do not need to open the files."""
    export = Export(spark, data_dir)
    headers = save(trees.read_headers(export["inbox_files"]), export.output("headers"))
    tag_cols = (
        "patient_id",
        "seriesdescription",
        "seriesinstanceuid",
        "sopinstanceuid",
        "number_of_frames",
    )
    return headers.select(
        "path", "length", F.col("error").isNull().alias("readable"), *tag_cols, "error"
    )


def refresh_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the inbox to disk and index every file and directory, including the files' header tags."""
    export = Export(spark, data_dir)
    index = upkeep.refresh_file_index(
        spark, export.tree("inbox_files"), export.output("index")
    )
    return index.drop("modified_at", "root")


def check_pixel_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pixel data in `later_inbox_files`, compressed or not, as missing, truncated, undersized or intact."""
    export = Export(spark, data_dir)
    return validate.check_pixel_data(
        spark, export.tree("later_inbox_files"), export.output("damaged_images")
    )


def store_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store received images in the download tree and return the outcome for each file."""
    export = Export(spark, data_dir)
    return transfer.store_instances(
        export["inbox_files"],
        export.output("downloads"),
        export.output("manifest"),
        index=export["stored_files"],
    )


def organize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorganize the inbox with the lenient layout, preserving existing destination files."""
    return _run_regroup(Export(spark, data_dir), placement.LENIENT)


def reorganize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorganize the inbox with the strict layout: all tags are required and later files overwrite earlier ones."""
    return _run_regroup(Export(spark, data_dir), placement.STRICT)


def removable_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorganize the inbox with the lenient layout, then list source files that can be deleted without data loss."""
    export = Export(spark, data_dir)
    manifest = _run_regroup(export, placement.LENIENT)
    return regroup.removable_sources(
        manifest, export.output("inbox_files"), export.output("organized_files")
    )


def layout_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the plan for reorganizing the download tree, flagging files whose removal would cause data loss."""
    export = Export(spark, data_dir)
    return save(
        placement.plan_layout_dry_run(
            export["stored_files"], export["organized_files"]
        ),
        export.output("plan"),
    )


def require_layout_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored image's layout tags, or its skip reason, under both layouts."""
    index = Export(spark, data_dir)["stored_files"]
    return union_by_name(
        *[
            placement.require_layout_tags(
                index.filter(is_image(layout.ignore_case)), layout
            ).select(
                F.lit(name).alias("layout"),
                "path",
                *placement.LAYOUT_TAGS,
                "skip_reason"
            )
            for name, layout in placement.LAYOUTS.items()
        ]
    )


def resolve_layout_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the action for each stored image under the strict layout, given the existing destination files."""
    export = Export(spark, data_dir)
    routes = placement.build_layout_routes(export["stored_files"], placement.STRICT)
    return placement.resolve_layout_collisions(
        routes, export["organized_files"], placement.STRICT
    )


def apply_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the packed inbox directly to a new directory tree with the lenient layout, without unpacking it first."""
    export = Export(spark, data_dir)
    layout = placement.LENIENT
    inbox = export["inbox_files"].withColumn("is_dir", F.lit(False))
    root = export.output("organized")
    routes = materialize(
        placement.build_layout_routes(trees.read_headers(inbox), layout)
    )
    plan = placement.resolve_layout_collisions(
        routes, trees.find_existing_destinations(routes, root), layout
    )
    return regroup.apply_layout(plan, inbox, root, layout)


def ingest_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each stored image's destination path in the download tree from its tags."""
    return _compute_destinations(
        spark,
        data_dir,
        paths.ingest_path("patient_id", "seriesdescription", "sopinstanceuid"),
    )


def layout_path_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored image's path under the layout that keeps the last two components of the series UID."""
    return _compute_destinations(
        spark,
        data_dir,
        paths.layout_path_tail(*placement.LAYOUT_TAGS, paths.path_basename("path")),
    )


def layout_path_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored image's path under the layout that drops the first six components of the series UID."""
    return _compute_destinations(
        spark,
        data_dir,
        paths.layout_path_strip(*placement.LAYOUT_TAGS, paths.path_basename("path")),
    )


def layout_folder_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the folders that would contain multiple series under each naming rule."""
    return placement.find_layout_folder_conflicts(
        Export(spark, data_dir)["stored_files"]
    )


def file_catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored images that would be archived under the wrong patient or not archived at all."""
    export = Export(spark, data_dir)
    return storage.audit_files_against_catalog(
        export["stored_files"], export["series"], export["studies"]
    )


def duplicate_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate images and report the storage used by exact copies."""
    return storage.find_duplicate_instances(Export(spark, data_dir)["stored_files"])


def storage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up disk usage and slice counts for every folder in the download tree."""
    return storage.compute_storage_rollup(Export(spark, data_dir)["stored_files"])


def approx_storage_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of stored patients, series and images, per month and overall."""
    return storage.estimate_storage_usage(Export(spark, data_dir)["stored_files"])


def approx_crowded_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which folders contain a disproportionate share of all files."""
    return storage.estimate_high_volume_folders(Export(spark, data_dir)["stored_files"])


def _run_regroup(export: Export, layout: placement.Layout) -> DataFrame:
    source = export.tree("inbox_files")
    dest = export.tree("organized_files")
    return regroup.regroup_images(
        export.spark, source, dest, export.output("manifest"), layout
    )


def _compute_destinations(
    spark: SparkSession, data_dir: str, dest: Column
) -> DataFrame:
    images = filter_readable_images(Export(spark, data_dir)["stored_files"])
    return images.select("path", dest.alias("dest")).withColumn(
        "is_plain", paths.is_plain_path("dest")
    )
