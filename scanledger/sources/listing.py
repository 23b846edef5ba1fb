"""Complete, distributed listings of large directory trees.

Spark's `binaryFile` source skips empty files and names that start with '.' or '_', and it collects the
whole listing on the driver. Here executors traverse the tree in passes. Pending work is repartitioned after
each pass, so neither a huge subtree nor the stat calls for a huge directory are left to a single task.
"""

from collections import deque
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.functions.paths import is_plain_path
from scanledger.operators.files import enrich_listing
from scanledger.operators.keyed import union_by_name
from scanledger.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP, struct
from scanledger.scratch import materialize
from scanledger.sources.file_tasks import (
    FileEntry,
    PathTooLongError,
    Record,
    FileTree,
    map_records,
    repartition_files,
)
from scanledger.sources.locations import Location

LISTING_SCHEMA = struct(path=STRING, is_dir=BOOLEAN, length=LONG, modified_at=TIMESTAMP)

# A task defers directories to the next pass after this many entries in total, and files after this many
# entries in one directory. The root pass is a single task, so it stops once there is enough work to distribute.
PASS_ENTRIES = 100_000
ROOT_PASS_ENTRIES = 1_000

_UNLIMITED_DEPTH = 2**31 - 1


def list_tree(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """Return a file table of every file and directory under `root`, with modification times in UTC."""
    root_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    return _list_from(root_df, root, recursive, ROOT_PASS_ENTRIES).filter(
        F.col("path") != ""
    )


def list_folders(folders: DataFrame, root: str, recursive: bool = True) -> DataFrame:
    """Like `list_tree`, but list only the paths in the single column of `folders` that are directories under `root`."""
    start_paths = repartition_files(
        folders.toDF("path").filter(is_plain_path("path")).distinct()
    )
    return _list_from(start_paths, root, recursive, PASS_ENTRIES).dropDuplicates(
        ["path"]
    )


def list_image_files(
    spark: SparkSession,
    root: str,
    suffix: str | None = None,
    ignore_case: bool = False,
    recursive: bool = True,
) -> DataFrame:
    """List the directories and files under `root`, optionally filtering the files by `suffix`."""
    return enrich_listing(list_tree(spark, root, recursive), suffix, ignore_case)


def list_inbox(spark: SparkSession, root: str) -> DataFrame:
    """Return the files in an inbox directory as a file table, using the modification time as `received_at`."""
    files = list_tree(spark, root).filter(~F.col("is_dir"))
    return files.select("path", F.col("modified_at").alias("received_at"), "root")


def _list_from(
    folders: DataFrame, root: str, recursive: bool, budget: int
) -> DataFrame:
    """List `folders` in passes until no work is pending.

    Rows with non-null `levels` are pending: each holds a path to stat and the remaining depth to traverse.
    """
    location = Location(folders.sparkSession, root)
    if not location.exists():
        raise FileNotFoundError(root)
    uri, pass_results = location.uri(), []
    work = folders.withColumns(
        {"is_dir": F.lit(True), "levels": F.lit(_UNLIMITED_DEPTH if recursive else 1)}
    )
    while True:
        entries = materialize(
            map_records(
                work,
                partial(_walk, uri, budget, PASS_ENTRIES),
                struct(LISTING_SCHEMA, levels=INT),
            )
        )
        pass_results.append(entries.filter(F.col("levels").isNull()))
        pending = entries.filter(F.col("levels").isNotNull())
        if pending.isEmpty():
            return union_by_name(*pass_results).select(
                *LISTING_SCHEMA.names, F.lit(uri).alias("root")
            )
        work = repartition_files(pending)
        budget = PASS_ENTRIES


def _walk(
    uri: str, budget: int, files_per_folder: int, work: Iterator[Record]
) -> Iterator[Record]:
    """List the paths in this partition, then descend into subdirectories until `budget` entries have been seen."""
    tree, subfolders = FileTree(uri), deque()

    def visit(entry: FileEntry, levels: int) -> Iterator[Record]:
        nonlocal budget
        status = _stat_entry(tree, entry)
        if status is None:
            return
        yield status._asdict()
        for index, child in enumerate(
            tree.entries(status.path) if status.is_dir and levels else ()
        ):
            budget -= 1
            if child.is_dir and budget > 0:
                subfolders.append((child, levels - 1))
            elif child.is_dir or (child.length is None and index >= files_per_folder):
                yield child._asdict() | {"levels": levels - 1}
            else:
                yield from visit(child, 0)

    for record in work:
        yield from visit(FileEntry(record["path"], record["is_dir"]), record["levels"])
    while subfolders and budget > 0:
        yield from visit(*subfolders.popleft())
    for folder, levels in subfolders:
        yield folder._asdict() | {"levels": levels}


def _stat_entry(tree: FileTree, entry: FileEntry) -> FileEntry | None:
    """Return the entry with its size and modification time, or None if it no longer exists.

    A name that is not UTF-8, or a path too long for the file system, cannot be accessed. It is listed as a
    file without a size, even if it is a directory, so that jobs report it instead of silently skipping its contents.
    """
    if entry.length is not None:
        return entry
    try:
        status = tree.look_up(entry.path)
    except PathTooLongError:
        return FileEntry(entry.path, is_dir=False)
    if status is None:
        return (
            FileEntry(entry.path, is_dir=False)
            if "\N{REPLACEMENT CHARACTER}" in entry.path
            else None
        )
    return status if status.is_dir == entry.is_dir else None
