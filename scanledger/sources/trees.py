"""Distributed reads and writes of the files in image directory trees."""

import hashlib
import io
from collections.abc import Callable, Collection, Iterator
from contextlib import suppress
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanledger.functions.tags import parse_integer
from scanledger.operators.keyed import union_by_name
from scanledger.schemas import BINARY, FILE_INDEX, BOOLEAN, INT, LONG, STRING, struct
from scanledger.scratch import materialize
from scanledger.session import get_task_count
from scanledger.sources import dicom
from scanledger.sources.file_tasks import (
    CHUNK_BYTES,
    OPEN_ERROR_MESSAGE,
    FileOpener,
    PathTooLongError,
    Record,
    FileTree,
    UnopenableFileError,
    content_source_columns,
    has_enough_partitions,
    map_records,
    repartition_files,
)
from scanledger.sources.listing import LISTING_SCHEMA, list_tree
from scanledger.sources.locations import Location
from scanledger.sources.tables import empty_dataframe

# Session config key that lets all of a site's jobs also read the headers of compressed images.
ACCEPT_COMPRESSED_KEY = "spark.scanledger.acceptCompressed"

# Up to this many packed files are written without repartitioning, even if only a few tasks read them.
_SINGLE_TASK_FILE_LIMIT = 500


def read_headers(files: DataFrame) -> DataFrame:
    """Add `length`, header tags and `error` to a file table, and drop `content`.

    A file that is not readable as DICOM gets an error and null tags. Only headers are read from a tree.
    Compressed images are treated as unreadable unless the session enables `ACCEPT_COMPRESSED_KEY`.
    """
    accept_compressed = (
        files.sparkSession.conf.get(ACCEPT_COMPRESSED_KEY, "false").lower() == "true"
    )
    syntaxes = dicom.UNCOMPRESSED_SYNTAXES + (
        dicom.COMPRESSED_SYNTAXES if accept_compressed else ()
    )
    return _parse_files(files, partial(dicom.read_tags, syntaxes=syntaxes), struct())


def read_pixel_extents(files: DataFrame, syntaxes: Collection[str]) -> DataFrame:
    """Like `read_headers` for the given transfer syntaxes, but also add image dimensions and pixel data size."""
    dimension_fields = dict.fromkeys(dicom.DIMENSION_TAGS.values(), INT)
    extents_schema = struct(
        transfer_syntax=STRING, **dimension_fields, has_pixels=BOOLEAN, pixel_bytes=LONG
    )
    return _parse_files(
        files, partial(dicom.measure_pixels, syntaxes=syntaxes), extents_schema
    )


def _parse_files(
    files: DataFrame, parse: Callable[[BinaryIO, int], Record], extra: StructType
) -> DataFrame:
    parsed_schema = struct(
        struct(
            length=LONG,
            **dict.fromkeys(dicom.HEADER_TAGS.values(), STRING),
            error=STRING,
        ),
        extra,
    )
    passthrough_schema = files.drop("content", *parsed_schema.names).schema
    sources = repartition_files(files).select(
        *[name for name in passthrough_schema.names if name != "root"],
        *content_source_columns(files),
    )
    return map_records(
        sources,
        partial(_parse_partition, parse),
        struct(passthrough_schema, parsed_schema),
    ).withColumns(
        {name: parse_integer(name) for name in ("instance_number", "number_of_frames")}
    )


def _parse_partition(
    parse: Callable[[BinaryIO, int], Record], files: Iterator[Record]
) -> Iterator[Record]:
    opener = FileOpener()
    for file in files:
        try:
            with opener.open(file) as stream:
                file["length"] = stream.seek(0, io.SEEK_END)
                stream.seek(0)
                file |= parse(stream, file["length"])
        except (dicom.UnreadableHeaderError, UnopenableFileError) as exc:
            file["error"] = str(exc)
        del file["content"]
        yield file


def index_tree(
    spark: SparkSession, root: str, previous: DataFrame | None = None
) -> DataFrame:
    """Return a file table of the entire tree with each file's header tags."""
    return index_listing(list_tree(spark, root), previous)


def index_listing(listing: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Add each file's header tags, reusing the `previous` index for files with the same size and modification time.

    Files that could not be opened are retried, since fixing their permissions changes neither value.
    """
    parts = [listing.filter("is_dir")]
    files = listing.filter(~F.col("is_dir"))
    if previous is not None:
        previous = previous.filter(
            F.col("error").isNull() | ~F.col("error").startswith(OPEN_ERROR_MESSAGE)
        )
        parts.append(
            files.join(previous.select(*FILE_INDEX.names), LISTING_SCHEMA.names)
        )
        files = files.join(previous, LISTING_SCHEMA.names, "left_anti")
    return union_by_name(*parts, read_headers(files)).select(*FILE_INDEX.names, "root")


def read_digests(files: DataFrame) -> DataFrame:
    """Return the files in a file table with the SHA-256 `digest` of their contents, to compare copies across trees."""
    files = files.filter(~F.col("is_dir"))
    sources = repartition_files(files).select("path", *content_source_columns(files))
    return files.join(
        materialize(
            map_records(sources, _digest_partition, struct(path=STRING, digest=BINARY))
        ),
        "path",
    )


def _digest_partition(files: Iterator[Record]) -> Iterator[Record]:
    opener = FileOpener()
    for file in files:
        with opener.open(file) as stream:
            yield {
                "path": file["path"],
                "digest": hashlib.file_digest(stream, "sha256").digest(),
            }


def find_existing_destinations(routes: DataFrame, root: str) -> DataFrame:
    """Return the `path` of each route's `dest` that already exists as a file under `root`, without listing the tree."""
    spark = routes.sparkSession
    schema = struct(path=STRING)
    location = Location(spark, root)
    if not location.exists():
        return empty_dataframe(spark, schema)
    paths = repartition_files(
        routes.select(F.col("dest").alias("path")).dropna().distinct()
    )
    return materialize(
        map_records(paths, partial(_filter_existing_files, location.uri()), schema)
    )


def _filter_existing_files(uri: str, files: Iterator[Record]) -> Iterator[Record]:
    tree = FileTree(uri)
    for file in files:
        with suppress(PathTooLongError):
            if tree.has_file(file["path"]):
                yield file


def copy_files(
    routes: DataFrame, files: DataFrame, root: str, overwrite: bool = True
) -> DataFrame:
    """Eagerly copy the file at each route's `src` to its `dest` under `root`. Destinations must be unique.

    Returns the routes with the `n_bytes` and `dest_md5` of the resulting destination file. Both are
    null if the destination is blocked. Other failures are raised, so that Spark retries the task.
    """
    sources = files.select(
        F.col("path").alias("src"), "path", *content_source_columns(files)
    )
    # Materialize the narrow routes so Spark knows their size and, if small, broadcasts them instead of shuffling file contents.
    routes = materialize(routes)
    work = sources.join(routes, "src")
    if not has_enough_partitions(files) and (
        "content" not in files.columns or routes.count() > _SINGLE_TASK_FILE_LIMIT
    ):
        work = work.repartition(get_task_count(routes.sparkSession), "src")
    return _write_files(work, routes.columns, root, overwrite)


def unpack_files(files: DataFrame, root: str) -> DataFrame:
    """Eagerly write every row of a file table, including directories, to its path under `root`."""
    is_dir = F.col("is_dir") if "is_dir" in files.columns else F.lit(False)
    work = repartition_files(files).select(
        "path",
        F.col("path").alias("dest"),
        is_dir.alias("is_dir"),
        *content_source_columns(files),
    )
    return _write_files(work, ["dest"], root, overwrite=True)


def _write_files(
    work: DataFrame, kept: list[str], root: str, overwrite: bool
) -> DataFrame:
    location = Location(work.sparkSession, root)
    location.make_folder()
    schema = struct(work.select(*kept).schema, n_bytes=LONG, dest_md5=STRING)
    return materialize(
        map_records(work, partial(_copy_partition, location.uri(), overwrite), schema)
    )


def _copy_partition(
    uri: str, overwrite: bool, files: Iterator[Record]
) -> Iterator[Record]:
    tree, opener = FileTree(uri), FileOpener()
    for file in files:
        dest = file["dest"]
        try:
            if file.get("is_dir"):
                tree.make_folder(dest)
            elif not overwrite and tree.has_file(dest):
                with tree.open(dest) as existing:
                    file |= _compute_checksum(existing)
            else:
                with opener.open(file) as source, tree.create(dest) as target:
                    copy_result = _compute_checksum(source, copy_to=target)
                file |= copy_result
        except OSError:
            if not tree.is_blocked(dest):
                raise
        del file["content"]
        yield file


def _compute_checksum(source: BinaryIO, copy_to: BinaryIO | None = None) -> Record:
    digest = hashlib.md5(usedforsecurity=False)
    size = 0
    while chunk := source.read(CHUNK_BYTES):
        digest.update(chunk)
        size += len(chunk)
        if copy_to is not None:
            copy_to.write(chunk)
    return {"n_bytes": size, "dest_md5": digest.hexdigest()}
