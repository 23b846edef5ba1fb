"""File access from inside Spark tasks.

A *file table* has one relative `path` per row. File contents are read from that path under the URI in the
`root` column or, if there is no root, from the `content` column (a *packed* file). This lets the same jobs
process directory trees, tables of packed files, or a mix of both.
"""

import errno
import io
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from itertools import islice
from typing import Any, BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scanledger.session import get_task_count

Record = dict[str, Any]

# Files are written under a random name with this suffix and renamed when complete. Listings exclude only those names.
PARTIAL_SUFFIX = ".scanledger-partial"
_PARTIAL_NAME = re.compile(r"\.[0-9a-f]{32}" + re.escape(PARTIAL_SUFFIX))

# Error message prefix for files that could not be opened.
OPEN_ERROR_MESSAGE = "cannot be opened"

CHUNK_BYTES = 1 << 20
_BUFFER_BYTES = 1 << 16
_RECORDS_PER_BATCH = 4096


def map_records(
    df: DataFrame,
    partition_fn: Callable[[Iterator[Record]], Iterable[Record]],
    schema: StructType,
) -> DataFrame:
    """Apply `partition_fn` to each partition's record iterator, using Arrow batches for input and output."""
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(
            partition_fn(record for batch in batches for record in batch.to_pylist())
        )
        while chunk := list(islice(results, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file table across all cores, since even a small row requires processing an entire file.

    Packed files that already have enough partitions are returned unchanged to avoid shuffling their contents.
    """
    return (
        files
        if has_enough_partitions(files)
        else files.repartition(get_task_count(files.sparkSession), "path")
    )


def has_enough_partitions(files: DataFrame) -> bool:
    """Return whether `files` is a table of packed files with at least one partition per core."""
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    return "content" in files.columns and files.rdd.getNumPartitions() >= num_cores


def content_source_columns(files: DataFrame) -> list[Column]:
    """Return a file table's `root` and `content` columns, substituting null if one is missing."""
    if not {"root", "content"} & set(files.columns):
        raise ValueError("a file table needs a 'root' or a 'content' column")
    return [
        F.col(name) if name in files.columns else F.lit(None).cast(dtype).alias(name)
        for name, dtype in (("root", "string"), ("content", "binary"))
    ]


class FileEntry(NamedTuple):
    """File or folder metadata. `length` (bytes) and `modified_at` (microseconds) are None if not yet fetched."""

    path: str
    is_dir: bool
    length: int | None = None
    modified_at: int | None = None


def is_local_uri(uri: str) -> bool:
    return uri.startswith("file:")


class FileTree:
    """A directory tree on a mounted, Hadoop or cloud file system, identified by its fully qualified URI."""

    def __init__(self, uri: str):
        scheme, _, location = uri.partition(":")
        self._last_folder: str | None = None
        self._is_mounted = is_local_uri(uri)
        if self._is_mounted:
            self._files = fs.LocalFileSystem()
            self._base = "/" + location.lstrip("/")
        else:
            scheme = "s3" if scheme == "s3a" else scheme
            self._files, self._base = fs.FileSystem.from_uri(
                f"{scheme}:{quote(location, safe='/:@')}"
            )

    def entries(self, folder: str) -> Iterator[FileEntry]:
        """Iterate over a folder's entries, excluding partial files. A missing folder yields nothing.

        On mounted file systems, the listing is streamed to support folders of any size. It omits sizes and
        modification times and does not follow directory symlinks.
        """
        if self._is_mounted:
            listing = self._mounted_entries(folder)
        else:
            infos = self._files.get_file_info(
                fs.FileSelector(self._full(folder), allow_not_found=True)
            )
            listing = (
                _to_file_entry(posixpath.join(folder, info.base_name), info)
                for info in infos
            )
        return (
            entry
            for entry in listing
            if not _PARTIAL_NAME.fullmatch(posixpath.basename(entry.path))
        )

    def look_up(self, path: str) -> FileEntry | None:
        """Return metadata for `path`, or None if not found. Raise `PathTooLongError` if it exceeds the length limit."""
        with _translate_long_path_errors():
            info = self._files.get_file_info(self._full(path))
        return None if info.type == fs.FileType.NotFound else _to_file_entry(path, info)

    def has_file(self, path: str) -> bool:
        entry = self.look_up(path)
        return entry is not None and not entry.is_dir

    def is_blocked(self, path: str) -> bool:
        """Return whether `path` cannot be written because it is too long, is a folder or has a file as an ancestor."""
        try:
            entry = self.look_up(path)
            self.look_up(_make_partial_path(path))
        except PathTooLongError:
            return True
        segments = path.split("/")
        parents = ("/".join(segments[:depth]) for depth in range(1, len(segments)))
        return (entry is not None and entry.is_dir) or any(map(self.has_file, parents))

    def open(self, path: str) -> BinaryIO:
        if self._is_mounted:
            with _translate_long_path_errors():
                return open(self._full(path).encode(), "rb")
        return io.BufferedReader(
            self._files.open_input_file(self._full(path)), _BUFFER_BYTES
        )

    def make_folder(self, path: str) -> None:
        if path != self._last_folder:
            self._files.create_dir(self._full(path))
            self._last_folder = path

    @contextmanager
    def create(self, path: str) -> Iterator[BinaryIO]:
        """Write to a temporary file and rename it to `path` on success, so that tasks can be retried safely."""
        self.make_folder(posixpath.dirname(path))
        partial_path = self._full(_make_partial_path(path))
        try:
            with self._files.open_output_stream(
                partial_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                yield stream
            self._files.move(partial_path, self._full(path))
        except BaseException:
            with suppress(OSError):
                self._files.delete_file(partial_path)
            raise

    def open_draft(self, path: str, new: bool = False) -> BinaryIO:
        """Open a staging file on a mounted file system that multiple tasks write to, each at its own offsets."""
        self.make_folder(posixpath.dirname(path))
        return open(self._full(path).encode(), "wb" if new else "r+b")

    def publish_draft(self, staging_path: str, path: str) -> None:
        """Rename a completed staging file to `path`. This is a no-op if an earlier task attempt already did so."""
        if self.has_file(staging_path) or not self.has_file(path):
            self.make_folder(posixpath.dirname(path))
            self._files.move(self._full(staging_path), self._full(path))

    def _mounted_entries(self, folder: str) -> Iterator[FileEntry]:
        with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
            self._full(folder).encode()
        ) as entries:
            for entry in entries:
                is_dir = entry.is_dir(follow_symlinks=False)
                if is_dir or entry.is_file():
                    yield FileEntry(
                        posixpath.join(folder, entry.name.decode(errors="replace")),
                        is_dir,
                    )

    def _full(self, path: str) -> str:
        if path.startswith("/") or ".." in path.split("/"):
            raise ValueError("a path must stay below its root")
        return posixpath.join(self._base, path) if path else self._base


def _to_file_entry(path: str, info: fs.FileInfo) -> FileEntry:
    return FileEntry(
        path,
        info.type == fs.FileType.Directory,
        info.size or 0,
        (info.mtime_ns or 0) // 1000,
    )


def _make_partial_path(path: str) -> str:
    return posixpath.join(
        posixpath.dirname(path), f".{uuid.uuid4().hex}{PARTIAL_SUFFIX}"
    )


class PathTooLongError(OSError):
    """The path exceeds the file system's length limit. A file may still exist at that path."""


@contextmanager
def _translate_long_path_errors() -> Iterator[None]:
    try:
        yield
    except OSError as error:
        if error.errno == errno.ENAMETOOLONG:
            raise PathTooLongError from error
        raise


class UnopenableFileError(Exception):
    """A listed file is missing or inaccessible. Unlike other I/O errors, this is not retryable."""


class FileOpener:
    """Opens the files in a file table, caching one connection per root."""

    def __init__(self) -> None:
        self._trees: dict[str, FileTree] = {}

    def open(self, record: Record) -> BinaryIO:
        root = record["root"]
        if root is None:
            return io.BytesIO(record["content"] or b"")
        if root not in self._trees:
            self._trees[root] = FileTree(root)
        try:
            return self._trees[root].open(record["path"])
        except (FileNotFoundError, PermissionError, PathTooLongError) as error:
            raise UnopenableFileError(
                f"{OPEN_ERROR_MESSAGE}: {type(error).__name__}"
            ) from error
