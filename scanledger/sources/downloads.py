"""Read access to the download tree for validation and archiving."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.operators.files import merge_file_indexes
from scanledger.scratch import materialize
from scanledger.sources.listing import list_folders
from scanledger.sources.trees import index_listing


@dataclass(frozen=True)
class DownloadTree:
    """Stored images, backed by a `root` folder, a prebuilt `index` of standalone or packed files, or both.

    If a path exists in both, the file under `root` takes precedence. Only the requested folders are scanned,
    so the cost of a daily run scales with the new data rather than the total stored.
    """

    root: str | None = None
    index: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.root is None and self.index is None:
            raise ValueError("a download tree needs a root or an index")

    def files_below(self, folders: DataFrame) -> DataFrame:
        """Return a file table covering at least `folders` and their contents, recursively."""
        if self.root is None:
            return self.index
        return self._over_index(list_folders(folders, self.root), folders)

    def headers_in(self, folders: DataFrame) -> DataFrame:
        """Return a file index covering at least `folders` and the files directly in them."""
        if self.root is None:
            return self.index
        scanned_files = materialize(
            index_listing(list_folders(folders, self.root, recursive=False))
        )
        return self._over_index(scanned_files, folders)

    def _over_index(self, scanned_files: DataFrame, folders: DataFrame) -> DataFrame:
        """Merge `scanned_files` with only the index rows that share a top-level directory with one of `folders`."""
        if self.index is None:
            return scanned_files
        prefix_hash = F.xxhash64(F.substring_index("path", "/", 1))
        join_keys = materialize(
            folders.toDF("path").select(prefix_hash.alias("_branch")).distinct()
        )
        pruned_index = (
            self.index.withColumn("_branch", prefix_hash)
            .join(join_keys, "_branch", "left_semi")
            .drop("_branch")
        )
        return merge_file_indexes(pruned_index, scanned_files)
