"""Path and marker file operations for any file system that Spark can write to."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrameWriter, SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        filesystem, path = self._resolve()
        return filesystem.makeQualified(path).toString()

    def exists(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names that match a glob pattern, or an empty list if the directory is missing.

        Matches are collected on the driver, so the pattern must match only a few entries.
        """
        filesystem, path = self._resolve()
        if not filesystem.exists(path):
            return []
        matches = filesystem.listStatus(
            path, self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
        return sorted(status.getPath().getName() for status in matches)

    def make_folder(self) -> None:
        filesystem, path = self._resolve()
        filesystem.mkdirs(path)

    def touch(self) -> None:
        filesystem, path = self._resolve()
        filesystem.createNewFile(path)

    def publish(self, writer: DataFrameWriter) -> None:
        """Write to a hidden staging directory, then rename it to this path, which must not exist yet."""
        if self.exists():
            raise FileExistsError(self.path)
        filesystem, path = self._resolve()
        staging = (
            Location(self.spark, path.getParent().toString())
            / f"_writing-{uuid.uuid4().hex}"
        )
        writer.save(staging.path)
        if not filesystem.rename(staging._resolve()[1], path):
            raise OSError(f"could not rename {staging.path} to {self.path}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
