"""Versioned Parquet tables that an interrupted job cannot corrupt.

Every write goes to a new numbered directory under the table's path and is committed once that directory
contains `_SUCCESS`. Nothing is overwritten or deleted, so a job can read a table while it writes the next
version, and readers never see a partial write.
"""

import re
import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanledger.operators.keyed import skew_safe_semi_join, hint_shuffle_join
from scanledger.sources.locations import Location

# A keyed table is compacted into a new snapshot once it has this many deltas, which bounds the cost of a read.
MAX_AMENDMENTS = 16

# Maximum number of keys to look up in a keyed table's Parquet page index, and the row limit per page.
MAX_LOOKUP_KEYS = 256
_PAGE_ROWS = 256

# Maximum number of rows whose join keys may be broadcast. Larger inputs use a shuffle join.
MAX_BROADCAST_ROWS = 10_000

_VERSION_PATTERN = re.compile(r"v([0-9]{10})-.+")
_SNAPSHOT_KIND = "whole"
_SUCCESS_MARKER = "_SUCCESS"


class ConcurrentWriteError(RuntimeError):
    """Another job wrote to the table after this job read it. No data was lost, and the job can be retried."""


class Versioned:
    """A directory of versions named `v<number>-<kind>`: full snapshots and the deltas (amendments) that follow them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def current_folders(self) -> list[str]:
        """Return the committed version directories that make up the current state, oldest first."""
        folders = []
        for name in reversed(self._names()):
            folder = f"{self.path}/{name}"
            if Location(self.spark, f"{folder}/{_SUCCESS_MARKER}").exists():
                folders.insert(0, folder)
                if _is_snapshot(folder):
                    break
        return folders

    def superseded_folders(self) -> list[str]:
        """Return the version directories that new readers no longer need and a retention policy can expire."""
        current = self.current_folders()
        folders = [f"{self.path}/{name}" for name in self._names()]
        return [folder for folder in folders if current and folder < current[0]]

    def is_written(self) -> bool:
        return bool(self.current_folders())

    def _commit(
        self,
        writer: DataFrameWriter,
        kind: str = _SNAPSHOT_KIND,
        expected_folders: list[str] | None = None,
    ) -> str:
        """Write and commit the next version. The commit fails if `expected_folders` is given and no longer current."""
        last_version = max(
            (int(_VERSION_PATTERN.fullmatch(name)[1]) for name in self._names()),
            default=0,
        )
        folder = f"{self.path}/v{last_version + 1:010d}-{kind}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").save(
            folder
        )
        if expected_folders is not None and expected_folders != self.current_folders():
            raise ConcurrentWriteError(f"{self.path} was changed by another job")
        Location(self.spark, f"{folder}/{_SUCCESS_MARKER}").touch()
        return folder

    def _names(self) -> list[str]:
        return [
            name
            for name in Location(self.spark, self.path).names("v[0-9]*")
            if _VERSION_PATTERN.fullmatch(name)
        ]


class Table(Versioned):
    """A versioned Parquet table.

    With a `key`, deltas are upserted; without one, they are appended. `seed` is a read-only path to
    plain Parquet files that serve as the initial snapshot. An `indexed` table is written sorted by
    its key and in small pages, which makes `read_like` cheap.

    A table is meant to have one writer at a time. There is no lock, only a best-effort optimistic concurrency
    check: a write fails if another writer has committed since this thread last read the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        key: Sequence[str] = (),
        seed: str | None = None,
        indexed: bool = False,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.key = list(key)
        self.seed = seed
        self.indexed = indexed
        self._last_read = threading.local()

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table has a schema but was never written."""
        self._last_read.folders = folders = self.current_folders()
        return self._rows_of(folders)

    def read_like(self, probe_df: DataFrame, as_lookup: bool = False) -> DataFrame:
        """Return the rows that match `probe_df` on the first key column.

        A small key set is pushed down as a filter so Parquet can skip other pages. A larger one uses a semi join.
        Set `as_lookup` if the result is the right side of a join with `probe_df` on the key. That join drops
        unmatched rows anyway, so the full table is returned when `probe_df` is large.
        """
        key_column = self.key[0]
        keys = probe_df.select(key_column)
        key_rows = keys.take(MAX_BROADCAST_ROWS + 1)
        is_large = len(key_rows) > MAX_BROADCAST_ROWS
        if is_large and len(set(key_rows)) <= MAX_LOOKUP_KEYS:
            key_rows = keys.distinct().take(MAX_LOOKUP_KEYS + 1)
        key_values = [row[0] for row in dict.fromkeys(key_rows)]
        if len(key_values) <= MAX_LOOKUP_KEYS:
            return self.read().filter(_equals_any(key_column, key_values))
        if is_large and as_lookup:
            return hint_shuffle_join(self.read())
        return skew_safe_semi_join(
            self.read(), hint_shuffle_join(keys) if is_large else keys, key_column
        )

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write `df` as a new full snapshot and return the written rows.

        Columns outside the table's schema are stored as an audit trail, but `read` omits them.
        """
        return self._write(df, _SNAPSHOT_KIND, partition_by)

    def amend(self, df: DataFrame, label: str = "amendment") -> DataFrame:
        """Write a delta of new or changed rows, at most one per key, and return the written rows."""
        folders = self.current_folders()
        if self.key and len(folders) > MAX_AMENDMENTS:
            self.replace(self._rows_of(folders))
        return self._write(df, label)

    def was_last_amended_by(self, label: str) -> bool:
        return any(
            folder.endswith(f"-{label}") for folder in self.current_folders()[-1:]
        )

    def _write(
        self, df: DataFrame, kind: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        expected_folders = getattr(self._last_read, "folders", None)
        writer = df.write
        if self.indexed:
            writer = df.sortWithinPartitions(*self.key).write.option(
                "parquet.page.row.count.limit", _PAGE_ROWS
            )
        folder = self._commit(
            writer.format("parquet").partitionBy(*partition_by), kind, expected_folders
        )
        self._last_read.folders = None
        return self.spark.read.schema(df.schema).parquet(folder).select(*df.columns)

    def _rows_of(self, folders: list[str]) -> DataFrame:
        base_path, *delta_paths = (
            folders if folders and _is_snapshot(folders[0]) else [self.seed, *folders]
        )
        if not delta_paths or not self.key:
            return self._scan([base_path, *delta_paths] if base_path else delta_paths)
        deltas = self._scan(delta_paths)
        latest = (
            get_latest_delta_rows(deltas, self.key) if len(delta_paths) > 1 else deltas
        )
        return (
            latest.unionByName(
                self._scan([base_path]).join(deltas, self.key, "left_anti")
            )
            if base_path
            else latest
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if paths:
            reader = (
                self.spark.read
                if self.schema is None
                else self.spark.read.schema(self.schema)
            )
            return reader.parquet(*paths)
        if self.schema is None:
            raise FileNotFoundError(f"no version of {self.path} has been written")
        return empty_dataframe(self.spark, self.schema)


def _is_snapshot(folder: str) -> bool:
    return folder.endswith(f"-{_SNAPSHOT_KIND}")


def _equals_any(column: str, values: list) -> Column:
    """Build a balanced OR of equality predicates. With a long IN list, Parquet's page index sees only its min and max."""
    if mid := len(values) // 2:
        return _equals_any(column, values[:mid]) | _equals_any(column, values[mid:])
    return F.col(column) == values[0] if values else F.lit(False)


def get_latest_delta_rows(deltas: DataFrame, key: list[str]) -> DataFrame:
    """Return the latest row for each key. A key has at most one row per delta, so window partitions stay small."""
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(F.desc("_folder"))
    )
    versioned_rows = deltas.withColumn(
        "_folder", F.substring_index("_metadata.file_path", "/", -2)
    )
    return (
        versioned_rows.withColumn("_age", row_number)
        .filter(F.col("_age") == 1)
        .select(*deltas.columns)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def load(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an unkeyed versioned table, or plain Parquet files written by another program."""
    table = Table(spark, path, schema)
    return (
        table.read() if table.is_written() else spark.read.schema(schema).parquet(path)
    )


def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as the latest snapshot of the table at `path` and return the written rows."""
    return Table(df.sparkSession, path).replace(df, partition_by)
