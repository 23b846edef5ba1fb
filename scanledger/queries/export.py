"""Access to an export's tables, and workspaces for the jobs that run on it."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from scanledger.operators.cohort import Cohort
from scanledger.schemas import TABLES
from scanledger.scratch import new_scratch_path
from scanledger.sources.catalog import Catalog
from scanledger.sources.trees import unpack_files
from scanledger.streaming.feeds import replay_as_stream

# Run timestamp that queries write to rows. Fixed so that results are reproducible for a given export.
AS_OF = datetime(2024, 7, 1)


class Export:
    """Provides access by name to the tables in `folder`, plus a lazily created workspace."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def hierarchy(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self["patients"], self["studies"], self["series"]

    def cohort(self) -> Cohort:
        return Cohort(self["cohort_allowlist"])

    @cached_property
    def workspace(self) -> str:
        return new_scratch_path(self.spark, "workspace")

    def output(self, name: str) -> str:
        return f"{self.workspace}/{name}"

    def catalog(self) -> Catalog:
        """Return a catalog in the workspace, seeded with the export's tables."""
        return Catalog(self.spark, self.output("catalog"), seed=self.folder)

    def tree(self, name: str) -> str:
        """Unpack a table of files into the workspace and return the root directory."""
        unpack_files(self[name], self.output(name))
        return self.output(name)

    def stream(self, name: str, *columns: str) -> DataFrame:
        """Replay a table, or selected columns, as a multi-batch stream. Duplicates may arrive in different batches."""
        position_cols = ["_metadata.file_name", "_metadata.row_index"]
        return replay_as_stream(
            self[name].select(*columns or "*"),
            self.output(f"landed_{name}"),
            by=position_cols,
        )
