"""Lossless CSV reports that preserve empty strings versus nulls, whitespace, quotes, newlines and leading zeros."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from scanledger.schemas import STAGED_STUDIES, STUDY_COUNTS
from scanledger.sources.tables import Versioned

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# The reader converts an unquoted empty field to this marker, then the marker to null. With the default
# marker (the empty string), a quoted "" would also become null.
_NULL_MARKER = "\0null\0"


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer whose output round-trips through `read_csv`."""
    return df.write.format("csv").options(**_CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or folder. Records that do not match the schema fail the job instead of becoming nulls."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, nullValue=_NULL_MARKER, mode="FAILFAST"
    )


class CsvReport(Versioned):
    """A versioned report. Each run writes a new folder of CSV files with headers."""

    def replace(self, df: DataFrame) -> DataFrame:
        """Commit `df` as the new report version and return it as read back from the written files."""
        return read_csv(self.spark, self._commit(csv_writer(df)), df.schema)

    def read(self, schema: StructType) -> DataFrame:
        """Read the latest version, or the path itself if it is an unversioned CSV file or folder."""
        paths = self.current_folders() or [self.path]
        return read_csv(self.spark, paths[-1], schema)


def write_studies_csv(staged_studies: DataFrame, path: str) -> DataFrame:
    """Write a staged study batch to CSV."""
    return CsvReport(staged_studies.sparkSession, path).replace(
        staged_studies.select(*STAGED_STUDIES.names)
    )


def scan_studies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a staged study batch with all columns as strings."""
    return CsvReport(spark, path).read(STAGED_STUDIES)


def write_study_counts_csv(ranked_df: DataFrame, path: str) -> DataFrame:
    """Write ranked study ID counts, globally sorted by `position` when the files are read in name order."""
    return CsvReport(ranked_df.sparkSession, path).replace(
        ranked_df.orderBy("position").select(*STUDY_COUNTS.names)
    )
