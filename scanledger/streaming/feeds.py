"""Streaming file sources that read from a landing folder."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from scanledger.schemas import RESPONSES
from scanledger.sources.responses import parse_response_lines


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in `folder` as a stream."""
    return _build_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)


def read_response_json_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream responses from JSON Lines files. Malformed lines are dropped; `load_landed_responses` collects them."""
    lines = (
        _build_stream_reader(spark, files_per_batch)
        .text(folder, lineSep="\n")
        .toDF("line")
    )
    return parse_response_lines(lines).filter("whole").select(*RESPONSES.names)


def replay_as_stream(
    df: DataFrame, folder: str, num_batches: int = 3, by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` unchanged to a new folder and stream it in `num_batches` micro-batches to backfill a job.

    Rows are bucketed by a hash of the `by` columns, or of all non-map columns by default. Row order is arbitrary,
    and no job depends on it. Each bucket is written with a filter, which avoids a sort or shuffle.
    """
    spark = df.sparkSession
    hash_columns = by or [name for name, dtype in df.dtypes if "map<" not in dtype]
    bucket = F.pmod(F.xxhash64(*hash_columns), F.lit(num_batches))
    for bucket_id in range(num_batches):
        df.filter(bucket == bucket_id).write.parquet(
            folder, mode="append" if bucket_id else "error"
        )
    files = spark.read.schema(df.schema).parquet(folder).inputFiles()
    return read_parquet_stream(
        spark, folder, df.schema, math.ceil(len(files) / num_batches)
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a stream reader with `maxFileAge` effectively disabled.

    By default Spark ignores files over a week older than the newest one, which could drop late-arriving copies.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
