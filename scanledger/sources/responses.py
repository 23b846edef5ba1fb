"""Read and write remote archive responses, which a query client lands as Parquet or JSON Lines files."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from scanledger.functions.codegen import expand_struct_once
from scanledger.operators.records import (
    ACQUISITION_TAGS,
    TagMap,
    patient_records,
    series_records,
    study_records,
)
from scanledger.schemas import RESPONSES, STRING, struct
from scanledger.scratch import materialize
from scanledger.sources.tables import load

log = logging.getLogger(__name__)

FORMATS = ("parquet", "json")
REQUIRED_FIELDS = ("seq", "run_id", "level", "status", "received_at")


def read_responses(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read landed responses, including duplicates.

    JSON Lines are parsed once, eagerly. Malformed lines are dropped with a warning; `read_response_lines` shows them.
    """
    if file_format not in FORMATS:
        raise ValueError(f"format {file_format!r} is not one of {', '.join(FORMATS)}")
    if file_format == "parquet":
        return load(spark, path, RESPONSES)
    lines = materialize(
        read_response_lines(spark, path).select("whole", *RESPONSES.names)
    )
    if malformed_count := lines.filter(~F.col("whole")).count():
        log.warning("left out %d broken lines of %s", malformed_count, path)
    return lines.filter("whole").drop("whole")


def read_response_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse every line of the JSON Lines files, adding its source `file`."""
    lines = spark.read.text(path, lineSep="\n")
    return parse_response_lines(
        lines.select(
            F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
        )
    )


def parse_response_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into the response columns and the validity flag `whole`. Also supports streaming DataFrames.

    Each line is parsed as a single-element array. Otherwise, Spark would accept a line with
    trailing text after the first object and silently discard that text.
    """
    parsed_json = F.from_json(
        F.concat(F.lit('{"objects":['), "line", F.lit("]}")),
        struct(objects=ArrayType(RESPONSES), unparsed=STRING),
        {"columnNameOfCorruptRecord": "unparsed"},
    )
    parsed_lines = lines.select("*", expand_struct_once(parsed_json))
    response = F.get("objects", 0)
    is_valid = F.col("unparsed").isNull() & (F.size("objects") == 1)
    for name in REQUIRED_FIELDS:
        is_valid &= response[name].isNotNull()
    fields = [response[name].alias(name) for name in RESPONSES.names]
    return parsed_lines.select(*lines.columns, is_valid.alias("whole"), *fields)


def response_to_json() -> Column:
    """Serialize a response as one line of JSON, with microsecond-precision timestamps."""
    return F.to_json(
        F.struct(*RESPONSES.names),
        {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    )


def write_response_lines(responses: DataFrame, path: str) -> None:
    """Write responses to a new directory as JSON Lines."""
    responses.select(response_to_json()).write.text(path)


def scan_patient_records(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read landed patient-level matches as deduplicated records."""
    return patient_records(read_responses(spark, path, file_format)).distinct()


def scan_study_records(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read landed study-level matches as deduplicated records."""
    return study_records(read_responses(spark, path, file_format)).distinct()


def scan_series_records(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    tag_map: TagMap = ACQUISITION_TAGS,
) -> DataFrame:
    """Read landed series-level matches as deduplicated records."""
    return series_records(read_responses(spark, path, file_format), tag_map).distinct()
