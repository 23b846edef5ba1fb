"""Shared helpers for normalizing operator inputs and materializing intermediate results."""

import math
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the greatest `content` for each key.

    The key column is checked for duplicates first, to avoid shuffling the content when keys are already unique.
    """
    df = df.filter(F.col(key).isNotNull()).withColumn(key, F.col(key).cast("long"))
    if not df.groupBy(key).agg(F.count("*").alias("n")).filter("n > 1").count():
        return df
    sort_key = F.struct(content, F.to_json(F.struct("*")))
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def normalize_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by `doc_id` and replace null text with '', keeping all columns."""
    return deduplicate_by_key(docs).withColumn(
        "text", F.coalesce(F.col("text").cast("string"), F.lit(""))
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Normalize the documents and select `doc_id` and `text`."""
    return normalize_documents(docs).select("doc_id", "text")


def count_text_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def choose_partition_count(
    spark: SparkSession, total_size: int, target_size: int
) -> int:
    """Return a partition count large enough to keep each partition near `target_size` and use every core."""
    return max(
        math.ceil(total_size / target_size), spark.sparkContext.defaultParallelism
    )


def hash_partition_id(num_partitions: int | Column, *keys: str | Column) -> Column:
    """Hash `keys` to a zero-based partition id that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_partitions)).cast("int")


def hint_shuffle_hash(narrow_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting the texts. The narrow side grows with the corpus, so isn't broadcast."""
    return narrow_df.hint("shuffle_hash")


def enrich_documents(
    docs: DataFrame,
    attributes_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `attributes_df` on `doc_id` and set `build_columns(row)`, where `row` is the matched struct or null."""
    struct_col = "fact" + "_" * max(map(len, docs.columns))
    packed_df = hint_shuffle_hash(
        attributes_df.select("doc_id", F.struct("*").alias(struct_col))
    )
    return (
        docs.join(packed_df, "doc_id", "left")
        .withColumns(build_columns(F.col(struct_col)))
        .drop(struct_col)
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` and clean up its shuffle files immediately instead of waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)
