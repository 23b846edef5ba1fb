"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage except the last takes and returns `doc_id`, `text`, `lang`, `source` and `n_chars`; other columns
are dropped. Stages that rewrite text recompute `n_chars` and drop documents with no remaining words. Null
and duplicate values are handled as described in `scanledger.llm`, and empty input produces empty output.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.functions.codegen import expand_struct_once
from scanledger.llm.documents import (
    WORD_PATTERN,
    normalize_documents,
    hint_shuffle_hash,
    store,
)
from scanledger.llm.jaccard_join import jaccard_join
from scanledger.llm.line_chunks import remove_repeated_chunks
from scanledger.llm.packing import assign_sequences, pad_sequences
from scanledger.llm.quality import evaluate_quality
from scanledger.llm.queries import (
    build_packing_manifest,
    read_table,
    build_token_pieces,
)
from scanledger.llm.suffix_dedup import remove_repeated_bytes
from scanledger.scratch import durable_checkpoint, scratch_scope
from scanledger.session import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outliers for their language and source."""
    return _filter_by_doc_ids(docs, evaluate_quality(docs).filter("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks that already occur earlier in the corpus."""
    return _finalize_rewritten_docs(remove_repeated_chunks(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return _filter_by_doc_ids(
        docs, jaccard_join(docs, count_links=False).filter("doc_id = component_id")
    )


def drop_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 50 bytes that occur in an earlier document."""
    return _finalize_rewritten_docs(remove_repeated_bytes(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into 2,048-token sequences."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    with scratch_scope(spark):
        for _, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir))
        return durable_checkpoint(docs)


def prepare(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write each cleaning stage's documents and the final padded `sequences` of token IDs under `output`."""
    docs = read_table(spark, data_dir)
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    pad_sequences(assign_sequences(build_token_pieces(docs))).write.parquet(
        f"{output}/sequences"
    )


def _filter_by_doc_ids(docs: DataFrame, selected: DataFrame) -> DataFrame:
    return normalize_documents(docs.select(*COLUMNS)).join(
        hint_shuffle_hash(selected.select("doc_id")), "doc_id", "left_semi"
    )


def _finalize_rewritten_docs(docs: DataFrame) -> DataFrame:
    docs = docs.select(expand_struct_once(F.struct(*COLUMNS)))
    return docs.filter(F.col("text").rlike(WORD_PATTERN)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=prepare.__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the results")
    prepare(build_session(), **vars(parser.parse_args()))
