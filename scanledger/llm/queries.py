"""Queries that run each operator with its production settings on the full table in `data_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.llm import (
    bpe,
    class_lm,
    line_chunks,
    neighbours,
    packing,
    quality,
    toxicity,
)
from scanledger.llm.documents import WORD_PATTERN, get_tokenizer_path
from scanledger.llm.jaccard_join import jaccard_join
from scanledger.llm.phrase_dedup import remove_repeated_phrases
from scanledger.llm.suffix_dedup import remove_repeated_bytes


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def build_token_pieces(docs: DataFrame) -> DataFrame:
    return packing.tokenize_into_pieces(docs, get_tokenizer_path("word_bpe_49k.json"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the sequence assignment of each document piece, with a checksum in place of its token ids."""
    checksummed_pieces = build_token_pieces(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_sequences(checksummed_pieces)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the pieces of all documents into 2,048-token sequences and return the manifest."""
    return build_packing_manifest(read_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for evaluation."""
    docs = read_table(spark, data_dir)
    is_held_out = _assign_fold(3) == 1
    scored_docs = toxicity.score(
        docs,
        toxicity.fit(docs, read_table(spark, data_dir, "labels").filter(~is_held_out)),
    )
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "n_clauses",
        "worst_clause",
    )


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove multi-line chunks that occur earlier in the corpus from each document's text.

    Only whole chunks are removed, so the edges of a duplicated block may remain, as do most lines in
    blocks of two to five lines.
    """
    deduplicated = line_chunks.remove_repeated_chunks(read_table(spark, data_dir))
    return deduplicated.select("doc_id", "n_removed_chunks", "n_removed_lines", "text")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remainder."""
    return remove_repeated_bytes(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir), shingle_words=3, percent=90, count_links=False
    )


def class_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model, holding out a seventh of them from training."""
    docs = read_table(spark, data_dir)
    is_held_out = _assign_fold(7) == 2
    model = class_lm.fit(docs.filter(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return class_lm.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality checks for its language and source."""
    return quality.evaluate_quality(read_table(spark, data_dir))


def phrase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 20-word phrases that occur earlier, and hash the remainder."""
    deduplicated = remove_repeated_phrases(read_table(spark, data_dir))
    return deduplicated.withColumn(
        "words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    ).select(
        "doc_id",
        (F.size("words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("words", " "), 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.read(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    return bpe.encode(read_table(spark, data_dir), vocabulary, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
