"""Test the queries and pipeline on the sample tables, against brute-force references, and on empty tables."""

import hashlib
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from scanledger.llm import queries
from scanledger.llm.bpe import Vocabulary
from scanledger.llm.documents import store, get_tokenizer_path
from scanledger.llm.quality import BASE_COUNTS
from tests.llm import (
    test_jaccard_join,
    test_neighbours,
    test_phrase_dedup,
    test_quality,
    test_suffix_dedup,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    make_dirty_docs_df,
    generate_text,
)
from tests.llm.test_bpe import make_tiktoken_encoding
from tests.llm.test_class_lm import compute_unigram_scores
from tests.llm.test_packing import group_rows


def read_column_by_id(folder, table_name, column):
    table = pq.read_table(Path(folder, f"{table_name}.parquet"))
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def digest(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def texts(sample_export):
    return {
        doc_id: text or ""
        for doc_id, text in read_column_by_id(
            sample_export, "documents", "text"
        ).items()
    }


def test_nearest_neighbours(spark, sample_export):
    vectors = read_column_by_id(sample_export, "embeddings", "embedding")
    neighbours = test_neighbours.collect_neighbour_lists(
        queries.nearest_neighbours(spark, sample_export), vectors
    )
    expected = test_neighbours.brute_force_knn(
        vectors, [key for key in vectors if key % 20 == 0], 20
    )
    assert test_neighbours.compute_recall(neighbours, expected) >= 0.9


def test_harmonic_packing(spark, sample_export, texts):
    rows = queries.harmonic_packing(spark, sample_export).collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    chunks = group_rows(rows, "doc_id", "start")
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        assert sum(chunk.length for chunk in chunks[doc_id]) == len(token_ids)
        assert all(
            chunk.ids_crc32 == zlib.crc32(token_ids[chunk.start :][: chunk.length])
            for chunk in chunks[doc_id]
        )
    assert sum(row.length for row in rows) > 0.99 * 2048 * len(
        group_rows(rows, "sequence_id", "offset")
    )


def test_toxicity_scores(spark, sample_export, texts):
    predictions = collect_by_id(
        queries.toxicity_scores(spark, sample_export), "held_out", "predicted"
    )
    assert {doc_id: row[0] for doc_id, row in predictions.items()} == {
        doc_id: assign_fold(doc_id, 3) == 1 for doc_id in texts
    }
    labels = read_column_by_id(sample_export, "labels", "toxic")
    assert (
        np.mean(
            [
                predictions[doc_id][1] == label
                for doc_id, label in labels.items()
                if predictions[doc_id][0]
            ]
        )
        > 0.95
    )


def test_suffix_array_dedup(spark, sample_export, texts):
    result = collect_by_id(
        queries.suffix_array_dedup(spark, sample_export),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    assert result == {
        key: (*row[:3], digest(row[3]))
        for key, row in test_suffix_dedup.brute_force_suffix_dedup(texts, 50).items()
    }


def test_jaccard_components(spark, sample_export, texts):
    result = collect_by_id(
        queries.jaccard_components(spark, sample_export), "n_shingles", "component_id"
    )
    assert result == {
        doc_id: row[:2]
        for doc_id, row in test_jaccard_join.brute_force_jaccard_join(
            texts, 3, 90
        ).items()
    }


def test_class_lm_scores(spark, sample_export, texts):
    rows = queries.class_lm_scores(spark, sample_export).collect()
    expected = compute_unigram_scores(
        [text for doc_id, text in texts.items() if assign_fold(doc_id, 7) != 2], texts
    )
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert all(
        (row.n_tokens, row.n_known, row.base_score)
        == pytest.approx(expected[row.doc_id])
        for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_quality_outliers(spark, sample_export, texts):
    result = queries.quality_outliers(spark, sample_export)
    assert collect_by_id(result, *BASE_COUNTS) == {
        doc_id: test_quality.brute_force_quality_metrics(text)
        for doc_id, text in texts.items()
    }
    keep_flags = collect_by_id(result.filter("NOT base_failed"), "kept")
    labels = read_column_by_id(sample_export, "labels", "quality")
    assert (
        np.mean(
            [
                keep_flags[doc_id] == bool(label)
                for doc_id, label in labels.items()
                if doc_id in keep_flags
            ]
        )
        > 0.99
    )


def test_phrase_dedup(spark, sample_export, texts):
    result = collect_by_id(
        queries.phrase_dedup(spark, sample_export),
        "n_words",
        "n_removed",
        "kept_sha256",
    )
    expected = test_phrase_dedup.brute_force_phrase_dedup(texts, 20)
    assert result == {
        key: (n_removed + len(kept_words), n_removed, digest(" ".join(kept_words)))
        for key, (n_removed, kept_words) in expected.items()
    }


def test_bpe_round_trip(spark, sample_export, texts):
    result = collect_by_id(
        queries.bpe_round_trip(spark, sample_export),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    reference_encoding = make_tiktoken_encoding(
        Vocabulary.read(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    )
    token_ids = {
        doc_id: reference_encoding.encode_ordinary(text)
        for doc_id, text in texts.items()
    }
    assert result == {
        key: (
            len(token_ids[key]),
            digest(" ".join(map(str, token_ids[key]))),
            digest(texts[key]),
        )
        for key in texts
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_neighbours,
        queries.toxicity_scores,
        queries.class_lm_scores,
        queries.phrase_dedup,
        queries.bpe_round_trip,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, sample_export, tmp_path, query):
    for name in ["documents.parquet", "embeddings.parquet", "labels.parquet"]:
        pq.write_table(
            pq.read_schema(Path(sample_export, name)).empty_table(), tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_each_pipeline_stage_takes_effect_and_keeps_clean_documents(spark):
    rng = random.Random(0)
    clean_texts = {
        doc_id: generate_text(rng, rng.randint(200, 500)) for doc_id in range(60)
    }
    prefix = generate_text(rng, 100)
    passage = " ".join(clean_texts[3].split(" ")[:12])
    suffix = generate_text(rng, 100)
    dirty_texts = {
        100: generate_text(rng, 300).replace(" ", "### "),
        101: clean_texts[1],
        102: apply_random_edits(rng, clean_texts[2], 1).replace("\n", " "),
        103: f"{prefix}[{passage}]{suffix}",
    }
    edge_cases = {200 + i: text for i, text in enumerate(EDGE_CASE_TEXTS)}
    docs = make_dirty_docs_df(spark, clean_texts | dirty_texts | edge_cases).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    remaining_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, ""))
        assert docs.columns == corpus_pipeline.COLUMNS
        remaining_ids_by_stage.append(
            sorted(collect_by_id(docs, "text").keys() - clean_texts.keys())
        )
    assert remaining_ids_by_stage == [[101, 102, 103], [102, 103], [103], [103]]
    expected = clean_texts | {103: f"{prefix}[]{suffix}"}
    assert collect_by_id(docs, "text", "n_chars") == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }
    assert {
        row.doc_id for row in corpus_pipeline.pack_sequences(spark, docs, "").collect()
    } == expected.keys()
