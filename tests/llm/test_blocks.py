"""Test the relay stage between blocks and buckets, which normally runs only on multi-gigabyte corpora."""

import pyarrow as pa
import pytest

from scanledger.llm import blocks, class_lm
from scanledger.llm.jaccard_join import jaccard_join
from scanledger.llm.phrase_dedup import remove_repeated_phrases
from scanledger.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import make_docs_df, make_corpus_with_duplicates


def make_scorer_trained_on_half(docs_df):
    model = class_lm.fit(docs_df.filter("doc_id % 2 = 0"), classes=4, max_passes=1)
    return lambda df, block_bytes: class_lm.score(df, model, block_bytes)


@pytest.mark.parametrize(
    "operator",
    [remove_repeated_bytes, remove_repeated_phrases, jaccard_join, class_lm.score],
)
def test_relayed_shuffle_matches_direct_shuffle(spark, monkeypatch, operator):
    docs_df = make_docs_df(spark, make_corpus_with_duplicates(3))
    apply = (
        make_scorer_trained_on_half(docs_df) if operator is class_lm.score else operator
    )
    direct_rows = apply(docs_df, block_bytes=4000).orderBy("doc_id").collect()
    monkeypatch.setattr(blocks, "DIRECT_BLOCKS", 0)
    assert apply(docs_df, block_bytes=4000).orderBy("doc_id").collect() == direct_rows
    assert len(direct_rows) == docs_df.count()


def test_hot_key_reaches_its_bucket_once_per_relay_group(spark, monkeypatch):
    doc_blocks = blocks.DocumentBlocks(
        spark.range(2000).selectExpr("id AS doc_id", "'x' AS text"), block_bytes=20
    )
    original_consult = doc_blocks.consult
    received_key_counts = []

    def consult_spy(query, process_block, schema):
        def answer_spy(reports_df):
            received_key_counts.append(
                reports_df.selectExpr("sum(size(key))").first()[0]
            )
            return query.answer(reports_df)

        return original_consult(
            query._replace(answer=answer_spy), process_block, schema
        )

    def make_constant_fingerprints(block):
        doc_ids = block["doc_id"].to_numpy()
        return blocks.BlockFingerprints(
            (0 * doc_ids + 7).view("uint64"), doc_ids, doc_ids
        )

    def build_duplicates_table(block, duplicates):
        return pa.table({"owner": duplicates.owners, "copies": duplicates.counts})

    monkeypatch.setattr(blocks, "DIRECT_BLOCKS", 0)
    monkeypatch.setattr(doc_blocks, "consult", consult_spy)
    assert (
        blocks.map_blocks_with_duplicates(
            doc_blocks,
            make_constant_fingerprints,
            build_duplicates_table,
            "owner long, copies long",
        ).collect()
        == [(0, 2000)] * 100
    )
    assert received_key_counts == [10]
