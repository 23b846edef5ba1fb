from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scanledger.llm.documents import get_tokenizer_path
from scanledger.llm.packing import (
    assign_sequences,
    tokenize_into_pieces,
    pad_sequences,
    compute_piece_lengths,
)
from tests.llm.corpora import make_dirty_docs_df, make_corpus_with_duplicates


def group_rows(rows, key_column, offset_column):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[offset_column]):
        groups[row[key_column]].append(row)
    for pieces in groups.values():
        assert [piece[offset_column] for piece in pieces] == [
            0,
            *accumulate(piece["length"] for piece in pieces[:-1]),
        ]
    return groups


def decode_token_ids(pieces):
    return np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()


@given(
    st.integers(1, 20_000), st.sampled_from([1, 7, 2048]), st.sampled_from([0, 0.01, 1])
)
def test_piece_lengths_preserve_token_count_and_respect_max_waste(
    n_tokens, capacity, max_waste
):
    lengths = compute_piece_lengths(n_tokens, capacity, max_waste)
    assert sum(lengths) == n_tokens
    assert (
        sum(capacity // (capacity // length) - length for length in lengths)
        <= max_waste * n_tokens
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_contain_every_token_exactly_once(spark, name):
    texts = make_corpus_with_duplicates(0) | {
        1000: "ΟΔΟΣ e ́ it 's<|endoftext|>x <|startoftext|> 12"
    }
    packed_df = assign_sequences(
        tokenize_into_pieces(
            make_dirty_docs_df(spark, texts), get_tokenizer_path(name), 256
        ),
        256,
        lane_pieces=300,
    )
    rows = packed_df.collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    assert {
        doc_id: decode_token_ids(pieces)
        for doc_id, pieces in group_rows(rows, "doc_id", "start").items()
    } == expected
    assert all(row.doc_tokens == len(expected[row.doc_id]) for row in rows)

    sequences = {
        sequence_id: decode_token_ids(pieces)
        for sequence_id, pieces in group_rows(rows, "sequence_id", "offset").items()
    }
    assert max(map(len, sequences.values())) == 256
    assert sum(map(len, sequences.values())) > 0.98 * 256 * len(sequences)
    padded = {
        row.sequence_id: decode_token_ids([row])
        for row in pad_sequences(packed_df, 256, pad_id=9).collect()
    }
    assert padded == {
        sequence_id: ids + [9] * (256 - len(ids)) * (len(ids).bit_count() > 1)
        for sequence_id, ids in sequences.items()
    }


def test_size_class_determines_pieces_per_bin_regardless_of_partitioning(spark):
    lengths = [60] * 3 + [34, 40, 45, 50] * 3 + [21, 25] * 8 + [10] * 3
    pieces_df = spark.createDataFrame(
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        ["doc_id", "start", "length"],
    )
    packed_rows = assign_sequences(pieces_df, 100).collect()
    size_classes = [
        [100 // piece.length for piece in bin_pieces]
        for bin_pieces in group_rows(packed_rows, "sequence_id", "offset").values()
    ]
    assert sorted(size_classes) == [[1]] * 3 + [[2] * 2] * 6 + [[4] * 4] * 4 + [
        [10] * 3
    ]
    assert sorted(assign_sequences(pieces_df.repartition(3), 100).collect()) == sorted(
        packed_rows
    )
