import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from scanledger.llm.bpe import SPLIT_PATTERN, RankQueue, Vocabulary, decode, encode
from scanledger.llm.documents import get_tokenizer_path
from tests.llm.corpora import (
    collect_by_id,
    make_dirty_docs_df,
    make_corpus_with_duplicates,
)


def make_tiktoken_encoding(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def vocabulary(request):
    return Vocabulary.read(get_tokenizer_path(request.param))


@settings(deadline=None)
@given(st.lists(st.integers(0, 299_999)))
def test_queue_pops_buckets_in_rank_order(ranks):
    queue = RankQueue(300_000)
    queue.push(np.array(ranks, int), np.arange(len(ranks)))
    for expected_rank in sorted(set(ranks)):
        rank, positions = queue.pop()
        assert (rank, sorted(positions)) == (
            expected_rank,
            [i for i, value in enumerate(ranks) if value == expected_rank],
        )
    assert not queue


def test_merge_matches_tiktoken_for_single_and_concatenated_tokens(vocabulary):
    rng = random.Random(0)
    tokens = list(filter(None, vocabulary.tokens.to_pylist()))
    pieces = [
        *tokens,
        *(token * 3 for token in tokens),
        *(b"".join(rng.sample(tokens, 3)) for _ in range(20_000)),
    ]
    merged = vocabulary.merge(pa.array(pieces)).to_pylist()
    reference_encoding = make_tiktoken_encoding(vocabulary)
    assert [
        piece
        for piece, ids in zip(pieces, merged)
        if ids != reference_encoding._encode_single_piece(piece)
    ] == []


def test_encode_matches_tiktoken_and_decode_round_trips(spark, vocabulary):
    rng = random.Random(0)
    texts = make_corpus_with_duplicates(0)
    texts[1000] = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=30_000))
    texts[1001] = (
        "It's   <|endoftext|>\r\n\r\n  I'LL pay 1234567.89€ \x1c\x1f   ends in spaces  "
    )
    texts[1002] = "".join(
        chr(code_point) + rng.choice(["", " ", "a"]) for code_point in range(1, 0x800)
    )
    encoded_df = encode(make_dirty_docs_df(spark, texts), vocabulary)
    reference_encoding = make_tiktoken_encoding(vocabulary)
    actual = collect_by_id(
        encoded_df.withColumn("bytes", decode(encoded_df.ids, vocabulary)),
        "ids",
        "bytes",
    )
    assert actual == {
        doc_id: (reference_encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in texts.items()
    }
