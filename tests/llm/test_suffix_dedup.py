import os
import random
import tracemalloc
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scanledger.llm import induced_sort
from scanledger.llm.induced_sort import sort_suffixes
from scanledger.llm.spill import SpillAllocator
from scanledger.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    collect_by_id,
    make_docs_df,
    make_dirty_docs_df,
    generate_text,
    make_corpus_with_duplicates,
)

_SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([0, 1, 255]), min_size=1, max_size=80
).map(bytes)
_PERIODIC_BYTES = st.builds(
    lambda unit, repeats, tail: unit[:5] * repeats + tail,
    _SMALL_ALPHABET_BYTES,
    st.integers(1, 30),
    _SMALL_ALPHABET_BYTES,
)
_MULTI_RUN_BYTES = st.lists(_PERIODIC_BYTES, min_size=2, max_size=4).map(
    lambda parts: b"".join(parts + parts[:2])
)


def brute_force_suffix_dedup(texts, width):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ]
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        kept_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        result[doc_id] = (
            len(data),
            len(removed_positions),
            sum(pos - 1 not in removed_positions for pos in removed_positions),
            kept_bytes,
        )
        seen.update(windows)
    return result


def collect_dedup_results(deduped_df):
    return collect_by_id(
        deduped_df.selectExpr("*", "size(spans) AS n_spans"),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept",
    )


@settings(deadline=None, max_examples=150)
@given(
    _SMALL_ALPHABET_BYTES | _PERIODIC_BYTES | _MULTI_RUN_BYTES | st.binary(min_size=1),
    st.sampled_from([1, 4, 300]),
    st.sampled_from(
        [
            SpillAllocator(),
            SpillAllocator(array_bytes=16, chunk=5),
            SpillAllocator(chunk=1),
            SpillAllocator(chunk=17),
        ]
    ),
)
def test_suffix_and_lcp_arrays_match_naive_sort(text, max_lcp, spill):
    suffixes, lcp = sort_suffixes(np.frombuffer(text, np.uint8), 256, max_lcp, spill)
    expected = sorted(text[start:] for start in range(len(text)))
    assert [text[start:] for start in suffixes] == expected
    assert lcp.tolist() == [
        min(max_lcp, len(os.path.commonprefix(pair)))
        for pair in zip([b"", *expected], expected)
    ]


@pytest.mark.parametrize("unit", [b"a", b"go ", b"again and "])
def test_induced_sort_uses_few_batches_on_periodic_text(monkeypatch, unit):
    original_pops = induced_sort._MonotonePriorityQueue.pops
    batches = []
    monkeypatch.setattr(
        induced_sort._MonotonePriorityQueue,
        "pops",
        lambda queue: (batches.append(1) or batch for batch in original_pops(queue)),
    )
    text = unit * 900 + b"z" + unit * 700 + b"!" + unit * 700
    suffixes, _ = sort_suffixes(
        np.frombuffer(text, np.uint8), 256, 50, SpillAllocator()
    )
    assert len(suffixes) == len(text) and all(
        text[a:] < text[b:] for a, b in pairwise(suffixes)
    )
    assert len(batches) < 100


def test_spilling_keeps_peak_memory_below_input_size():
    text = np.frombuffer(generate_text(random.Random(0), 60_000).encode(), np.uint8)
    tracemalloc.start()
    spilled_arrays = sort_suffixes(
        text, 256, 50, SpillAllocator(array_bytes=1 << 12, chunk=1 << 10)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(text)
    assert all(
        map(
            np.array_equal,
            spilled_arrays,
            sort_suffixes(text, 256, 50, SpillAllocator()),
        )
    )


@pytest.mark.parametrize(
    ("width", "sizes"),
    [
        (50, {}),
        (
            17,
            {
                "block_bytes": 20_000,
                "shard_bytes": 8000,
                "spill": SpillAllocator(array_bytes=4096, chunk=1000),
            },
        ),
    ],
    ids=["whole owners", "split owners on disk"],
)
def test_removed_bytes_match_brute_force(spark, width, sizes):
    texts = make_corpus_with_duplicates(width)
    assert collect_dedup_results(
        remove_repeated_bytes(make_dirty_docs_df(spark, texts), width, **sizes)
    ) == brute_force_suffix_dedup(texts, width)


def test_duplicate_span_boundaries(spark):
    shared = "".join(chr(code) for code in range(48, 98))
    texts = {
        1: f"é{shared}é",
        2: shared[:49],
        3: shared,
        4: f"x©{shared}èy",
        5: shared[::-1] * 2,
    }
    deduped_df = remove_repeated_bytes(make_docs_df(spark, texts))
    # In UTF-8, © shares its last byte and è its first byte with é, so the match splits both characters.
    assert collect_by_id(deduped_df, "text", "n_removed") == {
        1: (texts[1], 0),
        2: (texts[2], 0),
        3: ("", 50),
        4: ("xy", 52),
        5: (texts[5], 0),
    }
    assert deduped_df.columns[:4] == ["doc_id", "text", "lang", "source"]
