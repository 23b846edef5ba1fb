"""Phrase-level deduplication using Aho-Corasick matching over shards of passages.

All documents stream through `excerpts`, which routes each text segment to the only shard whose passages
it can contain. Each shard confirms which passages are duplicated, compiles them into automata and scans
its text to locate every occurrence. All occurrences except the first are removed.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanledger.llm import arrays
from scanledger.llm.blocks import BLOCK_BYTES
from scanledger.llm.documents import WORD_PATTERN, normalize_documents, enrich_documents
from scanledger.llm.excerpts import (
    Shard,
    TextUnits,
    WindowSpec,
    total_span_length,
    find_repeated_spans,
    spans_or_empty,
)


def remove_repeated_phrases(
    docs: DataFrame,
    min_words: int = 20,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = 1 << 20,
    automaton_bytes: int = 1 << 18,
) -> DataFrame:
    """Remove every word covered by a window of `min_words` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start position. Windows are matched on the original
    input, ignoring whitespace between words, and may overlap. The remaining `text` keeps its formatting.
    Adds `n_removed` and the maximal removed `spans`, both measured in words. See the package docstring for
    other edge cases. Each automaton holds about `automaton_bytes` of passages and uses 80 times that in memory.
    """
    docs = normalize_documents(docs)
    flag_duplicates = partial(
        _flag_repeated_windows, width=min_words, automaton_bytes=automaton_bytes
    )
    window_spec = WindowSpec(
        min_words, (2 * min_words + 4) // 5, True, _to_word_units, flag_duplicates
    )

    @F.arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_word_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    def build_output_columns(dedup_result: Column) -> dict[str, Column]:
        spans = spans_or_empty(dedup_result)
        text_to_clean = F.when(dedup_result.isNotNull(), F.col("text")).otherwise("")
        text = F.when(dedup_result.isNull(), F.col("text")).otherwise(
            remove_spans(text_to_clean, spans)
        )
        return {"text": text, "n_removed": total_span_length(spans), "spans": spans}

    return enrich_documents(
        docs,
        find_repeated_spans(docs, window_spec, block_bytes, shard_bytes),
        build_output_columns,
    )


def _to_word_units(texts: pa.Array) -> TextUnits:
    """Split texts into hashed words. Extracted excerpts have a single space after each word."""
    words, text_offsets = arrays.split_words(texts.cast(pa.string()))

    def extract_excerpts(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        data, byte_offsets = arrays.from_binary_array(
            pc.binary_join_element_wise(words, "", " ")
        )
        return arrays.cut(data, byte_offsets[starts], byte_offsets[ends])

    return TextUnits(arrays.hash_strings(words), text_offsets, extract_excerpts)


def _flag_repeated_windows(
    shard: Shard, width: int, automaton_bytes: int
) -> np.ndarray:
    """Return a mask of the shard's words that start a `width`-word window with an earlier occurrence."""
    excerpts = shard.excerpts(0, len(shard.doc_ids))
    units = _to_word_units(excerpts)
    passage_starts, window_counts = _find_repeated_passages(units, width)
    passages = units.cut(passage_starts, passage_starts + window_counts + width - 1)

    # Latin-1 maps each byte to one character. The newline prevents a match from spanning two excerpts.
    text = " " + b"\n ".join(excerpts.to_pylist()).decode("latin-1")
    matches = chain.from_iterable(
        automaton.iter(text) for automaton in _build_automata(passages, automaton_bytes)
    )
    match_ends, passage_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
    word_ends = (
        np.flatnonzero(shard.data == ord(" "))
        + 2 * arrays.offsets_to_row_indices(units.bounds)
        + 1
    )
    match_starts = word_ends.searchsorted(match_ends) - (
        window_counts[passage_ids] + width - 2
    )

    excerpt_indices = arrays.find_row_indices(units.bounds, match_starts)
    order = np.lexsort(
        [
            match_starts,
            shard.starts[excerpt_indices],
            shard.doc_ids[excerpt_indices],
            passage_ids,
        ]
    )
    duplicate_indices = order[~arrays.run_start_mask(passage_ids[order])]
    is_duplicate = np.zeros(len(units.values), bool)
    is_duplicate[
        arrays.concat_ranges(
            match_starts[duplicate_indices],
            window_counts[passage_ids[duplicate_indices]],
        )
    ] = True
    return is_duplicate


def _find_repeated_passages(
    units: TextUnits, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and window count of each repeated passage.

    A passage is a maximal chain of repeated windows that always occur together, so each occurrence of a
    repeated window belongs to exactly one occurrence of one passage.
    """
    window_starts = np.flatnonzero(arrays.full_window_mask(units.bounds, width))
    _, window_ids = arrays.factorize(
        arrays.rolling_hashes(units.values, width)[window_starts]
    )
    counts = np.bincount(window_ids)
    first_occurrences = arrays.min_per_group(window_ids, np.arange(len(window_ids)))
    next_ids = np.append(np.where(np.diff(window_starts) == 1, window_ids[1:], -1), -1)
    expected_next_ids = next_ids[first_occurrences]
    is_chained = (expected_next_ids >= 0) & (counts[expected_next_ids] == counts)
    is_chained[window_ids[next_ids != expected_next_ids[window_ids]]] = False
    repeated_window_starts = window_starts[first_occurrences[counts > 1]]
    is_chain_end = ~is_chained[counts > 1]
    passage_starts = repeated_window_starts[np.roll(is_chain_end, 1)]
    return passage_starts, repeated_window_starts[is_chain_end] - passage_starts + 1


def _build_automata(
    passages: pa.Array, automaton_bytes: int
) -> Iterator[ahocorasick.Automaton]:
    for start, end in arrays.iter_row_ranges(
        arrays.from_binary_array(passages)[1], automaton_bytes
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_id, passage in enumerate(passages[start:end].to_pylist(), start):
            automaton.add_word(" " + passage.decode("latin-1"), passage_id)
        automaton.make_automaton()
        yield automaton


def _remove_word_spans(text: str, spans: list[dict]) -> str:
    """Remove the words covered by `spans`, along with their trailing whitespace."""
    parts = re.split(f"({WORD_PATTERN})", text)
    boundaries = [
        0,
        *(
            2 * word_index + 1
            for span in spans
            for word_index in (span["start"], span["end"])
        ),
        len(parts),
    ]
    return "".join(
        chain.from_iterable(
            parts[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
    )
