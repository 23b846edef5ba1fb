"""Exact substring deduplication across documents, using one suffix array per shard.

`excerpts` shards the corpus so that identical substrings are co-located. `induced_sort` then sorts each
shard's suffixes, which makes suffixes with a common prefix adjacent.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanledger.llm import arrays
from scanledger.llm.blocks import BLOCK_BYTES
from scanledger.llm.documents import normalize_documents, enrich_documents
from scanledger.llm.excerpts import (
    Shard,
    TextUnits,
    WindowSpec,
    total_span_length,
    find_repeated_spans,
    spans_or_empty,
)
from scanledger.llm.induced_sort import sort_suffixes
from scanledger.llm.spill import SpillAllocator

_SEPARATOR = 0xFF


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = 4 << 20,
    spill: SpillAllocator = SpillAllocator(),
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also occurs in a document with a smaller id.

    Substrings are matched against the original input, never span documents, and may overlap. Repeats within
    a single document are kept, as is any text shorter than `min_bytes`. Adds `n_bytes`, `n_removed`, the
    maximal removed `spans` and the remaining bytes as `kept`. The new `text` is `kept` without any multi-byte
    characters split by a span boundary. See the package docstring for other edge cases.

    `shard_bytes` may far exceed executor memory, because `spill` controls what a task holds in memory.
    """
    docs = normalize_documents(docs)
    flag_repeats = partial(_flag_repeated_windows, width=min_bytes, spill=spill)
    # Shorter seeds need fewer anchors, but would cause too many chance matches in a large corpus.
    window_spec = WindowSpec(
        min_bytes, 2 * min_bytes // 3, False, _to_byte_units, flag_repeats, spill
    )

    @F.arrow_udf("binary")
    def extract_retained_bytes(data: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _iter_retained_segments(data, spans)), pa.binary()
        )

    @F.arrow_udf("string")
    def extract_retained_text(data: pa.Array, spans: pa.Array) -> pa.Array:
        decoded = (
            "".join(segment.decode(errors="ignore") for segment in segments)
            for segments in _iter_retained_segments(data, spans)
        )
        return pa.array(decoded, pa.string())

    def build_output_columns(repeats: Column) -> dict[str, Column]:
        data = F.col("text").cast("binary")
        spans = spans_or_empty(repeats)
        udf_input = F.when(repeats.isNotNull(), data).otherwise(F.lit(b""))
        return {
            "text": F.when(repeats.isNull(), F.col("text")).otherwise(
                extract_retained_text(udf_input, spans)
            ),
            "n_bytes": F.octet_length(data).cast("long"),
            "n_removed": total_span_length(spans),
            "spans": spans,
            "kept": F.when(repeats.isNull(), data).otherwise(
                extract_retained_bytes(udf_input, spans)
            ),
        }

    return enrich_documents(
        docs,
        find_repeated_spans(docs, window_spec, block_bytes, shard_bytes),
        build_output_columns,
    )


def _to_byte_units(texts: pa.Array) -> TextUnits:
    data, offsets = arrays.from_binary_array(texts)
    return TextUnits(data, offsets, partial(arrays.cut, data))


def _flag_repeated_windows(
    shard: Shard, width: int, spill: SpillAllocator
) -> np.ndarray:
    """Return a mask of the shard offsets whose `width`-byte window also occurs in a document with a smaller id."""
    delimited_chunks = (
        np.insert(
            shard.data[shard.bounds[a] : shard.bounds[b]],
            shard.bounds[a:b] - shard.bounds[a],
            _SEPARATOR,
        )
        for a, b in arrays.iter_row_ranges(shard.bounds, spill.chunk)
    )
    suffix_array, lcp = sort_suffixes(
        spill.concatenate(delimited_chunks, np.uint8), 256, width, spill
    )
    shifted_offsets = (
        shard.bounds[chunk] + np.arange(chunk.start, chunk.stop)
        for chunk in spill.chunks(len(shard.bounds))
    )
    separator_offsets = spill.concatenate(shifted_offsets, np.int64)

    def iter_matches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the group ids, offsets and document ids of suffixes that share `width` bytes with an adjacent suffix.

        Matches that cross an excerpt boundary are excluded.
        """
        n_groups = 0
        for chunk in spill.chunks(len(suffix_array)):
            matches_previous = lcp[chunk] == width
            is_group_start = (
                np.append(matches_previous[1:], lcp[chunk.stop % len(lcp)] == width)
                & ~matches_previous
            )
            match_indices = np.flatnonzero(matches_previous | is_group_start)
            group_ids = (n_groups + np.cumsum(is_group_start))[match_indices]
            starts = suffix_array[chunk][match_indices]
            rows = arrays.find_row_indices(separator_offsets, starts)
            in_bounds = (starts > separator_offsets[rows]) & (
                starts + width <= separator_offsets[rows + 1]
            )
            yield group_ids[in_bounds], (starts - rows - 1)[in_bounds], shard.doc_ids[
                rows[in_bounds]
            ]
            n_groups += np.count_nonzero(is_group_start)

    min_doc_ids = spill.zeros(len(suffix_array) // 2 + 1, np.int64)
    min_doc_ids.fill(np.iinfo(np.int64).max)
    for groups, _, doc_ids in iter_matches():
        np.minimum.at(min_doc_ids, groups, doc_ids)
    is_repeated = spill.zeros(len(shard.data), bool)
    for groups, offsets, doc_ids in iter_matches():
        is_repeated[offsets] = doc_ids > min_doc_ids[groups]
    return is_repeated


def _iter_retained_segments(
    texts: pa.Array, removed_spans: pa.Array
) -> Iterator[list[bytes]]:
    for data, spans in zip(texts.to_pylist(), removed_spans.to_pylist()):
        offsets = [
            0,
            *(offset for span in spans for offset in (span["start"], span["end"])),
            len(data),
        ]
        yield [data[start:end] for start, end in zip(offsets[::2], offsets[1::2])]
