"""Line-level deduplication using content-defined chunking.

A rolling hash is computed over each text's line hashes, and a chunk ends at a local minimum of that
hash. Boundaries depend only on nearby lines, so a block that appears at different offsets in two texts
is chunked the same way in both. Where hashes tie, as in a run of identical lines, the run is split into
minimum-size chunks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanledger.llm.documents import (
    normalize_documents,
    hint_shuffle_hash,
    store,
    enrich_documents,
)
from scanledger.scratch import durable_checkpoint, scratch_scope

# Matches a non-blank line and its trailing blank lines. The first match also includes leading blank lines.
_LINE_PATTERN = (
    r"(?:\A|\n)([\x20\x09-\x0D]*+[^\n]*+(?:\n[\x20\x09\x0B-\x0D]*+(?=\n|\z))*+)"
)

# The modulus and multiplier of the polynomial rolling hash.
_HASH_MODULUS = (1 << 31) - 1
_HASH_BASE = 48271


def split_line_chunks(docs: DataFrame, window: int = 2, radius: int = 1) -> DataFrame:
    """Split each text into content-defined chunks that together cover the whole text.

    Returns `doc_id`, `first_line` (zero-based), `n_lines` and the `chunk` text.

    The rolling hash spans `window` lines, and a boundary is a local minimum within `radius` lines on either
    side. Chunks therefore average 2 * radius + 1 lines, and have more than `radius` lines unless the whole
    text is shorter. In a run of tied hashes, every position that satisfies this minimum size is a boundary.
    """
    lines, line_hashes, rolling_hashes, boundaries = map(
        F.col, ["lines", "hashes", "rolled", "cuts"]
    )

    def rolling_hash(acc: Column, line_index: Column) -> Column:
        for lag in range(1, window):
            acc = (
                acc * _HASH_BASE
                + F.coalesce(F.get(line_hashes, line_index - lag), F.lit(0))
            ) % _HASH_MODULUS
        return acc

    def mark_candidate_boundary(position: Column) -> Column:
        is_interior = (position > radius) & (position < F.size(rolling_hashes) - radius)
        current_hash = F.get(rolling_hashes, position - 1)
        is_local_min = F.lit(True)
        is_in_run = F.lit(False)
        for offset in range(1, radius + 1):
            is_local_min &= current_hash <= F.least(
                F.get(rolling_hashes, position - 1 - offset),
                F.get(rolling_hashes, position - 1 + offset),
            )
        # Two tied hashes span window + 1 identical lines; positions between and around them belong to the run.
        for offset in range(-1, window + 1):
            is_in_run |= F.get(rolling_hashes, position + offset) == F.get(
                rolling_hashes, position + offset - 1
            )
        return F.when(is_interior & (is_local_min | is_in_run), "x").otherwise("-")

    def boundary_or_null(marker: Column, position: Column) -> Column:
        return F.when(
            (position == 0) | (position == F.size(rolling_hashes)) | (marker == "x"),
            position,
        )

    def build_chunk(end: Column, chunk_index: Column) -> Column:
        start = boundaries[chunk_index]
        text = F.array_join(F.slice(lines, start + 1, end - start), "\n")
        return F.struct(
            start.alias("first_line"),
            (end - start).alias("n_lines"),
            text.alias("chunk"),
        )

    ends_in_run = F.get(rolling_hashes, F.size(rolling_hashes) - 1) == F.get(
        rolling_hashes, F.size(rolling_hashes) - 2
    )
    markers = _enforce_boundary_spacing(
        F.array_join(
            F.transform(
                F.sequence(F.lit(0), F.size(rolling_hashes)), mark_candidate_boundary
            ),
            "",
        ),
        ends_in_run,
        radius,
    )
    return (
        docs.select("doc_id", _extract_lines().alias("lines"))
        .withColumn(
            "hashes",
            F.transform(
                lines, lambda line: F.pmod(F.xxhash64(line), F.lit(_HASH_MODULUS))
            ),
        )
        .withColumn("rolled", F.transform(line_hashes, rolling_hash))
        .withColumn(
            "cuts",
            F.filter(F.transform(F.split(markers, ""), boundary_or_null), F.isnotnull),
        )
        .select(
            "doc_id",
            F.inline_outer(
                F.transform(F.slice(boundaries, 2, F.size(boundaries)), build_chunk)
            ),
        )
    )


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1
) -> DataFrame:
    """Remove duplicate multi-line chunks, keeping the first occurrence in the corpus.

    Occurrences are ordered by document id, then by position. Hashes only select candidates; a chunk is
    removed only if it is byte-identical to an earlier one. A single-line text is never changed, and an
    exact duplicate of a multi-line text becomes ''. Adds `n_removed_chunks` and `n_removed_lines`. See
    the package docstring for other edge cases.
    """
    docs = normalize_documents(docs)
    position = F.struct("doc_id", "first_line")
    chunks = (
        split_line_chunks(docs, window, radius)
        .filter("n_lines > 1")
        .withColumn("hash", F.xxhash64("chunk"))
    )
    duplicate_hashes = chunks.groupBy("hash").count().filter("count > 1").select("hash")
    with scratch_scope(docs.sparkSession):
        # Both joins read materialized inputs, which lets adaptive execution split partitions skewed by a hot chunk.
        candidates = store(
            chunks.join(hint_shuffle_hash(store(duplicate_hashes)), "hash", "left_semi")
        )
        first_occurrences = store(
            candidates.groupBy("hash", "chunk").agg(F.min(position).alias("first"))
        )
        duplicates = candidates.join(first_occurrences, ["hash", "chunk"]).filter(
            position > F.col("first")
        )
        line_indices = F.sequence(
            "first_line", F.col("first_line") + F.col("n_lines") - 1
        )
        removed = durable_checkpoint(
            duplicates.groupBy("doc_id").agg(
                F.collect_list(line_indices).alias("chunks")
            )
        )
    return enrich_documents(docs, removed, _chunk_removal_columns)


def _extract_lines() -> Column:
    return F.regexp_extract_all("text", F.lit(_LINE_PATTERN), 1)


def _enforce_boundary_spacing(
    markers: Column, ends_in_run: Column, radius: int
) -> Column:
    """Clear candidate boundaries ("x" in the `markers` string) that are too close together due to hash ties.

    Runs are spaced from their start. A run that ends the text is spaced from its end instead, because
    leftover lines would have no following chunk to merge into.
    """
    spaced_marker = "x" + "-" * radius
    reversed_markers = F.regexp_replace(
        F.reverse(markers),
        rf"\G(\A-{{{radius + 1}}})?x{{{radius + 1}}}",
        f"$1{spaced_marker}",
    )
    return F.regexp_replace(
        F.when(ends_in_run, F.reverse(reversed_markers)).otherwise(markers),
        "x" + "." * radius,
        spaced_marker,
    )


def _chunk_removal_columns(removed: Column) -> dict[str, Column]:
    removed_indices = F.flatten(removed.chunks)

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per remaining line.
    deduplicated_text = F.transform(F.array(_extract_lines()), join_remaining_lines)[0]
    return {
        "text": F.when(removed.isNull(), F.col("text")).otherwise(deduplicated_text),
        "n_removed_chunks": F.coalesce(F.array_size(removed.chunks), F.lit(0)).cast(
            "long"
        ),
        "n_removed_lines": F.coalesce(F.array_size(removed_indices), F.lit(0)).cast(
            "long"
        ),
    }
