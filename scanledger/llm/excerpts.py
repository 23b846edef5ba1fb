"""Shard a corpus to co-locate all occurrences of a window, for the window deduplication operators.

A window is a fixed number of units (bytes or words). Its *anchor* is its minimizer: the minimum hash of
the shorter seeds inside it. Equal windows have equal anchors, so a window whose anchor occurs only once is
unique. All other windows are partitioned by their anchor's *owner*, one of the text segments containing
the anchor. Adjacent windows of a duplicated passage share an owner and are shuffled as one *excerpt*.
Hashes are used only for partitioning; each shard compares the actual text.

An owner whose text exceeds the shard size is split across several shards. The first occurrence of each
window in each split is then repartitioned by content in a second pass, so no duplicate is missed.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanledger.llm import arrays
from scanledger.llm.blocks import (
    DocumentBlocks,
    DuplicateFingerprints,
    BlockFingerprints,
    map_blocks_with_duplicates,
)
from scanledger.llm.documents import hash_partition_id, store
from scanledger.llm.spill import SpillAllocator
from scanledger.scratch import durable_checkpoint, scratch_scope
from scanledger.session import get_task_count

_SEGMENT_LENGTH = 1 << 13
_EXCERPT_WINDOWS = 1 << 11
_HASH_BATCH_SIZE = 1 << 15
_SPANS_SCHEMA = "doc_id long, start long, end long, data binary"


class TextUnits(NamedTuple):
    """Texts encoded as a ragged array with one value per unit. `cut` slices the data by start and end unit offsets."""

    values: np.ndarray
    bounds: np.ndarray
    cut: Callable[[np.ndarray, np.ndarray], pa.Array]


class Shard(NamedTuple):
    """Excerpts as a ragged byte array, with each excerpt's document ID, start offset and split-owner flag."""

    data: np.ndarray
    bounds: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    is_split: np.ndarray

    def excerpts(self, start_row: int, end_row: int) -> pa.Array:
        bounds = self.bounds[start_row : end_row + 1]
        return arrays.to_binary_array(
            self.data[bounds[0] : bounds[-1]], bounds - bounds[0]
        )


@dataclass(frozen=True)
class WindowSpec:
    """Settings for repeated-window detection. `judge` flags the units of a shard where a repeated window starts."""

    width: int
    seed: int
    within_document: bool
    units: Callable[[pa.Array], TextUnits]
    judge: Callable[[Shard], np.ndarray]
    spill: SpillAllocator = SpillAllocator()

    def __post_init__(self):
        if self.width < 2:
            raise ValueError("a window must be at least two units wide")

    def sight(self, block: pa.RecordBatch) -> BlockFingerprints:
        units = self.units(block["text"])
        anchors, starts, _ = self._anchor_runs(units)
        if self.within_document:
            # Overlapping repeats can fall within a single run, so count every occurrence of an anchor's seed.
            seed_hashes = arrays.rolling_hashes(units.values, self.seed)
            starts = np.flatnonzero(arrays.look_up(seed_hashes, anchors) >= 0)
            anchors = seed_hashes[starts]
        rows = arrays.find_row_indices(units.bounds, starts)
        doc_hashes = arrays.mix_hashes(block["doc_id"].to_numpy().view(np.uint64)).view(
            np.int64
        )
        segment_ids = (
            doc_hashes[rows] + (starts - units.bounds[rows]) // _SEGMENT_LENGTH
        )
        return BlockFingerprints(
            anchors, starts if self.within_document else rows, segment_ids
        )

    def excerpt(
        self, block: pa.RecordBatch, duplicates: DuplicateFingerprints
    ) -> pa.Table:
        units = self.units(block["text"])
        anchors, starts, ends = self._anchor_runs(units)
        indices = duplicates.find(anchors)
        starts = starts[indices >= 0]
        ends = ends[indices >= 0]
        owners = duplicates.owners[indices[indices >= 0]]
        is_run_start = arrays.run_start_mask(owners)
        is_run_start[1:] |= starts[1:] != ends[:-1]
        starts = starts[is_run_start]
        ends = ends[np.roll(is_run_start, -1)]
        owners = owners[is_run_start]

        n_excerpts = -((starts - ends) // _EXCERPT_WINDOWS)
        starts = (
            np.repeat(starts, n_excerpts)
            + arrays.concat_ranges(0 * n_excerpts, n_excerpts) * _EXCERPT_WINDOWS
        )
        ends = (
            np.minimum(starts + _EXCERPT_WINDOWS, np.repeat(ends, n_excerpts))
            + self.width
            - 1
        )
        doc_ids = block["doc_id"].to_numpy()
        spans = _build_span_batch(
            units,
            doc_ids,
            np.zeros_like(doc_ids),
            starts,
            ends,
            units.cut(starts, ends),
        )
        return pa.table(spans).append_column("owner", [np.repeat(owners, n_excerpts)])

    def judge_shard(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the spans covered by repeated windows (null `data`) and the unresolved windows (with `data`)."""
        shard = _build_shard(batches, self.spill)
        flags = self.judge(shard)
        for start_row, end_row in arrays.iter_row_ranges(
            shard.bounds, 8 * self.spill.chunk
        ):
            units = self.units(shard.excerpts(start_row, end_row))
            span_args = (
                units,
                shard.doc_ids[start_row:end_row],
                shard.starts[start_row:end_row],
            )
            is_repeated = flags[: len(units.values)]
            flags = flags[len(units.values) :]
            starts, ends = arrays.find_true_runs(is_repeated)
            yield _build_span_batch(
                *span_args,
                starts,
                ends + self.width - 1,
                pa.nulls(len(starts), pa.binary()),
            )
            is_split = np.repeat(
                shard.is_split[start_row:end_row], np.diff(units.bounds)
            )
            starts = np.flatnonzero(
                is_split
                & ~is_repeated
                & arrays.full_window_mask(units.bounds, self.width)
            )
            yield _build_span_batch(
                *span_args,
                starts,
                starts + self.width,
                units.cut(starts, starts + self.width),
            )

    def _anchor_runs(
        self, units: TextUnits
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start and exclusive end of each run of consecutive windows that share an anchor."""
        is_full_window = arrays.full_window_mask(units.bounds, self.width)
        runs = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
        for offset in range(0, len(is_full_window) - self.width + 1, _HASH_BATCH_SIZE):
            seed_hashes = arrays.rolling_hashes(
                units.values[offset : offset + _HASH_BATCH_SIZE + self.width - 1],
                self.seed,
            )
            anchors = arrays.rolling_min(seed_hashes, self.width - self.seed + 1)
            is_valid = is_full_window[offset : offset + len(anchors)]
            bounds = np.append(
                np.flatnonzero(
                    arrays.run_start_mask(anchors) | arrays.run_start_mask(is_valid)
                ),
                len(anchors),
            )
            valid_runs = np.flatnonzero(is_valid[bounds[:-1]])
            runs.append(
                (
                    anchors[bounds[valid_runs]],
                    bounds[valid_runs] + offset,
                    bounds[valid_runs + 1] + offset,
                )
            )
        return tuple(map(np.concatenate, zip(*runs)))


def find_repeated_spans(
    docs: DataFrame, spec: WindowSpec, block_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return `doc_id` and the maximal `spans` of units covered by repeated windows, for documents with repeats."""
    spark = docs.sparkSession
    data_bytes = F.sum(F.octet_length("data"))

    def plan_shards(excerpts: DataFrame) -> tuple[int, int]:
        """Return the shard count and target size, using smaller shards when that improves parallelism."""
        total_bytes = excerpts.agg(data_bytes).first()[0] or 0
        target_bytes = min(
            shard_bytes,
            max(total_bytes // get_task_count(spark), shard_bytes // 16) + 1,
        )
        return math.ceil(total_bytes / target_bytes), target_bytes

    def find_repeats(
        excerpts: DataFrame, n_shards: int, *keys: Column | str
    ) -> DataFrame:
        if not n_shards:
            return excerpts.select("doc_id", "start", "end", "data").limit(0)
        sharded = excerpts.withColumn(
            "shard", hash_partition_id(n_shards, *keys)
        ).repartitionById(n_shards, "shard")
        return store(_find_repeats_in_shards(sharded, spec))

    with scratch_scope(spark):
        blocks = DocumentBlocks(docs, block_bytes)
        excerpts = store(
            map_blocks_with_duplicates(
                blocks, spec.sight, spec.excerpt, f"{_SPANS_SCHEMA}, owner long"
            )
        )
        n_shards, target_bytes = plan_shards(excerpts)
        skewed_owners = store(
            excerpts.groupBy("owner")
            .agg(F.ceil(data_bytes / target_bytes).alias("parts"))
            .filter("parts > 1")
        )
        excerpts = excerpts.join(skewed_owners, "owner", "left").withColumn(
            "is_split", F.col("parts").isNotNull()
        )
        first_pass = find_repeats(
            excerpts,
            n_shards,
            "owner",
            hash_partition_id(F.col("parts"), "doc_id", "start"),
        )
        unresolved = first_pass.filter("data IS NOT NULL").withColumn(
            "is_split", F.lit(False)
        )
        second_pass = find_repeats(unresolved, plan_shards(unresolved)[0], "data")
        return durable_checkpoint(
            _merged(first_pass.filter("data IS NULL").union(second_pass))
        )


def spans_or_empty(spans_row: Column) -> Column:
    """Return the spans in a document's `find_repeated_spans` row, or an empty array if it has no row."""
    return F.coalesce(spans_row.spans, F.array())


def total_span_length(spans: Column) -> Column:
    """Return the total number of units in the spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _find_repeats_in_shards(excerpts: DataFrame, spec: WindowSpec) -> DataFrame:
    """Find repeats per shard. Only the earliest of identical excerpts is scanned, as the rest are full duplicates."""
    order_cols = ["doc_id", "start"] if spec.within_document else ["doc_id"]
    is_duplicate = (
        F.rank().over(Window.partitionBy("shard", "data").orderBy(*order_cols)) > 1
    )
    ranked = excerpts.withColumn("data", F.when(~is_duplicate, F.col("data")))

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        duplicate_spans = spec.spill.spool(np.int64)

        def iter_first_occurrences() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                duplicate_spans.append(
                    np.column_stack(batch.filter(batch["data"].is_null()).columns[:3])
                )
                yield batch.drop_null()

        yield from spec.judge_shard(iter_first_occurrences())
        spans = duplicate_spans.close().reshape(-1, 3)
        for chunk in spec.spill.chunks(len(spans)):
            null_data = pa.nulls(len(spans[chunk]), pa.binary())
            yield pa.record_batch(
                [*spans[chunk].T, null_data], ["doc_id", "start", "end", "data"]
            )

    projected = ranked.select("doc_id", "start", "end", "data", "is_split", "shard")
    return projected.groupBy("shard").applyInArrow(process_shard, _SPANS_SCHEMA)


def _build_shard(batches: Iterator[pa.RecordBatch], spill: SpillAllocator) -> Shard:
    spools = Shard(*map(spill.spool, [np.uint8, np.int64, np.int64, np.int64, bool]))
    size = 0
    spools.bounds.append([size])
    for batch in batches:
        data, bounds = arrays.from_binary_array(batch["data"])
        for spool, values in zip(
            spools,
            [
                data,
                bounds[1:] + size,
                batch["doc_id"],
                batch["start"],
                batch["is_split"],
            ],
        ):
            spool.append(values)
        size += len(data)
    return Shard(*(spool.close() for spool in spools))


def _build_span_batch(
    units: TextUnits,
    doc_ids: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    data: pa.Array,
) -> pa.RecordBatch:
    """Convert ranges of `units` to document-relative spans. `offsets` holds each row's start within its document."""
    rows = arrays.find_row_indices(units.bounds, starts)
    shift = offsets[rows] - units.bounds[rows]
    return pa.record_batch(
        {
            "doc_id": doc_ids[rows],
            "start": starts + shift,
            "end": ends + shift,
            "data": data,
        }
    )


def _merged(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
