"""Corpus-wide key lookups for blocks of documents, without shuffling one row per key.

Documents are hash-partitioned into blocks of a few megabytes. Each block deduplicates its keys, such as words or
fingerprints, and sends them as lists to hash buckets. Each bucket returns one response row per block.
A key that appears in every document therefore reaches its bucket once per block, not once per document.

With very many blocks, these lists would shrink to single keys, and even one request per block would be too many.
Blocks are then grouped by `team` and buckets by `lane`, with about sqrt(number of blocks) groups of each.
One relay per (team, lane) merges its blocks' keys, sends requests as a single block, and routes the responses back.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.llm import arrays
from scanledger.llm.documents import (
    choose_partition_count,
    hash_partition_id,
    count_text_bytes,
)

BLOCK_BYTES = 4 << 20

# Above this block count, each list holds only a few keys and per-row overhead outweighs the cost of a relay stage.
DIRECT_BLOCKS = 1 << 14

KeyExtractor = Callable[[pa.RecordBatch], tuple[pa.Table, np.ndarray]]


class BucketLookup(NamedTuple):
    """Callbacks and request schema that define a lookup from blocks to hash buckets.

    - `keys_of` returns a block's key table and each key's bucket; `lists` is that table's schema as array columns.
    - `answer` maps request rows (`bucket`, `block` and those arrays) to response rows built by `pack_responses`.
    - `merge` combines the keys of several blocks into a single block's request, including each key's `bucket`.
    - `spread` takes the original keys and the responses to the merged request, and returns responses per `block`.
    """

    keys_of: KeyExtractor
    lists: str
    answer: Callable[[DataFrame], DataFrame]
    merge: Callable[[pa.Table], pa.Table]
    spread: Callable[[pa.Table, pa.Table], pa.Table]


class DocumentBlocks:
    """Documents hash-partitioned into blocks. Passes within the same job reuse one shuffle of the texts."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        self.count = choose_partition_count(
            docs.sparkSession, count_text_bytes(docs), block_bytes
        )
        self.rows = docs.select(
            hash_partition_id(self.count, "doc_id").alias("block"), "doc_id", "text"
        ).repartition("block")

    def consult(
        self,
        lookup: BucketLookup,
        block_fn: Callable[[pa.RecordBatch, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `block_fn` to each block and its unpacked lookup responses. Relaying does not affect the results."""
        if self.count <= DIRECT_BLOCKS:
            responses_df = lookup.answer(
                self._ask(lookup.keys_of, lookup.lists, "bucket")
            ).drop("bucket")
        else:
            responses_df = self._relayed(lookup)

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return block_fn(_to_sorted_batch(block), unpack_rows(responses))

        return (
            self.rows.groupBy("block")
            .cogroup(responses_df.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def _ask(
        self, extract_keys: KeyExtractor, list_schema: str, target_col: str
    ) -> DataFrame:
        def build_requests(block: pa.Table) -> pa.Table:
            return _add_sender_column(
                pack_rows(*extract_keys(_to_sorted_batch(block)), target_col),
                "block",
                block["block"][0],
            )

        return self.rows.groupBy("block").applyInArrow(
            build_requests, f"{target_col} int, {list_schema}, block int"
        )

    def _relayed(self, lookup: BucketLookup) -> DataFrame:
        extract_keys, list_schema, build_responses, merge_requests, expand_responses = (
            lookup
        )
        num_groups = math.isqrt(self.count)

        def extract_keys_by_lane(block: pa.RecordBatch) -> tuple[pa.Table, np.ndarray]:
            keys, bucket_ids = extract_keys(block)
            return (
                keys.append_column("bucket", pa.array(bucket_ids, pa.int32())),
                bucket_ids % num_groups,
            )

        def forward_requests(requests: pa.Table) -> pa.Table:
            return _add_sender_column(
                _pack_by_column(
                    merge_requests(unpack_rows(requests.sort_by("block"))), "bucket"
                ),
                "block",
                requests["team"][0],
            )

        def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            return _pack_by_column(
                expand_responses(
                    unpack_rows(requests.sort_by("block")), unpack_rows(responses)
                ),
                "block",
            )

        requests_df = self._ask(
            extract_keys_by_lane, f"{list_schema}, bucket array<int>", "lane"
        )
        relay_groups = (
            requests_df.withColumn("team", F.col("block") % num_groups)
            .repartition("team", "lane")
            .groupBy("team", "lane")
        )
        responses_df = build_responses(
            relay_groups.applyInArrow(
                forward_requests, f"bucket int, {list_schema}, block int"
            )
        )
        relay_responses_df = responses_df.withColumn(
            "lane", F.col("bucket") % num_groups
        ).withColumnRenamed("block", "team")
        return relay_groups.cogroup(
            relay_responses_df.groupBy("team", "lane")
        ).applyInArrow(route_responses, responses_df.drop("bucket").schema)


def pack_responses(answers: pa.Table, requests: pa.Table) -> pa.Table:
    """Pack a bucket's responses to `requests` into one row per `block`, with list columns followed by `bucket`."""
    return _add_sender_column(
        _pack_by_column(answers, "block"), "bucket", pc.min(requests["bucket"])
    )


def pack_rows(table: pa.Table, target_ids: np.ndarray, name: str) -> pa.Table:
    """Group `table` into one row per target id (stored in column `name`), collecting each column into a list."""
    sort_keys = np.sort(target_ids.astype(np.int64) << 32 | np.arange(len(target_ids)))
    table, target_ids = table.take(sort_keys & 0xFFFFFFFF), (sort_keys >> 32).astype(
        np.int32
    )
    offsets = np.append(
        np.flatnonzero(arrays.run_start_mask(target_ids)), len(target_ids)
    )
    list_columns = {
        column: arrays.to_list_array(table[column].combine_chunks(), offsets)
        for column in table.column_names
    }
    return pa.table({name: target_ids[offsets[:-1]], **list_columns})


def unpack_rows(packed: pa.Table) -> pa.Table:
    """Explode the list columns into one row per element, repeating the other columns."""
    list_columns = [
        field.name for field in packed.schema if pa.types.is_list(field.type)
    ]
    parent_indices = np.repeat(
        np.arange(len(packed)), pc.list_value_length(packed[list_columns[0]]).to_numpy()
    )
    columns = [
        (
            pc.list_flatten(packed[name])
            if name in list_columns
            else packed[name].take(parent_indices)
        )
        for name in packed.column_names
    ]
    return pa.table(columns, packed.column_names)


def _pack_by_column(table: pa.Table, name: str) -> pa.Table:
    return pack_rows(table.drop_columns(name), table[name].to_numpy(), name)


def _add_sender_column(table: pa.Table, name: str, sender_id: pa.Scalar) -> pa.Table:
    return table.append_column(name, pa.repeat(sender_id, len(table)))


def _to_sorted_batch(block: pa.Table) -> pa.RecordBatch:
    """Return the block as one batch sorted by `doc_id`, so that every pass sees the same row order."""
    return block.sort_by("doc_id").combine_chunks().to_batches()[0]


class BlockFingerprints(NamedTuple):
    """A block's fingerprints. A duplicate occurs at two distinct `places`; its owner is its minimum `claims` value."""

    fingerprints: np.ndarray
    places: np.ndarray
    claims: np.ndarray


class DuplicateFingerprints(NamedTuple):
    """The truncated fingerprints of a block that are duplicated anywhere in the corpus."""

    keys: np.ndarray
    owners: np.ndarray
    counts: np.ndarray
    buckets: int

    def find(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the index of each fingerprint in these arrays, or -1 if it is unique."""
        return arrays.look_up(
            _truncate_fingerprints(fingerprints, self.buckets), self.keys
        )


def _truncate_fingerprints(fingerprints: np.ndarray, num_buckets: int) -> np.ndarray:
    """Reduce each fingerprint to a bucket id followed by a 32-bit key. Only the key is sent to the bucket.

    Bucket size stays constant as the corpus grows, so the false positive rate stays at about 1 in 10,000.
    """
    return (arrays.mix_hashes(fingerprints) % np.uint64(num_buckets << 32)).view(
        np.int64
    )


def map_blocks_with_duplicates(
    blocks: DocumentBlocks,
    fingerprint_fn: Callable[[pa.RecordBatch], BlockFingerprints],
    block_fn: Callable[[pa.RecordBatch, DuplicateFingerprints], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `block_fn` to each block and its duplicate fingerprints."""
    num_buckets = blocks.count

    def extract_keys(block: pa.RecordBatch) -> tuple[pa.Table, np.ndarray]:
        occurrences = fingerprint_fn(block)
        distinct_keys, group_ids = arrays.factorize(
            _truncate_fingerprints(occurrences.fingerprints, num_buckets)
        )
        duplicate_group_ids = group_ids[
            occurrences.places
            != arrays.min_per_group(group_ids, occurrences.places)[group_ids]
        ]
        counts = 1 + np.bincount(
            duplicate_group_ids, minlength=len(distinct_keys)
        ).astype(np.int32)
        owners = arrays.min_per_group(group_ids, occurrences.claims)
        return (
            pa.table(
                {
                    "key": distinct_keys.astype(np.int32),
                    "owner": owners,
                    "count": counts,
                }
            ),
            distinct_keys >> 32,
        )

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        requests = unpack_rows(bucket)
        keys = _combine_bucket_and_key(requests)
        _, group_ids, owners, counts = _aggregate_by_key(keys, requests)
        responses = pa.table(
            {
                "key": keys,
                "owner": owners[group_ids],
                "count": counts[group_ids],
                "block": requests["block"],
            }
        )
        return pack_responses(responses.filter(counts[group_ids] > 1), bucket)

    def build_responses(reports: DataFrame) -> DataFrame:
        list_schema = "key array<long>, owner array<long>, count array<long>"
        return reports.groupBy("bucket").applyInArrow(
            find_duplicates, f"block int, {list_schema}, bucket int"
        )

    def process_block(block: pa.RecordBatch, answers: pa.Table) -> pa.Table:
        return block_fn(
            block,
            DuplicateFingerprints(
                *(answers[name].to_numpy() for name in ("key", "owner", "count")),
                num_buckets,
            ),
        )

    lookup = BucketLookup(
        extract_keys,
        "key array<int>, owner array<long>, count array<int>",
        build_responses,
        _merged,
        _route_responses_to_blocks,
    )
    return blocks.consult(lookup, process_block, schema)


def _combine_bucket_and_key(reports: pa.Table) -> np.ndarray:
    return reports["bucket"].to_numpy().astype(np.int64) << 32 | reports[
        "key"
    ].to_numpy().view(np.uint32)


def _aggregate_by_key(
    keys: np.ndarray, reports: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each row's index into them, and the minimum owner and total count per key."""
    distinct_keys, group_ids = arrays.factorize(keys)
    counts = np.bincount(group_ids, reports["count"].to_numpy()).astype(np.int64)
    return (
        distinct_keys,
        group_ids,
        arrays.min_per_group(group_ids, reports["owner"].to_numpy()),
        counts,
    )


def _merged(reports: pa.Table) -> pa.Table:
    """Merge a relay's requests by key. Counts are only used to rank duplicates, so capping them at int32 is safe."""
    distinct_keys, _, owners, counts = _aggregate_by_key(
        _combine_bucket_and_key(reports), reports
    )
    counts = np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32)
    return pa.table(
        {
            "key": distinct_keys.astype(np.int32),
            "owner": owners,
            "count": counts,
            "bucket": distinct_keys >> 32,
        }
    )


def _route_responses_to_blocks(reports: pa.Table, answers: pa.Table) -> pa.Table:
    indices = arrays.look_up(
        _combine_bucket_and_key(reports), answers["key"].to_numpy()
    )
    matched = answers.select(["key", "owner", "count"]).take(indices[indices >= 0])
    return matched.append_column("block", reports["block"].filter(indices >= 0))
