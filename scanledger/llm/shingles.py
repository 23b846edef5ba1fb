"""Word shingle sets and the candidate groups (`circles`) in which the metric-space join searches for pivots.

The shingle hash range is split into more buckets than two matching sets can differ in, so matching sets have
some identical buckets. A bucket's content is its *signature*. Candidates are found by prefix filtering: if a
set can differ from a match in h buckets, their rarest common signature is among the h + 1 rarest of each.
Each such signature defines a candidate group, identified by the smallest id of any document that has it.
Matching sets therefore always share a group, and a set whose rarest signatures are unique has no match.
A signature covers several shingles, so chance collisions are rare regardless of corpus size.
"""

import hashlib
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from scanledger.llm import arrays
from scanledger.llm.blocks import (
    DocumentBlocks,
    DuplicateFingerprints,
    BlockFingerprints,
    map_blocks_with_duplicates,
)

_CANDIDATES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "circles": pa.list_(pa.int64()),
        "nominee": pa.int64(),
        "centrality": pa.int64(),
        "shingles": pa.list_(pa.int64()),
    }
)


class _SignaturePartition(NamedTuple):
    """A set's signatures for one size class, and the maximum number of them that can differ in a matching set."""

    row: int
    signatures: np.ndarray
    differing: int


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes. A shorter text is one shingle."""
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    word_hashes = arrays.hash_strings(words)
    shingle_hashes = arrays.rolling_hashes(word_hashes, width)
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            shingles = np.sort(shingle_hashes[start : end - width + 1])
            shingle_sets.append(shingles[arrays.run_start_mask(shingles)])
        else:
            shingle_sets.append(
                arrays.rolling_hashes(word_hashes[start:end], max(end - start, 1))
            )
    return shingle_sets


def screen_candidates(
    docs: DataFrame, width: int, threshold_pct: int, block_bytes: int
) -> DataFrame:
    """Return `n_shingles` per document, plus `shingles`, their `digest` and `circles` if it may have a match.

    Sets with the same `nominee` share one pivot. `centrality` increases with the frequency of a set's rarest
    signatures, so it measures how representative the set is of its candidate groups.
    """

    def fingerprint_block(block: pa.RecordBatch) -> BlockFingerprints:
        partitions = _build_signature_partitions(
            build_shingle_sets(block["text"], width), threshold_pct
        )
        signatures, offsets = _flatten_signatures(partitions)
        row_indices = np.repeat(
            np.array([partition.row for partition in partitions], np.int64),
            np.diff(offsets),
        )
        return BlockFingerprints(
            signatures, row_indices, block["doc_id"].to_numpy()[row_indices]
        )

    def screen_block(
        block: pa.RecordBatch, duplicates: DuplicateFingerprints
    ) -> pa.Table:
        shingle_sets = build_shingle_sets(block["text"], width)
        rows = [
            {"doc_id": doc_id, "n_shingles": len(shingles)}
            for doc_id, shingles in zip(block["doc_id"].to_pylist(), shingle_sets)
        ]
        partitions = _build_signature_partitions(shingle_sets, threshold_pct)
        signatures, offsets = _flatten_signatures(partitions)
        for (row_index, row_signatures, max_diff), indices in zip(
            partitions, np.split(duplicates.find(signatures), offsets[1:-1])
        ):
            prefix_length = max_diff + 1 - np.count_nonzero(indices < 0)
            shared_indices = indices[indices >= 0]
            if prefix_length > 0:
                rarest = shared_indices[
                    np.lexsort(
                        [
                            row_signatures[indices >= 0],
                            duplicates.counts[shared_indices],
                        ]
                    )[:prefix_length]
                ]
                rows[row_index] |= {
                    "digest": hashlib.sha256(shingle_sets[row_index]).digest(),
                    "circles": sorted(
                        {
                            *rows[row_index].get("circles", []),
                            *duplicates.owners[rarest].tolist(),
                        }
                    ),
                    "nominee": _select_pivot_signature(
                        duplicates,
                        shared_indices,
                        most_votes=duplicates.counts[rarest[-1]],
                    ),
                    "centrality": duplicates.counts[rarest].sum() // (max_diff + 1),
                    "shingles": shingle_sets[row_index].view(np.int64),
                }
        return pa.Table.from_pylist(rows, _CANDIDATES_SCHEMA)

    return map_blocks_with_duplicates(
        DocumentBlocks(docs, block_bytes),
        fingerprint_block,
        screen_block,
        from_arrow_schema(_CANDIDATES_SCHEMA).toDDL(),
    )


def _select_pivot_signature(
    duplicates: DuplicateFingerprints, shared_indices: np.ndarray, most_votes: int
) -> int:
    """Return the owner id with the highest total signature frequency, capping each frequency at `most_votes`.

    The cap is the size of this set's largest candidate group. Members of a large group thus converge on
    a few pivots, even when each has a closer match of its own.
    """
    owners, owner_indices = np.unique_inverse(duplicates.owners[shared_indices])
    return owners[
        np.bincount(
            owner_indices, np.minimum(duplicates.counts[shared_indices], most_votes)
        ).argmax()
    ]


def _build_signature_partitions(
    shingle_sets: list[np.ndarray], threshold_pct: int
) -> list[_SignaturePartition]:
    """Build signatures per size class (the bit length of the set size). A pair uses its smaller set's class."""

    def max_differences(size: int) -> int:
        return size * (100 - threshold_pct) // threshold_pct

    @cache
    def get_buckets(size_class: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash bucket's lower bound and a salt that distinguishes its signatures from other buckets'."""
        n_buckets = (3 * max_differences(2**size_class - 1) + 3) // 2
        bucket_ids = np.arange(n_buckets, dtype=np.uint64)
        return bucket_ids * np.uint64((2**64 - 1) // n_buckets), arrays.mix_hashes(
            bucket_ids * np.uint64(64) + np.uint64(size_class)
        )

    partitions = []
    for row_index, shingles in enumerate(shingle_sets):
        prefix_sums, size = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(shingles)]
        ), len(shingles)
        min_match_size = max(-(-size * threshold_pct // 100), 1)
        for size_class in range(min_match_size.bit_length(), size.bit_length() + 1):
            lower_bounds, salts = get_buckets(size_class)
            boundary_sums = prefix_sums[
                np.append(shingles.searchsorted(lower_bounds), size)
            ]
            partitions.append(
                _SignaturePartition(
                    row_index,
                    boundary_sums[1:] - boundary_sums[:-1] + salts,
                    max_differences(min(size, 2**size_class - 1)),
                )
            )
    return partitions


def _flatten_signatures(
    partitions: list[_SignaturePartition],
) -> tuple[np.ndarray, np.ndarray]:
    signatures = [partition.signatures for partition in partitions]
    return np.concatenate(
        [np.empty(0, np.uint64), *signatures]
    ), arrays.lengths_to_offsets(list(map(len, signatures)))
