"""Byte-level BPE encoding and decoding, with merges ordered by a hierarchical-bitmap rank queue.

Each task loads the distinct pre-tokens from a few megabytes of text into one linked list of bytes. Each
adjacent pair that forms a token is queued in the bucket for that token's rank. Find-first-set on the bitmap
gives the lowest rank, whose pairs are merged all at once; entries invalidated by an earlier merge are
skipped. Pre-tokens are never rescanned, so a million-byte one costs the same as a million bytes of short ones.
Encoding and decoding need no shuffle.
"""

import base64
import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanledger.llm import arrays
from scanledger.llm.documents import select_texts

# Splits a text into pre-tokens: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BATCH_BYTES = 4 << 20
_SENTINEL = -1


class RankQueue:
    """Priority queue of positions, bucketed by rank. Each bit of a 64-bit bitmap word flags a non-empty child."""

    def __init__(self, num_ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels = [[0] * (num_ranks // 64 + 1)]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * (len(self.levels[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return self.levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        run_starts = np.flatnonzero(arrays.run_start_mask(ranks)).tolist()
        for rank, start, end in zip(
            ranks[run_starts].tolist(), run_starts, [*run_starts[1:], len(ranks)]
        ):
            if rank not in self.buckets:
                self._open(rank)
            self.buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all its positions."""
        rank = 0
        for words in reversed(self.levels):
            rank = rank * 64 + (words[rank] & -words[rank]).bit_length() - 1
        index = rank
        for words in self.levels:
            index //= 64
            words[index] &= words[index] - 1
            if words[index]:
                break
        return rank, np.concatenate(self.buckets.pop(rank))

    def _open(self, rank: int) -> None:
        self.buckets[rank] = []
        for words in self.levels:
            rank, bit = divmod(rank, 64)
            words[rank] |= 1 << bit


class Vocabulary:
    """Tokens in rank order, as produced by BPE training: each multi-byte token merges two earlier ones."""

    def __init__(self, tokens: list[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self.tokens = pa.array(tokens, pa.binary())
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        pairs = sorted(
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for rank, token in enumerate(tokens)
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        self.pairs, self.merged = np.array(
            [*pairs, (np.iinfo(np.int64).max, _SENTINEL)]
        ).T.copy()

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a file with a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            tokens = {
                int(rank): base64.b64decode(token)
                for token, rank in map(bytes.split, lines)
            }
        return cls([tokens[rank] for rank in range(len(tokens))])

    def merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Apply BPE merges and return the token ids of each pre-token. Pre-tokens must be non-empty."""
        data, offsets = arrays.from_binary_array(pre_tokens)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        ids = self.of_byte[data]
        prev_pos = np.arange(-1, len(data), dtype=np.int32)
        next_pos = prev_pos + 2
        pending_ranks = np.full(len(data), _SENTINEL, np.int32)
        queue = RankQueue(len(self.tokens))

        def enqueue_pairs(left: np.ndarray) -> None:
            pending_ranks[left] = _SENTINEL
            left = left[~is_boundary[next_pos[left]]]
            pairs = ids[left].astype(np.int64) << 32 | ids[next_pos[left]]
            pair_indices = self.pairs.searchsorted(pairs)
            is_token = self.pairs[pair_indices] == pairs
            left = left[is_token]
            ranks = self.merged[pair_indices[is_token]]
            pending_ranks[left] = ranks
            queue.push(ranks, left)

        enqueue_pairs(np.arange(len(data), dtype=np.int32))
        while queue:
            rank, left = queue.pop()
            left = np.sort(left[pending_ranks[left] == rank])
            if not len(left):
                continue
            # Pairs overlap in a run such as "aaaaa", so merge every other pair, starting from the left.
            overlaps = next_pos[left[:-1]] == left[1:]
            if overlaps.any():
                left = left[
                    arrays.positions_in_runs(np.append(True, ~overlaps)) % 2 == 0
                ]
            right = next_pos[left]
            ids[left], ids[right], pending_ranks[right] = rank, _SENTINEL, _SENTINEL
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            predecessors = prev_pos[left[~is_boundary[left]]]
            enqueue_pairs(
                np.concatenate([left, predecessors[ids[predecessors] != rank]])
            )
        is_token_start = ids != _SENTINEL
        return arrays.to_list_array(
            ids[is_token_start], arrays.lengths_to_offsets(is_token_start)[offsets]
        )

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, offsets = arrays.from_list_array(id_lists)
        chunks = [pa.array([], pa.binary())]
        for start, end in arrays.iter_row_ranges(offsets, 1 << 18):
            data, byte_offsets = arrays.from_binary_array(
                self.tokens.take(ids[offsets[start] : offsets[end]])
            )
            chunks.append(
                arrays.to_binary_array(
                    data, byte_offsets[offsets[start : end + 1] - offsets[start]]
                )
            )
        return pa.concat_arrays(chunks)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each document's full text. An empty or null text has no tokens.

    Each match of `pattern` is encoded independently. The lowest rank merges first, with ties broken left to
    right. There are no special tokens. `round_trip` decodes the ids in the same pass and adds the bytes as a
    `decoded` column. See the package documentation for other input edge cases.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenize = regex.compile(pattern).findall
        for batch in arrays.rebatch_by_text_size(batches, _BATCH_BYTES):
            pre_token_index: dict[str, int] = defaultdict(itertools.count().__next__)
            indices_per_doc = [
                np.fromiter(
                    map(pre_token_index.__getitem__, pre_tokenize(text.as_py())),
                    np.int32,
                )
                for text in batch["text"]
            ]
            merged = vocabulary.merge(pa.array(list(pre_token_index), pa.string()))
            ids, offsets = arrays.from_list_array(
                merged.take(np.concatenate(indices_per_doc))
            )
            doc_offsets = offsets[
                arrays.lengths_to_offsets([len(indices) for indices in indices_per_doc])
            ]
            id_lists = arrays.to_list_array(ids, doc_offsets)
            encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": id_lists})
            yield (
                encoded.append_column("decoded", vocabulary.spell(id_lists))
                if round_trip
                else encoded
            )

    schema = "doc_id long, ids array<int>"
    return select_texts(docs).mapInArrow(
        encode_batches, f"{schema}, decoded binary" if round_trip else schema
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode a column of token ids to bytes. Null decodes to empty bytes; an out-of-vocabulary id raises an error."""

    @F.arrow_udf("binary")
    def decoded(id_lists: pa.Array) -> pa.Array:
        return vocabulary.spell(id_lists)

    return decoded(ids)
