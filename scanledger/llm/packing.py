"""Harmonic bin packing of tokenized documents into training sequences.

A piece of length L belongs to size class k = capacity // L, and a sequence of class k holds exactly k
pieces, so workers need no coordination. Packing whole documents this way would waste about a fifth of
the capacity, so documents are first split into pieces that fill the slots of their size classes.

    pad_sequences(assign_sequences(tokenize_into_pieces(docs, tokenizer_path)))
"""

import math
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from scanledger.llm import arrays
from scanledger.llm.documents import hash_partition_id, select_texts
from scanledger.scratch import durable_checkpoint

CAPACITY = 2048
END_ID = 1

_BATCH_BYTES = 4 << 20
_WORD_CACHE_SIZE = 1 << 20
_WORD_SEPARATOR = "\n"
_ID_LIST_TYPE = pa.list_(pa.uint32())
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class _Encoder:
    """Batch encoder that caches token ids per distinct word when the tokenizer ignores whitespace."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        per_word_ids = chain.from_iterable(map(self._ids, ["one,", "two", "three"]))
        self.ignores_spaces = self._ids("one,  two\n\tthree ") == list(per_word_ids)
        if self.ignores_spaces:
            # The separator token marks where each word ends, so many words can be encoded in one call.
            self.tokenizer.add_special_tokens([_WORD_SEPARATOR])
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets into them."""
        if not self.ignores_spaces:
            return arrays.from_list_array(
                pa.array(map(self._ids, texts.to_pylist()), _ID_LIST_TYPE)
            )
        words, text_offsets = arrays.split_words(texts)
        encoded_words = pc.dictionary_encode(words)
        ids, word_offsets = arrays.from_list_array(
            self._ids_of_words(encoded_words.dictionary).take(encoded_words.indices)
        )
        return ids, word_offsets[text_offsets]

    def _ids_of_words(self, distinct_words: pa.Array) -> pa.ListArray:
        input_indices = arrays.look_up(self.words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(
            len(uncached_words)
        )
        id_batches = [self.word_ids]
        for start in range(0, len(uncached_words), 1024):
            ids = np.array(
                self._ids(
                    _WORD_SEPARATOR.join(
                        [*uncached_words[start : start + 1024].to_pylist(), ""]
                    )
                ),
                np.uint32,
            )
            separator_indices = np.flatnonzero(ids == ids[-1])
            id_batches.append(
                arrays.to_list_array(
                    np.delete(ids, separator_indices),
                    np.append(0, separator_indices - np.arange(len(separator_indices))),
                )
            )
        all_word_ids = pa.concat_arrays(id_batches)
        self.words, self.word_ids = (
            pa.concat_arrays([self.words, uncached_words])[:_WORD_CACHE_SIZE],
            all_word_ids[:_WORD_CACHE_SIZE],
        )
        return all_word_ids.take(cache_indices)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def compute_piece_lengths(n_tokens: int, capacity: int, max_waste: float) -> list[int]:
    """Greedily split off the largest full slot until the remainder wastes at most `max_waste * n_tokens` of its own."""
    lengths = [capacity] * (n_tokens // capacity)
    remainder = n_tokens % capacity
    while remainder:
        within_waste_limit = (
            capacity // (capacity // remainder) - remainder <= max_waste * n_tokens
        )
        lengths.append(
            remainder if within_waste_limit else capacity // (capacity // remainder + 1)
        )
        remainder -= lengths[-1]
    return lengths


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    max_waste: float = 0.01,
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and split the token ids into pieces.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian 32-bit integers). An empty
    or null text yields a single piece containing only `end_id`. A document's last piece leaves at most
    `max_waste` times the document length unused in its slot; a higher `max_waste` means fewer splits.
    """
    # Workers reuse broadcast values across tasks, so the encoder added by a worker's first task stays cached.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, _BATCH_BYTES):
            if "encoder" not in tokenizer_broadcast.value:
                tokenizer_broadcast.value["encoder"] = _Encoder(
                    tokenizer_broadcast.value["definition"]
                )
            ids, doc_offsets = tokenizer_broadcast.value["encoder"].encode(
                batch["text"]
            )
            ids, token_counts = (
                np.insert(ids, doc_offsets[1:], end_id).astype("<u4"),
                np.diff(doc_offsets) + 1,
            )
            piece_lengths = [
                compute_piece_lengths(n_tokens, capacity, max_waste)
                for n_tokens in token_counts.tolist()
            ]
            doc_indices = np.repeat(
                np.arange(len(token_counts)),
                [len(lengths) for lengths in piece_lengths],
            )
            piece_offsets = arrays.lengths_to_offsets(
                list(chain.from_iterable(piece_lengths))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": piece_offsets[:-1]
                    - arrays.lengths_to_offsets(token_counts)[doc_indices],
                    "length": np.diff(piece_offsets),
                    "doc_tokens": token_counts[doc_indices],
                    "ids": arrays.to_binary_array(ids, piece_offsets),
                }
            )

    return select_texts(docs).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def assign_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, lane_pieces: int = 4096
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces, which need `doc_id`, `start` and a `length` of at most `capacity`.

    Pieces are hash-partitioned into buckets of about `lane_pieces` rows, and each bucket is packed
    independently. Long documents and common lengths do not skew the buckets, and the result does not depend
    on the input partitioning. Sequence ids are unique but not consecutive.
    """
    pieces = durable_checkpoint(pieces.drop("sequence_id", "offset"))
    n_buckets = max(1, math.ceil(pieces.count() / lane_pieces))

    def pack_bucket(key: tuple, bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        bins = _assign_harmonic_bins(bucket["length"].to_numpy(), capacity)
        order = np.argsort(bins, kind="stable")
        bucket, bins = bucket.take(order), bins[order]
        cumulative_lengths = arrays.lengths_to_offsets(bucket["length"].to_numpy())[:-1]
        offsets = cumulative_lengths - np.maximum.accumulate(
            cumulative_lengths * arrays.run_start_mask(bins)
        )
        bucket = bucket.drop_columns("sequence_id").append_column(
            "sequence_id", [bins * n_buckets + key[0].as_py()]
        )
        return bucket.append_column("offset", [offsets])

    schema = (
        StructType(list(pieces.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
        .toNullable()
    )
    bucketed_pieces = pieces.withColumn(
        "sequence_id", hash_partition_id(n_buckets, "doc_id", "start")
    )
    return bucketed_pieces.groupBy("sequence_id").applyInArrow(pack_bucket, schema)


def _assign_harmonic_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the bin index of each piece. `lengths` must be sorted in descending order.

    Each size class has less than one full bin of leftover pieces, which are packed together using first fit.
    """
    size_classes = capacity // lengths
    class_positions = arrays.positions_in_runs(arrays.run_start_mask(size_classes))
    in_full_bin = (
        class_positions
        < np.bincount(size_classes)[size_classes] // size_classes * size_classes
    )
    opens_bin = in_full_bin & (class_positions % size_classes == 0)
    bins = np.cumsum(opens_bin) - 1
    n_full_bins = opens_bin.sum()
    remaining_capacity = np.full(len(np.unique(size_classes)) * 2, capacity)
    for piece_index in np.flatnonzero(~in_full_bin):
        first_fit_bin = np.argmax(remaining_capacity >= lengths[piece_index])
        remaining_capacity[first_fit_bin] -= lengths[piece_index]
        bins[piece_index] = n_full_bins + first_fit_bin
    return bins


def pad_sequences(
    assigned_pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its `ids`, unpadded length `n_tokens` and piece start `offsets`.

    A sequence is padded to `capacity` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
    )
