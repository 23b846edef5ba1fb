"""NumPy and Arrow helpers used within a task. A ragged array is a flat array of values plus row start `offsets`."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd 64-bit multipliers from the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def positions_in_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    index = np.arange(len(is_run_start))
    return index - np.maximum.accumulate(index * is_run_start)


def iter_row_ranges(offsets: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Iterate over consecutive ranges of whole rows, each holding about `target_size` values."""
    boundaries = [
        *np.flatnonzero(run_start_mask(offsets[:-1] // target_size)).tolist(),
        len(offsets) - 1,
    ]
    return zip(boundaries, boundaries[1:])


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices with about `target_bytes` bytes of `text`."""
    for batch in batches:
        for start, end in iter_row_ranges(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy()), target_bytes
        ):
            yield batch.slice(start, end - start)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list column."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to a binary array holding the raw bytes of each row."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def from_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary column."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = strings.cast(pa.large_binary()).buffers()
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    start = np.frombuffer(offsets_buffer, np.int64)[strings.offset]
    return np.frombuffer(data or b"", np.uint8)[start : start + offsets[-1]], offsets


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace only, returning the flattened words and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, hashing each distinct value only once."""
    encoded = pc.dictionary_encode(strings)
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * _MIX_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of `width` values by repeatedly doubling the window."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    element_hashes = values.astype(np.uint64, copy=False)
    hashes, current_width = element_hashes, 1
    for bit in bin(width)[3:]:
        hashes = (
            hashes[:-current_width] * np.uint64(pow(_HASH_BASE, current_width, 1 << 64))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = (
                hashes[:-1] * np.uint64(_HASH_BASE) + element_hashes[current_width:]
            )
            current_width += 1
    return mix_hashes(hashes)


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def full_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the ragged array positions where a window of `width` values can start and stay in its row."""
    lengths = np.diff(offsets)
    tail_lengths = np.minimum(lengths, width - 1)
    return np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([lengths - tail_lengths, tail_lengths]).ravel(),
    )


def look_up(
    keys: np.ndarray | pa.Array, known_keys: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each key in `known_keys`, or -1 if it is missing."""
    return pc.index_in(keys, value_set=pa.array(known_keys)).fill_null(-1).to_numpy()


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in order of first occurrence, and each input key's index into them."""
    encoded = pc.dictionary_encode(keys)
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value for each zero-based group id."""
    minimums = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index for each of the given flat positions in a ragged array."""
    return offsets.searchsorted(positions, "right") - 1


def cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
    """Extract the byte ranges `[start, end)` from `data`. Ranges may overlap."""
    # Copy to bytes: PyArrow never releases a memoryview passed to it, which would leak all of `data`.
    raw_bytes = data.tobytes()
    return pa.array(
        (raw_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())),
        pa.binary(),
    )
