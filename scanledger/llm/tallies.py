"""Exact counts of high-cardinality integer keys, stored as one compressed row per partition (`share`), not per key."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scanledger.llm import arrays
from scanledger.llm.blocks import pack_rows

SCHEMA = "share int, size long, data binary"

_ARROW_SCHEMA = pa.schema(
    {"share": pa.int32(), "size": pa.int64(), "data": pa.binary()}
)


def partition_counts(
    keys: np.ndarray, counts: np.ndarray, partition_ids: np.ndarray
) -> pa.Table:
    """Pack keys and their counts into one row per partition. Keys in ascending order compress best."""
    packed = pack_rows(
        pa.table({"key": keys, "n": counts.astype(np.int64)}), partition_ids, "share"
    )
    (keys, offsets), (counts, _) = arrays.from_list_array(
        packed["key"]
    ), arrays.from_list_array(packed["n"])
    encoded = [
        _encode_counts(keys[start:end], counts[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.table(
        {"share": packed["share"], "size": np.diff(offsets), "data": encoded},
        schema=_ARROW_SCHEMA,
    )


def total(df: DataFrame) -> DataFrame:
    """Sum counts by key, returning one row per partition with its distinct keys in ascending order."""

    def sum_by_key(partition: pa.Table) -> pa.Table:
        keys, counts = map(np.concatenate, zip(*_decode_counts(partition)))
        order = keys.argsort(kind="stable")
        run_starts = np.flatnonzero(arrays.run_start_mask(keys[order]))
        sums = np.add.reduceat(counts[order], run_starts)
        return partition_counts(
            keys[order[run_starts]],
            sums,
            np.full(len(sums), partition["share"][0].as_py()),
        )

    return df.groupBy("share").applyInArrow(sum_by_key, SCHEMA)


def apply(
    df: DataFrame, func: Callable[[np.ndarray, np.ndarray], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to the decoded keys and counts of each row."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in _decode_counts(batch):
                yield from func(keys, counts).to_batches()

    return df.mapInArrow(map_batches, schema)


def _encode_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode the keys, then byte-shuffle and compress them together with the counts.

    Deltas and counts are small, so grouping their bytes by significance produces long runs of zeros.
    """
    values = np.concatenate([np.diff(keys, prepend=0), counts])
    return pa.compress(
        values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _decode_counts(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for size, data in zip(rows["size"].to_pylist(), rows["data"]):
        byte_planes = np.frombuffer(
            pa.decompress(data.as_buffer(), 16 * size, "zstd"), np.uint8
        ).reshape(8, -1)
        deltas, counts = byte_planes.T.copy().view(np.int64).reshape(2, -1)
        yield deltas.cumsum(), counts
