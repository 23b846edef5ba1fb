"""Task-local arrays that spill to disk when they exceed a size threshold."""

import os
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class SpillAllocator:
    """Allocator that memory-maps arrays larger than `array_bytes`, for processing in chunks of `chunk` elements.

    The backing files are created in Spark's local spill directory. They are anonymous, so they are deleted
    when the array is released or the task ends, and nothing outside the task depends on them.
    """

    array_bytes: int = 4 << 20
    chunk: int = 1 << 15

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        if length * np.dtype(dtype).itemsize <= self.array_bytes:
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=_get_spill_dir()) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=(length,)))

    def spool(self, dtype: DTypeLike) -> "Spool":
        return Spool(np.dtype(dtype), self.array_bytes)

    def concatenate(self, parts: Iterable[np.ndarray], dtype: DTypeLike) -> np.ndarray:
        spool = self.spool(dtype)
        for part in parts:
            spool.append(part)
        return spool.close()

    def chunks(self, length: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.chunk, length))
            for start in range(0, length, self.chunk)
        )


class Spool:
    """Append-only buffer for building an array whose length is not known in advance."""

    def __init__(self, dtype: np.dtype, array_bytes: int):
        self.dtype, self.array_bytes = dtype, array_bytes
        self.file = tempfile.SpooledTemporaryFile(array_bytes, dir=_get_spill_dir())

    def append(self, part: np.ndarray) -> None:
        self.file.write(np.asarray(part, self.dtype).tobytes())

    def close(self) -> np.ndarray:
        with self.file as file:
            if file.tell() > self.array_bytes:
                file.flush()
                return np.asarray(np.memmap(file, self.dtype, "r"))
            file.seek(0)
            return np.frombuffer(file.read(), self.dtype)


def _get_spill_dir() -> str | None:
    return os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
