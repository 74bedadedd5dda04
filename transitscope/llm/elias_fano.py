"""Elias-Fano sequences in numpy, and arrays kept in memory-mapped files."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs

ONE = np.uint64(1)


def _place(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri("file://" + path.removeprefix("file:") if path.startswith("file:/") and not path.startswith("file://") else path)


def write_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write named arrays as one file. It appears whole under its name, also when a task is repeated."""
    system, name = _place(path)
    kinds = {key: array.dtype.str for key, array in arrays.items()}
    schema = pa.schema([(key, pa.large_binary()) for key in arrays], metadata={"kinds": json.dumps(kinds)})
    row = [pa.array([array.tobytes()], pa.large_binary()) for array in arrays.values()]
    system.create_dir(name.rpartition("/")[0])
    partial = f"{name}.{np.random.default_rng().integers(2**62)}"
    with system.open_output_stream(partial) as out, pa.ipc.new_file(out, schema) as writer:
        writer.write_batch(pa.RecordBatch.from_arrays(row, schema=schema))
    system.move(partial, name)


@lru_cache(maxsize=4096)
def open_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, memory-mapped where it lies on a mounted disk."""
    system, name = _place(path)
    source = pa.memory_map(name) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(name)
    reader = pa.ipc.open_file(source)
    kinds = json.loads(reader.schema.metadata[b"kinds"])
    row = reader.get_batch(0)
    if isinstance(source, pa.MemoryMappedFile):
        source.close()  # the mapping lasts as long as its buffers; open files would be limited
    # The columns' own buffers stay in the mapped file; a value taken from a column would be a copy.
    return {key: np.frombuffer(row.column(key).buffers()[2] or b"", kind) for key, kind in kinds.items()}


def nth_bit(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Position of the n-th set bit (from 0) in each 64-bit word, by halving."""
    at = np.zeros(len(words), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        low = words & np.uint64((1 << width) - 1)
        below = np.bitwise_count(low)
        beyond = n >= below
        n = n - below * beyond
        words = np.where(beyond, words >> np.uint64(width), low)
        at += width * beyond
    return at


class EliasFano:
    """An ascending sequence of integers: low bits in whole bytes, high bits in unary.

    The i-th value sets bit (value >> low bits) + i of a bit vector. So the zeros part it into
    buckets of equal high bits, and the two zeros around a bucket tell where a value can be.
    """

    def __init__(self, arrays: dict[str, np.ndarray], name: str):
        self.low, self.high = arrays[f"{name}.low"], arrays[f"{name}.high"]
        self.ones, self.zeros = arrays[f"{name}.ones"], arrays[f"{name}.zeros"]
        self.shift = np.uint64(8 * self.low.itemsize)

    @staticmethod
    def arrays(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
        values = values.astype(np.uint64)
        top = int(values[-1]) if len(values) else 0
        kind = next(k for k in (np.uint8, np.uint16, np.uint32) if top >> 8 * k().itemsize <= 16 * len(values) + 64 or k is np.uint32)
        shift = np.uint64(8 * kind().itemsize)
        at = (values >> shift).astype(np.int64) + np.arange(len(values))
        bits = np.zeros(((top >> int(shift)) + len(values) + 2 + 63) // 64 * 64, np.uint8)
        bits[at] = 1
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        ones = np.concatenate(([0], np.cumsum(np.bitwise_count(high), dtype=np.int64)))
        zeros = np.arange(len(ones)) * 64 - ones
        small = np.uint32 if len(bits) < 2**32 else np.int64
        return {
            f"{name}.low": values.astype(kind),
            f"{name}.high": high,
            f"{name}.ones": ones.astype(small),
            f"{name}.zeros": zeros.astype(small),
        }

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, i.astype(self.ones.dtype), side="right") - 1
        at = word * 64 + nth_bit(self.high[word], i - self.ones[word])
        return ((at - i).astype(np.uint64) << self.shift | self.low[i]).astype(np.int64)

    def _zero(self, n: np.ndarray) -> np.ndarray:
        """Position of the n-th zero bit."""
        word = np.searchsorted(self.zeros, n.astype(self.zeros.dtype), side="right") - 1
        return word * 64 + nth_bit(~self.high[word], n - self.zeros[word])

    def _bucket_end(self, start: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        """Position of the zero that ends a bucket: behind the ones from `start` on, or by rank
        where they go beyond the word."""
        word, bit = start >> 6, (start & 63).astype(np.uint64)
        zeros = ~self.high[word] >> bit
        end = start + np.bitwise_count((zeros & (~zeros + ONE)) - ONE)
        beyond = np.flatnonzero(zeros == 0)
        end[beyond] = self._zero(bucket[beyond])
        return end

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value, -1 where it is absent: a binary search within its bucket."""
        values = values.astype(np.uint64)
        bucket = (values >> self.shift).astype(np.int64)
        last = int(self.zeros[-1]) - 1
        there = bucket <= last
        bucket = np.minimum(bucket, last)
        low = values.astype(self.low.dtype)
        start = np.where(bucket > 0, self._zero(np.maximum(bucket - 1, 0)) + 1, 0)
        end = self._bucket_end(start, bucket) - bucket
        start -= bucket
        stop = end.copy()
        # Most buckets hold a value or two, so few searches go on after the first steps.
        going = np.flatnonzero(start < end)
        while len(going):
            a, b = start[going], end[going]
            middle = (a + b) >> 1
            less = self.low[middle] < low[going]
            a, b = np.where(less, middle + 1, a), np.where(less, b, middle)
            start[going], end[going] = a, b
            going = going[a < b]
        at = np.minimum(start, max(len(self.low) - 1, 0))
        found = there & (start < stop)
        if len(self.low):
            found &= self.low[at] == low
        return np.where(found, at, -1)
