"""Word and shingle hashes of whole Arrow text columns, computed with NumPy.

Texts are read as UTF-8 bytes in slices of a few megabytes, each slice holding whole
rows, so a task's memory does not depend on the batch size; a single very long text is
one slice. A word's 64-bit hash is a polynomial over mixed byte values, taken from
prefix sums, so the cost per byte is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
#: Bits of a shingle's hash in sets. The others of 64 number the rows of a slice, so that
#: one fast sort orders the sets of all its rows.
HASH_BITS = 52
SLICE_ROWS = 1 << (64 - HASH_BITS)
U = np.uint64
_RADIX = U(0x9E3779B97F4A7C15)
_RADIX_INVERSE = U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Bytes that separate words when words are runs of anything but white space.
WHITE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
#: Bytes that separate words when words are runs of ASCII letters, digits and non-ASCII characters.
PUNCTUATION = np.array([b < 0x30 or 0x3A <= b <= 0x60 or 0x7B <= b <= 0x7F for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that all bits depend on all bits."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _RADIX)
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), _RADIX if kind == "up" else _RADIX_INVERSE, dtype=np.uint64)
        factors[0] = 1
        table = np.cumprod(factors)
        if n > 4 * SLICE_BYTES:
            return table
        _powers[kind] = table
    return _powers[kind][:n]


@dataclass
class Words:
    """Words of a slice of rows: ``first[r]:first[r + 1]`` are those of row ``r``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offset: np.ndarray

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and hash of every run of ``size`` words; the run starts at the same index."""
        n = max(0, len(self.hash) - size + 1)
        total = np.zeros(n, dtype=np.uint64)
        for j in range(size):
            total = total * U(0xD6E8FEB86659FD93) + self.hash[j : j + n]
        return np.nonzero(self.row[:n] == self.row[size - 1 : size - 1 + n])[0], mix(total)


def slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets of the rows in them) of a text column."""
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    i = 0
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, side="right")) - 1
        j = min(n, i + SLICE_ROWS, max(i + 1, j))
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def words(data: np.ndarray, offset: np.ndarray, separators: np.ndarray) -> Words:
    """Find and hash the words of a slice; ASCII capitals count as small letters."""
    n = len(data)
    inside = ~separators[LOWER[data]]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edge = offset[(offset > 0) & (offset < n)]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start, end = np.nonzero(begins)[0], np.nonzero(ends)[0] + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[LOWER[data]] * _power("up", n), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _power("down", n)[start]) if len(start) else np.zeros(0, dtype=np.uint64)
    first = np.searchsorted(start, offset)
    row = np.repeat(np.arange(len(offset) - 1), np.diff(first))
    return Words(row, start, end, hashes, first, data, offset)


def shingle_sets(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, short shingle hash), sorted by both. Fewer than ``size`` words are one shingle."""
    at, hashes = w.shingles(size)
    row, value = w.row[at], hashes[at]
    count = np.diff(w.first)
    short = np.nonzero((count > 0) & (count < size))[0]
    if len(short):
        whole = np.empty(len(short), dtype=np.uint64)
        for k, r in enumerate(short):
            total = U(int(count[r]))
            for h in w.hash[w.first[r] : w.first[r + 1]]:
                total = U((int(total) * 0xD6E8FEB86659FD93 + int(h)) & 0xFFFFFFFFFFFFFFFF)
            whole[k] = total
        row, value = np.concatenate([row, short]), np.concatenate([value, mix(whole)])
    packed = (row.astype(np.uint64) << U(HASH_BITS)) | (value >> U(64 - HASH_BITS))
    return unpacked(np.unique(packed))


def unpacked(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and hashes of sorted values that hold both."""
    return (packed >> U(HASH_BITS)).astype(np.int64), packed & U((1 << HASH_BITS) - 1)


def lists(values: np.ndarray, first: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """A list column whose row ``r`` holds ``values[first[r]:first[r + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(first, type=pa.int32()), pa.array(values, type=kind))
