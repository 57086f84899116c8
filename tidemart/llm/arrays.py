"""NumPy views and hashes of the UTF-8 text columns that Arrow batches carry.

Operators that need Python work on whole batches at once: a text column is one
long byte array plus row offsets, words are (start, end) positions in it and
word hashes come from prefix sums, so no Python code runs per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Bytes outside words: ASCII white space, or everything in ASCII that is neither letter nor digit.
SPACE_WORDS = np.ones(256, bool)
SPACE_WORDS[[32, *range(9, 14)]] = False
ALNUM_WORDS = np.ones(256, bool)
ALNUM_WORDS[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a text column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(column, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of rows holding about ``size`` bytes each.

    A row is never cut, so working memory follows the longest text, not the batch.
    """
    data, offsets = utf8(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last
    give_back()


def give_back() -> None:
    """Return freed memory to the system, which worker processes would else keep from task to task."""
    pa.default_memory_pool().release_unused()
    if TRIM:
        TRIM(0)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * SLICE_BYTES)
            self.up, self.down = (
                np.concatenate(([np.uint64(1)], np.multiply.accumulate(np.full(size, x, np.uint64))))
                for x in (_BASE, _INVERSE))
        return self.up[:n], self.down[:n]


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; ``inside`` flags the bytes of words."""
    mask = np.zeros(len(data) + 1, bool)
    mask[:-1] = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], mask[:-1]))
    starts = np.flatnonzero(mask & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~mask))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """64-bit hash of each word with A-Z lower-cased."""
    up, down = powers.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[_LOWER][data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words, by its first word."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * _BASE + hashes[i:i + count]
    return mix(total)


def sliding(values: np.ndarray, n: int, pick=np.minimum) -> np.ndarray:
    """Minimum (or maximum) of each ``n`` consecutive values."""
    width = 1
    while 2 * width <= n:
        values = pick(values[:-width], values[width:]) if len(values) > width else values[:0]
        width *= 2
    rest = n - width
    if rest and len(values):
        values = pick(values[:-rest], values[rest:]) if len(values) > rest else values[:0]
    return values


def found(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Position of each value in the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[at] == values, at, -1)
