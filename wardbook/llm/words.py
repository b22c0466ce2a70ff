"""Words and word windows of many texts at once, as numpy arrays.

A word is a maximal run of characters other than the space and the controls
tab, line feed, vertical tab, form feed and carriage return. Texts are handled
as the UTF-8 bytes of an Arrow column, so no Python object is made per word.

Hashes are 64-bit polynomial sums modulo 2**64, finished with a bit mixer.
They depend only on the bytes, so every task computes the same ones.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa

_MASK = (1 << 64) - 1
_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD6E8FEB86659FD93
SLICE_BYTES = 1 << 20
SMALL_SLICE_BYTES = 1 << 17  # for work whose arrays are many times its text


def free_memory() -> None:
    """Give freed memory back to the system.

    Python workers wait for further tasks, and would keep the most that any of them took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def frees_memory(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task``, after which its freed memory goes back to the system."""
    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        free_memory()

    return run


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_MARKS = np.array([not chr(b).isalnum() for b in range(128)] + [False] * 128)
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_STEP))
_LOWER = _CODES.copy()
_LOWER[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept up to the slice size."""
    known = _POWERS.get(base)
    if known is not None and len(known) >= n:
        return known[:n]
    table = np.full(max(n, 1), base & _MASK, dtype=np.uint64)
    table[0] = 1
    table = np.cumprod(table, dtype=np.uint64)
    if n <= 2 * SLICE_BYTES:
        _POWERS[base] = table
    return table[:n]


def _range_sums(terms: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int) -> np.ndarray:
    """sum(terms[j] * step**(j - start)) over each range, modulo 2**64."""
    sums = np.zeros(len(terms) + 1, dtype=np.uint64)
    np.cumsum(terms * _powers(step, len(terms)), out=sums[1:])
    back = _powers(pow(step, -1, 1 << 64), len(terms) + 1)
    return (sums[ends] - sums[starts]) * back[starts]


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lower: bool = False) -> np.ndarray:
    """Hashes of byte ranges; equal bytes hash alike wherever they stand."""
    return mix(_range_sums((_LOWER if lower else _CODES)[data], starts, ends, _BYTE_STEP))


def is_space(data: np.ndarray) -> np.ndarray:
    return _SPACE[data]


@dataclass
class Words:
    """Words of consecutive texts. ``first[d]:first[d + 1]`` are those of text d."""

    data: np.ndarray    # UTF-8 bytes of the texts, one after the other
    bounds: np.ndarray  # where each text starts in data, and the end
    starts: np.ndarray  # where each word starts in data
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the bounds of its texts (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(column: pa.Array | pa.ChunkedArray, lower: bool = False,
                marks: bool = False) -> Words:
    """Words of every text of a column. ``lower``: hash A-Z as a-z.

    ``marks``: ASCII punctuation divides words as white space does.
    """
    data, bounds = text_bytes(column)
    word = ~(_MARKS if marks else _SPACE)[data]
    begin, last = word.copy(), word.copy()
    begin[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = bounds[:-1][bounds[:-1] < len(data)]
    begin[inner] = word[inner]
    inner = inner[inner > 0] - 1
    last[inner] = word[inner]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(last) + 1
    hashes = hash_ranges(data, starts, ends, lower)
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds), hashes)


def windows(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of n words within one text, and where each starts."""
    room = np.repeat(first[1:], np.diff(first))
    at = np.flatnonzero(np.arange(len(hashes)) + n <= room)
    return mix(_range_sums(hashes, at, at + n, _WORD_STEP) + np.uint64(n)), at


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``size`` bytes of text, one row at least."""
    _, bounds = text_bytes(column)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
        yield start, min(stop, len(column))
        start = stop
