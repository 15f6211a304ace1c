"""Vectorised text helpers for Arrow batches: words, hashes and shingles.

Everything works on the UTF-8 bytes of many texts at once. Texts are handled
in blocks of bounded size, so the memory of a task does not depend on how
many rows Spark puts into one Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
_STEP = 1 << 16

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


#: One random odd 64-bit value per byte; in the second table A-Z share those of a-z.
_EXACT = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * 2 + 1
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        size = max(n, 2 * _STEP)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if size == 2 * _STEP:
            _POWERS[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's bounds in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``limit`` bytes: first row, row after the last, bytes, bounds.

    A longer text forms a block of its own.
    """
    data, bounds = text_bytes(column)
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and each row's first word (one more entry than rows).

    A word is a run of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return.
    """
    solid = np.empty(len(data) + 1, bool)
    np.logical_not(_SPACE[data], out=solid[:-1])
    solid[-1] = False
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = solid[:-1]
    starts = np.flatnonzero(solid & (~before | edge))
    ends = np.flatnonzero(before & (~solid | edge))
    return starts, ends, np.searchsorted(starts, bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               fold: bool = True) -> np.ndarray:
    """64-bit hashes of byte spans in rising order; with ``fold``, A-Z count as a-z."""
    codes = _FOLDED if fold else _EXACT
    value = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # steps that fit the processor's cache
        low = starts[at]
        stop = max(at + 1, int(np.searchsorted(starts, low + _STEP)))
        part = data[low:ends[stop - 1]]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * _powers(_BASE, len(part)), out=total[1:])
        a, b = starts[at:stop] - low, ends[at:stop] - low
        value[at:stop] = (total[b] - total[a]) * _powers(_INVERSE, len(part) + 1)[a]
        at = stop
    return mix(value + (ends - starts).astype(np.uint64))


def shingles(data: np.ndarray, bounds: np.ndarray, size: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and byte lengths of all ``size``-word shingles, and each row's first one.

    A row with fewer words has one shingle of all its words; a row without
    words has none.
    """
    starts, ends, first = words(data, bounds)
    count = np.diff(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), first
    word = hash_spans(data, starts, ends)
    per_row = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    offset = np.concatenate(([0], np.cumsum(per_row)))
    at = np.arange(offset[-1]) + np.repeat(first[:-1] - offset[:-1], per_row)
    taken = np.repeat(np.minimum(count, size), per_row)
    value = np.zeros(len(at), np.uint64)
    for k in range(size):
        inside = taken > k
        step = mix(value * np.uint64(_BASE) + word[np.where(inside, at + k, 0)])
        value = np.where(inside, step, value)
    return value, ends[at + taken - 1] - starts[at], offset
