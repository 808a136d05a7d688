"""Texts of an Arrow batch as numpy arrays: bytes, words and word n-grams.

A word is a maximal run of characters other than blank, tab, line feed,
vertical tab, form feed and carriage return.  All hashes are 64-bit and depend
on the text alone, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at a time: small enough for the working arrays to stay in the processor's cache.
CHUNK_BYTES = 1 << 19

_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def power(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base`` modulo 2**64 (kept for later calls)."""
    held = _powers.get(base)
    if held is None or len(held) < size:
        steps = np.full(max(size, CHUNK_BYTES + 1), base, _U)
        steps[0] = 1
        held = _powers[base] = np.cumprod(steps, dtype=_U)
    return held[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the offset of each text in them (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; no word crosses from one text to the next."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span."""
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE_VALUES[data] * power(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * power(_INVERSE, len(data) + 1)[starts])


def word_ngrams(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n``-word shingles of each text, and where each text's begin.

    A text of one to ``n - 1`` words has one shingle of all its words; a text
    without words has none.
    """
    starts, ends = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(len(words))
    total = words.copy()
    for k in range(1, n):
        total *= _U(_BASE)
        total[: len(words) - k] += np.where(left[: len(words) - k] > k, words[k:], _U(0)) if len(words) > k else _U(0)
    keep = (left >= n) | (np.arange(len(words)) == np.repeat(first[:-1], counts))
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(sizes)])
