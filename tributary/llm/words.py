"""Words of Arrow text columns as numpy arrays, without a Python step per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Texts are taken in slices of about this many bytes, which bounds the arrays below.
SLICE_BYTES = 4 << 20
_LONG_WORD = 512


@dataclass
class Words:
    """The words of a slice of texts: byte ranges in ``data``, the text each belongs to, and hashes."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    n_texts: int


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive runs of texts of about ``max_bytes`` each, with the position of their first text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield first, column.slice(first, last - first)
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_of(texts: pa.Array, letters: np.ndarray | None = None) -> Words:
    """Split a slice of texts into words and hash each word.

    ``letters`` maps each byte to the byte it is read as, 0x20 for separators;
    the default keeps all bytes and separates words at white space.
    """
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    length = int(offsets[-1] - offsets[0])
    padded = np.zeros(length + 8, np.uint8)
    if length:
        padded[:length] = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if letters is not None:
        padded = letters[padded]
    data = padded[:length]
    gap = np.ones(length + 1, bool)
    gap[:length] = _IS_WHITE[data]
    filled = offsets[:-1][np.diff(offsets) > 0]
    opens = ~gap[:length]
    closes = opens.copy()
    before = np.empty(length, bool)
    before[:1] = True
    before[1:] = gap[:length - 1] if length else False
    before[filled] = True
    after = gap[1:].copy()
    after[filled[1:] - 1] = True
    start = np.flatnonzero(opens & before)
    end = np.flatnonzero(closes & after) + 1
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, start, end, text, _hashes(padded, start, end), n)


def _hashes(padded: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word, read eight bytes at a time."""
    eight = np.ndarray((max(0, len(padded) - 7),), "<u8", padded, strides=(1,))
    size = end - start
    h = mix(size.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    rows, at = np.arange(len(start)), 0
    short = size <= _LONG_WORD
    rows = rows[short]
    while len(rows):
        left = np.minimum(size[rows] - at, 8)
        h[rows] = mix(h[rows] ^ (eight[start[rows] + at] & _LOW_BYTES[left]))
        at += 8
        rows = rows[size[rows] > at]
    for i in np.flatnonzero(~short):
        h[i] = xxhash.xxh64_intdigest(padded[start[i]:end[i]].tobytes())
    return h


def sequence_hashes(h: np.ndarray, n: int, seed: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive values, built from runs of doubling length."""
    step = np.uint64(2 * seed + 0x9E3779B97F4A7C15 | 1)
    total, done, run, size = None, 0, h, 1
    while size <= n:
        if n & size:
            part = run[done:]
            total = part if total is None else mix(total[:len(part)] * step + part)
            done += size
        if 2 * size <= n:
            run = mix(run[:-size] * step + run[size:]) if len(run) > size else run[:0]
        size *= 2
    return total[:max(0, len(h) - n + 1)]


_IS_WHITE = np.zeros(256, bool)
_IS_WHITE[list(WHITE_SPACE)] = True
_LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
