"""Whole columns of text as NumPy arrays.

An Arrow string column is one long run of UTF-8 bytes with the offsets of its
rows. The functions here find words and hash words and windows over that run
at once, so Python never loops over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time; a longer single text is worked on alone.
CHUNK_BYTES = 2 << 20
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, row offsets)`` of consecutive rows; null texts are empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        part = offsets[row:end + 1]
        yield row, data[part[0]:part[-1]], part - part[0]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: equal inputs stay equal, all output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Hashes of any window over a sequence of 64-bit codes, from its prefix sums."""

    def __init__(self, codes: np.ndarray):
        powers = np.full(len(codes) + 1, _BASE, np.uint64)
        powers[0] = 1
        inverse = np.full(len(codes) + 1, _INVERSE, np.uint64)
        inverse[0] = 1
        self.inverse = np.cumprod(inverse, dtype=np.uint64)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * np.cumprod(powers, dtype=np.uint64)[:-1], dtype=np.uint64, out=self.sums[1:])

    def window(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the codes in ``[start, end)``, the same wherever they stand."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, first)``: byte span of each word; ``first[r]`` is the first word of row r."""
    ink = ~_IS_SPACE[data]
    before = np.concatenate([[False], ink[:-1]]) if len(ink) else ink.copy()
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts] = False
    start = np.flatnonzero(ink & ~before)
    after = np.concatenate([ink[1:], [False]]) if len(ink) else ink.copy()
    after[cuts - 1] = False
    end = np.flatnonzero(ink & ~after) + 1
    return start, end, np.searchsorted(start, offsets)


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z lower-cased; other bytes as they are."""
    return data + (np.uint8(32) * ((data >= 65) & (data <= 90)))


def rows_of(first: np.ndarray) -> np.ndarray:
    """Row of each item, given the first item of every row and the end."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
