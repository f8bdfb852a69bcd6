"""Whole Arrow batches of text as NumPy arrays: bytes, words and word runs as 64-bit codes.

Operators that compare passages need a code for every word, every run of words or every run of
bytes. Slicing strings one by one is slow; here one pass over the joined UTF-8 bytes of many
texts gives all of them. The code of a byte string is a polynomial hash modulo 2**64 over random
byte values, so any substring's code is a difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RNG = np.random.Generator(np.random.PCG64(20240611))
BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_parts(column: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of rows of about ``limit`` bytes.

    A text is never cut: one longer than ``limit`` makes a part of its own. A null text has no
    bytes.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = (np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2]
            else np.zeros(0, np.uint8))
    start = 0
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), n)
        yield start, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


def scramble(codes: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit codes over all their bits, one to one."""
    x = codes.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def powers(n: int, base: np.uint64 = BASE) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def prefix_codes(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_codes`` takes the code of any span of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data)), out=sums[1:])
    return sums


def span_codes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Codes of the byte spans ``[start, end)``; equal spans have equal codes."""
    return scramble((sums[ends] - sums[starts]) * powers(len(sums), INVERSE)[starts])


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words, lower-cased over A-Z, and each text's offsets into them.

    A word is a maximal run of bytes other than the six ASCII white-space characters; words
    never cross from one text into the next.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    starts_here = inside[1:-1] & ~inside[:-2]
    ends_here = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts_here[edges] = inside[edges + 1]
    ends_here[edges - 1] = inside[edges]
    starts = np.flatnonzero(starts_here)
    ends = np.flatnonzero(ends_here) + 1
    codes = span_codes(prefix_codes(LOWER[data]), starts, ends)
    return codes, np.searchsorted(starts, offsets)


def run_codes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``width`` words inside each text, and the text's offsets into them.

    A text with fewer words, but at least one, has a single run made of all its words.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(runs)])
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    starts = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], runs)
    codes = np.zeros(len(starts), np.uint64)
    for i in range(width):
        codes = codes * np.uint64(0xD1342543DE82EF95) + padded[starts + i]
    for row in np.flatnonzero((counts < width) & (counts > 0)):
        code = np.uint64(counts[row])
        with np.errstate(over="ignore"):
            for w in words[offsets[row]:offsets[row + 1]]:
                code = code * np.uint64(0xA0761D6478BD642F) + w
        codes[out_offsets[row]] = code
    return scramble(codes), out_offsets
