"""Vectorised word and shingle hashes over the UTF-8 buffer of an Arrow string column.

Hashing whole buffers keeps the cost per word at a few array operations; no
Python object is made per word. Work proceeds in pieces of about a megabyte, so
memory does not grow with the batch or with one very long text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_tables: dict[int, np.ndarray] = {}

# Separators by byte value: ASCII white space, and everything in ASCII but letters and digits.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_ALNUM = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64, kept between calls."""
    if len(_tables.get(base, ())) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _tables[base] = np.cumprod(steps)
    return _tables[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and bytes of a string column; a null text is empty."""
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    at = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return at - at[0], np.frombuffer(data, np.uint8)[at[0]:at[-1]]


def word_spans(offsets: np.ndarray, data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of non-separator bytes; no word crosses from one text to the next."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    return np.flatnonzero(inside[1:] & (~inside[:-1] | cut)), np.flatnonzero(inside[:-1] & (~inside[1:] | cut))


def word_slices(offsets: np.ndarray, data: np.ndarray, separators: np.ndarray, limit: int = PIECE_BYTES):
    """The words of all texts in turn, as ``word_spans`` gives them, from about ``limit`` bytes at a time however long a text is."""
    low = 0
    while low < len(data):
        high = low + limit
        while high < len(data) and not len(gap := np.flatnonzero(separators[data[high:high + limit]])[:1]):
            high += limit
        high = min(high + int(gap[0]) if high < len(data) else high, len(data))
        texts = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high, "right")] - low
        starts, ends = word_spans(texts, data[low:high], separators)
        yield starts + low, ends + low
        low = high


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in ascending order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + PIECE_BYTES, "right")))
        size = int(ends[j - 1] - low)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[low:low + size].astype(np.uint64) + np.uint64(1)) * _powers(_MULTIPLIER, size), out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * _powers(_INVERSE, size + 1)[a]
        i = j
    return mix(out)


def shingle_hashes(words: np.ndarray, text_of: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``k`` words; a text with fewer words is one shorter run."""
    n = len(words)
    sums = np.zeros(max(0, n - k + 1), np.uint64)
    for j in range(k):
        sums = sums * np.uint64(_MULTIPLIER) + words[j:j + len(sums)]
    whole = text_of[:len(sums)] == text_of[k - 1:] if n >= k else np.zeros(0, bool)
    hashes, owner = mix(sums[whole]), text_of[:len(sums)][whole]
    texts, first, count = np.unique(text_of, return_index=True, return_counts=True)
    short = count < k
    if short.any():
        more = np.zeros(short.sum(), np.uint64)
        for j in range(k):
            has = count[short] > j
            at = np.minimum(first[short] + j, n - 1)
            more = np.where(has, more * np.uint64(_MULTIPLIER) + words[at], more)
        hashes, owner = np.concatenate([hashes, mix(more)]), np.concatenate([owner, texts[short]])
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    return hashes, owner


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES):
    """Row ranges whose texts hold up to ``limit`` bytes together; a longer text is a range of its own."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, min(j, n)
        i = j
