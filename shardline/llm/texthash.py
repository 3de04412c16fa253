"""Vectorised hashing of whole text columns inside a task.

Texts arrive as Arrow string arrays. Their UTF-8 bytes are already one
contiguous buffer, so bytes, words and word shingles of many documents are
hashed with a few NumPy operations instead of a Python loop per character.

Hashes are polynomial prefix sums modulo 2**64 over a random value per byte:
the hash of any byte range costs one subtraction and one multiplication. Values
depend on content only, so every executor computes the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer single text forms a chunk of its own.
CHUNK_BYTES = 2_000_000

_RNG = np.random.Generator(np.random.PCG64(20250106))
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_WORD_FACTORS = _RNG.integers(1, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    """Powers of the base and of its inverse, grown to the longest text seen."""

    def __init__(self) -> None:
        self.up = np.ones(1, dtype=np.uint64)
        self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums that :func:`range_hash` reads; one entry more than ``data``."""
    _POWERS.reach(len(data) + 1)
    out = np.empty(len(data) + 1, dtype=np.uint64)
    out[0] = 0
    np.cumsum(_BYTE_VALUES[data] * _POWERS.up[: len(data)], out=out[1:])
    return out


def range_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from ``start`` to before ``end``, wherever they stand."""
    return mix((prefix[end] - prefix[start]) * _POWERS.down[start])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges with ascending starts; memory does not grow with ``data``."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = int(starts[first])
        last = int(np.searchsorted(starts, base + CHUNK_BYTES))
        prefix = prefix_hash(data[base : int(ends[first:last].max())])
        out[first:last] = range_hash(prefix, starts[first:last] - base, ends[first:last] - base)
        first = last
    return out


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string or binary array; nulls become empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    _, offset_buffer, value_buffer = texts.buffers()
    kind = np.int64 if large else np.int32
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offset_buffer, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if value_buffer is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(value_buffer, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for runs of rows of about ``limit`` bytes."""
    data, offsets = text_buffers(texts)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        part = offsets[first : last + 1]
        yield first, data[part[0] : part[-1]], part - part[0]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first word of each text)`` of the white-space separated words."""
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    space = SPACE[data]
    before, after = np.empty(n, bool), np.empty(n, bool)
    before[0] = after[-1] = True
    before[1:], after[:-1] = space[:-1], space[1:]
    inner = offsets[(offsets > 0) & (offsets < n)]
    before[inner] = True
    after[inner - 1] = True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first shingle of each text)`` of runs of ``width`` words.

    A text of fewer words gives one shingle of all its words, a text without
    words none. ``data`` should already be lower-cased if case is to be ignored.
    """
    starts, ends, first = word_spans(data, offsets)
    count = np.diff(first)
    shingles = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    words = span_hashes(data, starts, ends)
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], shingles)
    length = np.repeat(np.minimum(count, width), shingles)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    short = bool((length < width).any())
    for j in range(width):
        term = padded[at + j] * _WORD_FACTORS[j]
        total += np.where(length > j, term, np.uint64(0)) if short else term
    return mix(total), bounds
