"""Word boundaries and 64-bit hashes of many texts at once, in numpy.

Texts arrive as one Arrow column. Their bytes are read in place, so no Python string is
made per word. Words are runs of bytes other than space and \\t \\n \\v \\f \\r.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20
_BLOCK = 1 << 18
_U = np.uint64

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BASE = 0x9E3779B97F4A7C15
_CODES = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_LOWER = _CODES.copy()
_LOWER[65:91] = _CODES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _BLOCK + 1), _powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1)


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array and each text's offset in it; null counts as empty."""
    column = column.cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    _, ends, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about `limit` bytes together, one text at least."""
    first, last = 0, len(offsets) - 1
    while first < last:
        stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, min(stop, last)
        first = stop


def find_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and each text's first word (one more entry than texts).

    `between` flags the 256 byte values that are in no word."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    outside = between[data]
    cut = np.zeros(len(data) + 1, bool)  # between this byte and the one before, a word can't go on
    cut[offsets] = True
    cut[1:] |= np.append(outside[1:], True)
    ends = np.flatnonzero(cut[1:] & ~outside) + 1
    cut[:] = False
    cut[offsets] = True
    cut[1:-1] |= outside[:-1]
    starts = np.flatnonzero(cut[:-1] & ~outside)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of each word's bytes; with `lower`, A-Z count as a-z."""
    codes = _LOWER if lower else _CODES
    out = np.empty(len(starts), _U)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _BLOCK, "right")))
        size = int(ends[j - 1] - base)
        up, down = (_UP, _DOWN) if size <= _BLOCK else (_powers(_BASE, size + 1), _DOWN)
        run = np.zeros(size + 1, _U)
        np.cumsum(codes[data[base : base + size]] * up[:size], out=run[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (run[b] - run[a]) * down[a]
        i = j
    return mix(out + (ends - starts).astype(_U))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` neighbouring words; windows that cross texts are the caller's to drop."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, _U)
    for k in range(size if n else 0):
        out *= _U(0xD6E8FEB86659FD93)
        out += hashes[k : k + n]
    return mix(out)
