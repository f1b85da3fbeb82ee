"""Vectorised word and hash helpers over the UTF-8 bytes of many texts at once.

An Arrow text column already holds its texts as one byte buffer with
offsets.  These helpers work on that buffer in slices of whole texts, so the
per-text Python cost disappears and memory stays bounded by the slice size
(or by the longest single text).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C55)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C55, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def text_slices(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, bounds) for runs of whole texts of about ``max_bytes``.

    ``bounds`` has one entry more than the rows and starts at 0.  A null text
    has no bytes.
    """
    column = column.cast(pa.large_binary())
    rows = len(column)
    if rows == 0:
        return
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    start = 0
    while start < rows:
        stop = int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1
        stop = min(rows, max(start + 1, stop))
        yield start, stop, data[bounds[start] : bounds[stop]], bounds[start : stop + 1] - bounds[start]
        start = stop


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z; every other byte, and so every other letter, stays."""
    return _LOWER[data]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end offsets of the words, and the row of each.

    A word is a longest run without space, tab, line feed, vertical tab, form
    feed or carriage return; words never cross texts.
    """
    inside = ~_SPACE[data]
    if not len(data):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of the bytes, from which ``span_hashes`` takes the hash of any span."""
    up, _ = _power_tables(max(len(data) + 1, CHUNK_BYTES))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; equal spans have equal hashes wherever they stand."""
    _, down = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
