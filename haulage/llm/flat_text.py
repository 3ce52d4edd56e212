"""Arrow batches of text as flat numpy arrays, and hashes computed on them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once; a longer document is a block of its own.
BLOCK_BYTES = 1_000_000

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 2**64): np.ones(1, np.uint64)}
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, offsets, bytes) of runs of texts with about ``most`` bytes."""
    n = len(column)
    if not n:
        return
    at = np.frombuffer(column.buffers()[1], np.int32, n + 1, column.offset * 4).astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        yield row, end, at[row : end + 1] - at[row], data[at[row] : at[end]]
        row = end


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, min(2 * len(_powers[base]), BLOCK_BYTES + 1)), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def running_hash(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running polynomial sums; ``span_hash`` turns two of them into the hash of the bytes between."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _BYTE)[data] * _power(_BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((sums[end] - sums[start]) * _power(pow(_BASE, -1, 2**64), len(sums))[start])


def word_bounds(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word, split at ASCII white space and between texts."""
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = _BLANK[data]
    ink = ~blank[1:-1]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    return np.flatnonzero(ink & (blank[:-2] | first[:-1])), np.flatnonzero(ink & (blank[2:] | first[1:])) + 1


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z lower-cased, and the number of words before each text."""
    start, end = word_bounds(offsets, data)
    return span_hash(running_hash(data, fold_case=True), start, end), np.searchsorted(start, offsets)
