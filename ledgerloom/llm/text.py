"""Words of whole text columns as numpy arrays, for Arrow batches inside Spark tasks.

Texts are handled as UTF-8 bytes. A column is worked through in slices of a few MB, so the
memory of a task follows the slice (or its longest text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, bytes, offsets) of consecutive rows, about ``max_bytes`` each; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def byte_class(pattern_bytes: bytes) -> np.ndarray:
    """Lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(pattern_bytes)] = True
    return table


#: Letters, digits and everything outside ASCII.
LETTERS_AND_DIGITS = byte_class(bytes([*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]))


@lru_cache(maxsize=4)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2 to the 64."""
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class Words:
    """Words of several texts: byte ranges, the text each belongs to, 64-bit ids, and words per text."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    ids: np.ndarray
    counts: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, kept: np.ndarray = LETTERS_AND_DIGITS, fold_case: bool = True) -> Words:
    """Maximal runs of ``kept`` bytes in each text; equal words (A-Z as a-z) have equal ids."""
    n = len(data)
    inside = kept[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    first, last = offsets[:-1], offsets[1:]
    before[first[first < n]] = False
    after[last[last > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    size = 1 << max(16, int(n - 1).bit_length())
    up, down = _powers(size)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_values(fold_case)[data] * up[:n], out=sums[1:])
    ids = mix((sums[ends] - sums[starts]) * down[starts])
    text = np.searchsorted(offsets, starts, "right") - 1
    return Words(starts, ends, text, ids, np.bincount(text, minlength=len(offsets) - 1))
