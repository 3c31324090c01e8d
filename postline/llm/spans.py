"""Words of many texts at once: byte spans and 64-bit hashes in numpy.

Operators that look at every word of the corpus work on Arrow batches.  A
batch's texts lie one behind the other in a single byte buffer, so finding all
words and hashing them takes a few vectorized passes instead of a Python
object for each word.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15 & ~7 | 5  # 5 modulo 8: powers repeat as late as possible
_OTHER_BASE = 0xC2B2AE3D27D4EB4F & ~7 | 5

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[9, 10, 11, 12, 13, 32]] = True

#: ASCII characters that are neither digit nor letter
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Words:
    """Words of a batch: byte spans, and for text i the words first[i]:first[i+1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def texts(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts in them."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    found = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data and at[-1] > at[0] else np.zeros(0, np.uint8)
    return found, at - at[0]


def byte_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have about ``size`` bytes together.

    What an operator holds for a slice then follows its bytes, whether texts
    are short or long; a single longer text is a slice of its own.
    """
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    i = 0
    while i < len(ends):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] - lengths[i] + size, "right")))
        yield batch.slice(i, j - i)
        i = j


def split_words(column: pa.Array, separators: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of bytes that are no separators, within each text."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        powers = np.full(size, b, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_OTHER_BASE))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _table_size(n: int) -> int:
    return max(BLOCK_BYTES, 1 << int(n).bit_length())


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes; equal words have equal hashes in any batch."""
    n = len(words.starts)
    out = np.empty(n, np.uint64)
    values = _byte_values()
    i = 0
    while i < n:
        low = words.starts[i]
        j = max(i + 1, int(np.searchsorted(words.ends, low + BLOCK_BYTES - 1, "right")))
        size = int(words.ends[j - 1] - low)
        powers, inverse = _powers(_BASE, _table_size(size + 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[words.data[low : low + size]] * powers[:size], out=sums[1:])
        s, e = words.starts[i:j] - low, words.ends[i:j] - low
        out[i:j] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64))
        i = j
    return out


def hash_windows(hashes: np.ndarray, length: int, second: bool = False) -> np.ndarray:
    """The hash of each run of ``length`` successive word hashes, by its first word.

    Runs may reach over the end of a text: callers leave those out.  ``second``
    gives an independent hash of the same runs.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(n, np.uint64)
    base = _OTHER_BASE if second else _BASE
    step = max(BLOCK_BYTES // 8, length)
    powers, inverse = _powers(base, _table_size(step + length + 1))
    for i in range(0, n, step):
        part = hashes[i : i + step + length - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers[: len(part)], out=sums[1:])
        k = min(step, n - i)
        out[i : i + k] = mix((sums[length : length + k] - sums[:k]) * inverse[:k])
    return out


def inside_texts(first: np.ndarray, length: int) -> np.ndarray:
    """Marks the words at which a run of ``length`` words of the same text starts."""
    total = int(first[-1])
    fits = np.zeros(total + 1, np.int8)
    has = np.diff(first) >= length
    fits[first[:-1][has]] += 1
    fits[first[1:][has] - length + 1] -= 1
    return np.cumsum(fits[:total], dtype=np.int8).astype(bool)


def covered(total: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Marks the words that lie in a run of ``length`` words from one of ``starts``."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, total), -1)
    return np.cumsum(change[:total]) > 0
