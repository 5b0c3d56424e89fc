"""Vectorised word hashes of whole texts, for operators on word windows.

A word is a maximal run of word bytes; which bytes count is a table of 256
flags.  ASCII capitals are lower-cased first.  Hashes have 64 bits and depend
only on the word's bytes, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes hashed at a time; bounds the working memory, not the text.
CHUNK_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SEEDS = np.random.Generator(np.random.PCG64(20240101)).integers(1, 1 << 63, 512, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES, _PLACES = _SEEDS[:256], _SEEDS[256:]


def byte_table(excluded: list[tuple[int, int]]) -> np.ndarray:
    """Flags of the bytes that belong to words: all but the given inclusive ranges."""
    table = np.ones(256, dtype=bool)
    for low, high in excluded:
        table[low:high + 1] = False
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any bit of the input moves all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS = np.ones(1, dtype=np.uint64)


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, 1 << 16), np.uint64(0x9E3779B97F4A7C15), dtype=np.uint64)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
    return _POWERS


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about CHUNK_BYTES of ``column``
    (a single longer text stays whole)."""
    sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + CHUNK_BYTES, side="right")))
        yield batch.slice(start, end - start)
        start = end


def hash_words(texts: pa.Array, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and each text's first word number
    (with the total at the end).  Null texts have no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
    if n == 0 or ends[-1] == ends[0]:
        return np.empty(0, np.uint64), np.zeros(n + 1, np.int64)
    data = _LOWER[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[ends[0]:ends[-1]]]
    ends = ends - ends[0]
    inside = is_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = ends[:-1][ends[:-1] < len(data)]
    first[borders] = inside[borders]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, ends)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(data)]))))
    values = np.where(inside, _BYTE_VALUES[data], np.uint64(0)) * _powers(int(place.max()) + 1)[place]
    return mix(np.add.reduceat(values, starts)), bounds


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words (at every start)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, np.uint64(size), dtype=np.uint64)
    for i in range(size):
        total += mix(words[i:i + n] + _PLACES[i % 256]) * _PLACES[(i * 7 + 3) % 256]
    return mix(total)
