"""Work on the words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

# Word hashes are sums of byte codes times powers of an odd number, modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[_SPACE] = 0
_powers: dict[int, np.ndarray] = {}


def release_memory() -> None:
    """Give what Arrow, numpy and Python have freed back to the system; workers outlive their tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``max_bytes`` of text, or a single row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        release_memory()
        start = stop


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins (with the end as last item). Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of text_bytes."""
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.string())


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


@dataclass
class Words:
    """Where the words of some texts lie: text ``k`` has words ``first[k]`` to ``first[k + 1] - 1``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Find all words; with ``lower`` the letters A-Z become a-z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = ASCII_LOWER[data]
    inside = ~_SPACE[data]
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = ~inside[:-1]
    fresh[offsets] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    fresh[:-1] |= ~inside
    ends = np.flatnonzero(inside & fresh[1:]) + 1
    text = np.searchsorted(offsets, starts, "right") - 1
    first = np.searchsorted(text, np.arange(len(offsets)))
    return Words(data, starts, ends, text, first)


def join_words(words: Words, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kept words of each text joined by one space: bytes, text offsets and each kept word's start."""
    kept = np.arange(len(words.starts)) if keep is None else np.flatnonzero(keep)
    starts, text = words.starts[kept], words.text[kept]
    lengths = words.ends[kept] - starts + 1
    if len(kept):
        last = np.append(text[1:] != text[:-1], True)
        lengths -= last
    else:
        last = np.zeros(0, bool)
    ends = np.cumsum(lengths)
    index = ragged(starts, lengths)
    data = words.data[np.minimum(index, max(len(words.data) - 1, 0))]
    data[ends[~last] - 1] = 32
    bounds = np.searchsorted(text, np.arange(len(words.first)))
    offsets = np.append(0, ends)[bounds]
    return data, offsets, ends - lengths


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (an invertible finalizer)."""
    codes = codes ^ (codes >> np.uint64(33))
    codes *= np.uint64(0xFF51AFD7ED558CCD)
    codes ^= codes >> np.uint64(33)
    codes *= np.uint64(0xC4CEB9FE1A85EC53)
    codes ^= codes >> np.uint64(33)
    return codes


def word_codes(words: Words) -> np.ndarray:
    """A 64-bit code for every word, equal for equal words."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    n = len(words.data)
    weighted = _BYTE_CODES[words.data]
    weighted *= _power_table(_BASE, n)[:n]
    return mix(np.add.reduceat(weighted, words.starts) * _power_table(_BASE_INVERSE, n)[words.starts])


def window_codes(codes: np.ndarray, length: int, factor: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """A code for every run of ``length`` consecutive words; runs may cross texts, see window_inside."""
    n = max(len(codes) - length + 1, 0)
    total = np.zeros(n, np.uint64)
    for step in range(length):
        total *= np.uint64(factor)
        total += codes[step:step + n]
    return mix(total)


def window_inside(words: Words, length: int) -> np.ndarray:
    """Which of those runs lie in one text."""
    n = max(len(words.text) - length + 1, 0)
    return words.text[:n] == words.text[length - 1:length - 1 + n]
