"""Words of whole text columns as 64-bit hashes, computed with numpy.

A word is a run of characters other than ASCII white space. Hashes depend on the
bytes alone, so every executor gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = np.ones((2, 1), dtype=np.uint64)


def _power_table(size: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2^64, at least `size` of each."""
    global _powers
    if _powers.shape[1] < size:
        table = np.empty((2, max(size, 2 * _powers.shape[1])), dtype=np.uint64)
        for row, base in zip(table, (_BASE, pow(_BASE, -1, 1 << 64)), strict=True):
            row[0] = 1
            row[1:] = np.uint64(base)
            np.multiply.accumulate(row, out=row)
        _powers = table
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class RangeHashes:
    """Hashes of any ranges of one sequence, each in constant time."""

    def __init__(self, values: np.ndarray):
        self.powers = _power_table(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * self.powers[0, :len(values)],
                  out=self.sums[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.powers[1, begin])


class Words(NamedTuple):
    """The words of some texts: word i spans bytes begin[i]:end[i] of `data`, and the
    words of text t are those from rows[t] to rows[t + 1]."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        return RangeHashes(self.data).of(self.begin, self.end)


def split_words(texts: pa.Array, lower: bool = False, in_word: np.ndarray = _IN_WORD) -> Words:
    """Find the words of every text; a null text has none. `lower` maps A-Z to a-z, and
    `in_word` says for each byte whether it belongs to a word."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][:len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = in_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    begin = np.flatnonzero(first)
    return Words(data, begin, np.flatnonzero(last) + 1, np.searchsorted(begin, offsets))


def slices(texts: pa.Array, max_bytes: int = 1 << 18) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into pieces of about `max_bytes`, never inside a text; yields the
    position of each piece's first row with the piece. Keeps the arrays built per
    piece small, whatever the batch size."""
    sizes = np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop
