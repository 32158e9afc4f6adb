"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers with numpy.

Words are maximal runs of bytes outside a separator set. All separators are ASCII, so the
bytes of a UTF-8 text split exactly where its characters do. Hashes depend on the words
alone: they agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32

BLANKS = bytes([0x20, *range(0x09, 0x0E)])
NON_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value (one to one)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Tables:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)


@dataclass
class Words:
    """The words of consecutive texts: text t holds words `bounds[t]` to `bounds[t + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, length: int) -> np.ndarray:
        """A hash for each place where `length` words follow, text borders not heeded."""
        return mixed(window_sums(self.hashes, length))

    def window_places(self, length: int) -> np.ndarray:
        """The word positions at which a window of `length` words fits into its text."""
        counts = np.diff(self.bounds)
        left = np.repeat(self.bounds[1:], counts) - np.arange(self.bounds[0], self.bounds[-1])
        return np.flatnonzero(left >= length)


def window_sums(hashes: np.ndarray, length: int) -> np.ndarray:
    """Polynomial sums over `length` neighbours, built by doubling the covered length."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    done, total, part, size = 0, None, hashes, 1
    while True:
        if length & size:
            shifted = part[done:] * np.uint64(pow(int(_STEP), done, 1 << 64))
            total = shifted if total is None else total[:len(shifted)] + shifted[:len(total)]
            done += size
        if done == length:
            return total[:n]
        part = part[:-size] + part[size:] * np.uint64(pow(int(_STEP), size, 1 << 64))
        size *= 2


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), bounds


def hash_words(column: pa.Array, separators: bytes = BLANKS, fold_case: bool = False) -> Words:
    """Finds and hashes the words of each text of a string column."""
    data, bounds = text_buffers(column)
    text = data[bounds[0]:bounds[-1]]
    edges = bounds - bounds[0]
    n = len(text)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64), none, none)
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    if fold_case:
        inside = inside[_FOLD]
    word = inside[text]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = edges[(edges > 0) & (edges < n)]
    begins[inner] = word[inner]
    finishes = word.copy()
    finishes[:-1] &= ~word[1:]
    finishes[inner - 1] = word[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    _Tables.reach(n + 1)
    values = (_FOLD[text] if fold_case else text).astype(np.uint64)
    values += np.uint64(1)
    values *= _Tables.up[:n]
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values, out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _Tables.down[starts])
    return Words(hashes, np.searchsorted(starts, edges), starts, ends)


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows with about `size` text bytes, to bound memory.

    A text longer than that forms a block of its own; no text is cut.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, bounds = text_buffers(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last
