"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of characters other than the space and the control characters
tab to carriage return. The helpers take an Arrow string array as a task
receives it, cut it into spans of whole documents of half a megabyte, and find
and hash all words of a span without a Python step per word. A null text has
no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time; a task needs about 100 times as much memory. A longer document is a span of its own.
SPAN_BYTES = 1 << 19

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power_table(base: int, size: int) -> np.ndarray:
    return _powers(base, 1 << max(16, (size - 1).bit_length()))[:size]


@dataclass
class Span:
    """Some consecutive documents: their bytes, and where each document and word lies."""

    data: np.ndarray  # uint8, all texts back to back
    offsets: np.ndarray  # of documents in data, one more than there are documents

    @property
    def documents(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def is_word(self) -> np.ndarray:
        return ~SEPARATOR[self.data]

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        inside = self.is_word
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = self.offsets[:-1] < self.offsets[1:]
        begin, end = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        first[begin] = inside[begin]
        last[end] = inside[end]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    @property
    def starts(self) -> np.ndarray:
        """Byte offset of each word."""
        return self._edges[0]

    @property
    def ends(self) -> np.ndarray:
        return self._edges[1]

    @cached_property
    def first_word(self) -> np.ndarray:
        """Index of each document's first word; one more entry for the end."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.documents), np.diff(self.first_word))

    @cached_property
    def _prefix(self) -> np.ndarray:
        out = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power_table(_BASE, len(self.data)), out=out[1:])
        return out

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range, equal for equal bytes wherever they lie."""
        values = self._prefix[ends] - self._prefix[starts]
        return mix(values * _power_table(_BASE_INVERSE, len(self.data) + 1)[starts])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def windows(self, size: int) -> np.ndarray:
        """Index of the first word of every ``size``-word window that lies in one document."""
        n = len(self.starts)
        if n < size:
            return np.zeros(0, np.int64)
        begin = np.arange(n - size + 1)
        return begin[begin + size <= self.first_word[1:][self.document_of_word[: n - size + 1]]]

    def window_hashes(self, size: int) -> np.ndarray:
        """A 64-bit hash for each of :meth:`windows`, equal for equal word sequences."""
        begin, values = self.windows(size), self.word_hashes
        out = np.zeros(len(begin), dtype=np.uint64)
        for k in range(size):
            out = out * np.uint64(_BASE) + values[begin + k]
        return mix(out)

    def per_document(self, flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Sum of ``flags`` between consecutive ``bounds``."""
        total = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[bounds])


def spans(texts: pa.Array, lower: bool = False, span_bytes: int = SPAN_BYTES) -> Iterator[Span]:
    """Cut an Arrow string array into :class:`Span` pieces, in order; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(offsets, offsets[begin] + span_bytes, side="right")) - 1
        end = min(max(end, begin + 1), len(texts))
        own = data[offsets[begin]: offsets[end]]
        yield Span(LOWER[own] if lower else own, offsets[begin: end + 1] - offsets[begin])
        begin = end
