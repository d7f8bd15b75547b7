"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

An Arrow string column already holds its texts end to end in one buffer, so
words, their hashes and their windows are found with array operations over
that buffer; no Python object is made per word.  A word is a maximal run of
word bytes and never crosses from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are scanned in groups of about this many bytes, so that the arrays
# made on the way stay small; one longer text is scanned by itself.
SLICE_BYTES = 500_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_table(excluded: str) -> np.ndarray:
    """A 256-entry mask: False for the ASCII characters in ``excluded``, True for all other bytes."""
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(excluded.encode("ascii"), dtype=np.uint8)] = False
    return table


# Everything but ASCII white space.
NON_SPACE = byte_table(" \t\n\v\f\r")
# ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = byte_table("".join(chr(c) for c in range(128) if not chr(c).isalnum()))

_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out, dtype=np.uint64)


class _Powers:
    """Powers of the hash factor and of its inverse, kept for the next slice."""

    up = _powers(_FACTOR, 1)
    down = _powers(_INVERSE, 1)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > 2 * SLICE_BYTES:
            return _powers(_FACTOR, n), _powers(_INVERSE, n)
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_FACTOR, 2 * n), _powers(_INVERSE, 2 * n)
        return cls.up, cls.down


class SpanHasher:
    """Hashes of any byte spans of ``data``, A-Z read as a-z if ``lower``; equal bytes have equal hashes."""

    def __init__(self, data: np.ndarray, lower: bool = True):
        up, self._down = _Powers.upto(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * up[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of the bytes of each span [start, end)."""
    return SpanHasher(data, lower)(start, end)


@dataclass
class Texts:
    """Texts end to end: ``data`` holds their bytes, text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> str:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes().decode("utf-8", "replace")


@dataclass
class Words:
    """Words in text order: byte span, and the text each lies in; ``bounds[i]`` is text i's first word."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in groups of about ``max_bytes``; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        upto = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
        upto = min(n, max(upto, at + 1))
        yield Texts(at, data[offsets[at] : offsets[upto]], offsets[at : upto + 1] - offsets[at])
        at = upto


def words(texts: Texts, table: np.ndarray = NON_SPACE) -> Words:
    """The words of the texts: maximal runs of bytes that ``table`` admits."""
    inside = np.zeros(len(texts.data) + 2, dtype=bool)
    inside[1:-1] = table[texts.data]
    starts = inside[1:] & ~inside[:-1]
    ends = ~inside[1:] & inside[:-1]
    # A text's first byte may start a word, and so end the word that closes the text before it.
    edges = texts.offsets[1:-1]
    joined = edges[inside[edges] & inside[edges + 1]] if len(edges) else edges
    starts[joined] = True
    ends[joined] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    bounds = np.searchsorted(start, texts.offsets)
    doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return Words(start, end, doc, bounds)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each window of ``size`` consecutive word hashes, whatever text they lie in."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _FACTOR
        out += hashes[k : k + n]
    return mix(out)


def windows_within(w: Words, size: int) -> np.ndarray:
    """First-word positions of the windows of ``size`` words that lie inside one text."""
    n = len(w.start) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(w.doc[:n] == w.doc[size - 1 :])
