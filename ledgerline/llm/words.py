"""Vectorised word and line hashing of Arrow string columns.

Texts are cut into words at ASCII white space and hashed straight from the
column's UTF-8 buffer, so no Python string is made per word. Work goes in
slices of about a megabyte (a longer text is a slice of its own), which keeps
the temporary arrays small whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SLICE_TEXTS = 1 << 12  # so that the number of a text within its slice takes 12 bits
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Separators for matching that ignores punctuation: all ASCII but letters and digits.
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

EXACT = np.arange(256, dtype=np.uint8)
FOLDED = EXACT.copy()
FOLDED[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(n: int, base: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]))


#: Powers of an odd number and of its inverse modulo 2^64, for slices of the usual size.
_up, _down = (_powers(SLICE_BYTES, x) for x in (_BASE, pow(_BASE, -1, 1 << 64)))


@dataclass
class Slice:
    """Some consecutive texts: their bytes and where each begins."""

    first: int  # index of the first text in the column
    data: np.ndarray  # uint8, all texts one after the other
    bounds: np.ndarray  # offsets into data, one more than there are texts

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """The words of a slice, in order."""

    hashes: np.ndarray  # uint64
    starts: np.ndarray  # byte offset of each word
    ends: np.ndarray
    bounds: np.ndarray  # offsets into hashes, one more than there are texts

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of about ``limit`` bytes; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):  # an empty column has no chunk
            return
    if len(column) == 0:
        return
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        end = min(end, at + SLICE_TEXTS, len(column))
        yield Slice(at, raw[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at])
        at = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end), from the running sums of one polynomial over all bytes."""
    up, down = _up, _down
    if len(data) >= len(up):  # one very long text
        up, down = (_powers(len(data), int(x[1])) for x in (_up, _down))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(data, up[: len(data)], out=sums[1:], dtype=np.uint64)
    np.cumsum(sums, out=sums)
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def mapped(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``table[data]`` for a table of 256 bytes, several times as fast."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def words(part: Slice, fold: np.ndarray = EXACT, space: np.ndarray = SPACE) -> Words:
    """The words of each text, ``fold`` mapping bytes before hashing (FOLDED: A-Z to a-z)."""
    inside = ~mapped(part.data, space)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = part.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(part.data))]  # a text's first byte begins a word
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    data = part.data if fold is EXACT else mapped(part.data, fold)
    return Words(span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, part.bounds))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and bounds by text.

    A text with fewer words, but any, has its whole sequence as one shingle.
    """
    counts = np.diff(found.bounds)
    whole = (counts > 0) & (counts < size)
    n = np.where(whole, 1, np.maximum(counts - size + 1, 0))
    bounds = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1], n) + np.repeat(found.bounds[:-1], n)
    left = np.minimum(np.repeat(found.bounds[1:], n) - at, size)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        out = np.where(k < left, mix(out * _GOLDEN + padded[at + k] + np.uint64(k)), out)
    return out, bounds


def distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each text in ascending order, shortened to 52 bits, and bounds."""
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = np.sort((text << np.uint64(52)) | (hashes >> np.uint64(12)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    first = np.arange(len(bounds), dtype=np.uint64)
    ends = np.searchsorted(keys >> np.uint64(52), first[:-1], "left") if len(keys) else np.zeros(len(first) - 1, int)
    return keys & np.uint64((1 << 52) - 1), np.append(ends, len(keys))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; 0 where it has none."""
    out = np.zeros(len(bounds) - 1, values.dtype)
    full = np.diff(bounds) > 0
    if full.any():
        out[full] = np.add.reduceat(values, bounds[:-1][full])
    return out


def distinct_pairs(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and the number of their text without repeats."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]
