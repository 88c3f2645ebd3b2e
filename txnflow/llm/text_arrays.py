"""Whole Arrow string columns as numpy arrays: word spans, word hashes and hashes of word runs.

A column's texts lie back to back in one byte buffer, so a few array operations
find and hash every word of thousands of documents at once.  The hash of a word adds
up a random number for each byte at its place; that of a run of words is a polynomial
modulo 2**64.  Both depend on content alone, so every task gives equal words equal hashes.  Working memory is about 40 bytes
per byte of text in a slice (see ``slices``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# Odd multiplier of the hash polynomials and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C13
INVERSE = pow(BASE, -1, 1 << 64)

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64 (n of them)."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


#: What each byte adds to a hash at each of the first PLACES places in a span (place * 256 + byte).
PLACES = 64
BYTE_VALUES = mix(np.arange(1, PLACES * 256 + 1, dtype=np.uint64) * np.uint64(BASE))


def separators(blanks: bytes) -> np.ndarray:
    """A table over byte values: true where a byte can be part of a word."""
    table = np.ones(256, dtype=bool)
    table[list(blanks)] = False
    return table


@dataclass
class Texts:
    """The texts of one slice: their bytes, where each begins, and their number."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Word spans in text order.  Words of document d are first[d] up to first[d + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """View a string column as bytes and offsets; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks else pa.array([], pa.large_string())
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(batch: pa.RecordBatch | pa.Table, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False) if len(batch) else np.zeros(0)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(batch):
        base = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def words_of(texts: Texts, is_word: np.ndarray) -> Words:
    """Spans of maximal runs of word bytes; a run never crosses into the next text."""
    inside = is_word[texts.data]
    bounds = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(inside))]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    before[bounds] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[bounds - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(start, end, np.searchsorted(start, texts.offsets))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span.

    Every byte counts with its place, so no rearrangement of a text can keep its hash, as
    with polynomials modulo 2**64, for which some long texts of two letters are all alike.
    """
    length = end - start
    first = np.cumsum(length) - length
    every = np.arange(length.sum())
    place = every - np.repeat(first, length)
    added = BYTE_VALUES[(place % PLACES) << 8 | data[every + np.repeat(start - first, length)]]
    far = np.flatnonzero(place >= PLACES)
    added[far] = mix(added[far] + (place[far] // PLACES).astype(np.uint64) * np.uint64(BASE))
    total = np.zeros(len(every) + 1, np.uint64)
    np.cumsum(added, out=total[1:])
    return mix(total[first + length] - total[first] + length.astype(np.uint64))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive word hashes, one per starting word.

    Runs that would pass the end are left out; callers mask those that cross texts.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(BASE, len(words)), out=total[1:])
    return mix((total[length:] - total[:n]) * powers(INVERSE, n))


def runs_inside(words: Words, length: int) -> np.ndarray:
    """For each starting word that ``run_hashes`` covers: whether the run stays in its text."""
    n = max(0, len(words) - length + 1)
    last = np.repeat(words.first[1:], words.counts())[:n]
    return np.arange(n) + length <= last


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n words lie in a run of ``length`` words that begins at one of ``starts``."""
    edge = np.zeros(n + 1, np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + length, n), -1)
    return np.cumsum(edge[:n]) > 0


def joined(texts: Texts, words: Words, keep: np.ndarray) -> list[bytes]:
    """Each document's kept words, joined by one space."""
    start, end = words.start[keep], words.end[keep]
    first = np.concatenate([[0], np.cumsum(keep)])[words.first]
    length = end - start + 1
    at = np.concatenate([[0], np.cumsum(length)])
    source = np.arange(at[-1]) + np.repeat(start - at[:-1], length)
    out = texts.data[np.minimum(source, max(len(texts.data) - 1, 0))] if len(start) else np.zeros(0, np.uint8)
    out[at[1:] - 1] = 0x20
    data = out.tobytes()
    return [data[at[a] : max(at[a], at[b] - 1)] for a, b in zip(first[:-1], first[1:])]
