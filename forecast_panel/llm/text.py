"""Words and n-grams of whole Arrow text columns, hashed without a loop over words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Hashes have 64 bits and depend on nothing but the
word, so that tasks on different machines agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; a longer document makes a slice of its own.
SLICE_BYTES = 2 << 20
#: The same for steps whose results do not depend on slices; hashing needs many times these bytes for a moment.
FINE_SLICE_BYTES = 256 << 10
#: Bytes of text whose words are in memory together where slices are gathered.
BATCH_BYTES = 8 << 20
#: Documents hashed at once, so that a row number fits into 16 bits.
SLICE_ROWS = 1 << 16
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(kind: str, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        steps = np.full(max(size, 2 * len(_powers[kind])), _ODD if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each slice values[start:end]; equal slices have equal hashes."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power_table("up", n + 1)[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table("down", n + 1)[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of consecutive documents: ``bounds[i]:bounds[i + 1]`` are document i's."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, table: np.ndarray = _BYTE_VALUES) -> np.ndarray:
        return span_hashes(table[self.data], self.starts, self.ends)


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, at


def split_words(raw: np.ndarray, at: np.ndarray, letters: np.ndarray | None = None) -> Words:
    """Words of the documents raw[at[i]:at[i + 1]]; ``letters`` marks other word bytes by value."""
    data, at = raw[at[0] : at[-1]], at - at[0]
    if letters is None:
        inside = (data != 32) & ((data - np.uint8(9)) > 4)
    else:
        inside = letters[data]
    n = len(data)
    edge = np.ones(n + 1, bool)  # no word continues over this place
    edge[1:n] = ~(inside[1:] & inside[:-1])
    edge[at] = True
    starts = np.flatnonzero(edge[:-1] & inside)
    ends = np.flatnonzero(edge[1:] & inside) + 1
    return Words(data, starts, ends, np.searchsorted(starts, at))


def word_slices(column: pa.Array, letters: np.ndarray | None = None, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) for consecutive slices of up to ``size`` bytes of a text column; null is empty."""
    raw, at = _buffers(column)
    first, rows = 0, len(column)
    while first < rows:
        end = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        end = min(end, rows, first + SLICE_ROWS)
        yield first, end, split_words(raw, at[first : end + 1], letters)
        first = end


def small_batches(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of up to ``SLICE_ROWS`` with up to ``BATCH_BYTES`` of text; a longer text has a batch of its own."""
    for batch in batches:
        at, first = _buffers(batch.column(column))[1], 0
        while first < len(batch):
            end = max(first + 1, int(np.searchsorted(at, at[first] + BATCH_BYTES, "right")) - 1)
            end = min(end, first + SLICE_ROWS)
            yield batch.slice(first, end - first)
            first = end


def lower_ascii_table() -> np.ndarray:
    """Byte values under which A-Z hash like a-z."""
    table = _BYTE_VALUES.copy()
    table[65:91] = table[97:123]
    return table


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words within documents, and each one's first word.

    Windows come in document order; those that would cross into the next
    document are left out.
    """
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    first = np.flatnonzero(left >= size)
    return span_hashes(words, first, first + size), first
