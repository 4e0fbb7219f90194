"""Vectorised work on the UTF-8 bytes of a text column inside Arrow tasks.

Texts of a batch lie end to end in one byte array with a table of row starts, so that
words, hashes and counts of thousands of documents come from a few NumPy calls.
Work goes in slices of about a megabyte, which bounds memory whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# Word bytes: digits, letters and every byte of a non-ASCII character.
WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[0x30:0x3A] = WORD_BYTE[0x41:0x5B] = WORD_BYTE[0x61:0x7B] = WORD_BYTE[0x80:] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
# One random 64-bit value per byte; upper-case A-Z share the value of their lower case.
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end and the start of each row, plus the end of the last.

    A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0]:starts[-1]], starts - starts[0]


def row_slices(starts: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes and 65,535 rows each, or a single longer row."""
    row, rows = 0, len(starts) - 1
    while row < rows:
        end = int(np.searchsorted(starts, starts[row] + limit, "right")) - 1
        end = min(max(end, row + 1), row + 65_535, rows)
        yield row, end
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting is much faster here than the hashing of np.unique."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, kept for the next slice."""
    if base not in _powers or len(_powers[base]) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def word_spans(buf: np.ndarray, starts: np.ndarray,
               word_byte: np.ndarray = WORD_BYTE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end byte of each run of ``word_byte`` bytes, and the number of these words in each row."""
    inside = word_byte[buf]
    edges = starts[(starts > 0) & (starts < len(buf))]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    begin = np.flatnonzero(opens)
    return begin, np.flatnonzero(closes) + 1, np.diff(np.searchsorted(begin, starts))


def word_hashes(buf: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word with A-Z lower-cased."""
    out = np.empty(len(begin), np.uint64)
    first = 0
    while first < len(begin):
        last = max(int(np.searchsorted(end, begin[first] + SLICE_BYTES, "right")), first + 1)
        low, high = int(begin[first]), int(end[last - 1])
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[buf[low:high]] * powers(_BASE, high - low), out=total[1:])
        b, e = begin[first:last] - low, end[first:last] - low
        out[first:last] = mix((total[e] - total[b]) * powers(_BASE_INVERSE, high - low)[b])
        first = last
    return out


def word_grams(hashes: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of k words inside one row, and the index of its first word."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = hashes[:n].copy()
    for j in range(1, k):
        total = total * np.uint64(_BASE) + hashes[j:j + n]
    room = np.repeat(np.cumsum(counts), counts)[:n] - np.arange(n)
    at = np.flatnonzero(room >= k)
    return mix(total[at]), at
