"""NumPy views of Arrow text columns: words, lines and hashes of spans.

A whole block of texts is handled at once over its UTF-8 bytes. Spans are
hashed with a polynomial modulo 2^64 through prefix sums, so the hash of any
span costs two look-ups whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Text handled at once; counting and hashing it takes some sixty times that memory.
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def seeds(n: int, salt: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values, the same on every machine."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt))


_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = seeds(256)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers[base]
    if len(table) < n:
        steps = np.full(max(n, 2 * len(table)), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:n]


class SpanHashes:
    """64-bit hashes of spans of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power_table(_BASE, len(values)), out=self.sums[1:])

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> SpanHashes:
        return cls(_BYTE_VALUES[data])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[starts]) * _power_table(_INVERSE, len(self.sums))[starts]
        return mix(raw + (ends - starts).astype(np.uint64))

    def equal(self, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether the spans of equal length from ``a`` and from ``b`` have one hash."""
        shift = _power_table(_INVERSE, len(self.sums))
        return (self.sums[a + lengths] - self.sums[a]) * shift[a] == (self.sums[b + lengths] - self.sums[b]) * shift[b]

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all spans of one length, by start."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        raw = (self.sums[length:] - self.sums[:n]) * _power_table(_INVERSE, n)
        return mix(raw + np.uint64(length))


@dataclass
class Texts:
    """A block of texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Per text, the number of its bytes that are flagged."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def pieces(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and text numbers of the maximal runs of flagged bytes
        that do not cross texts."""
        n = len(self.data)
        cut = np.zeros(n + 1, bool)
        cut[self.offsets] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | cut[1:n]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | cut[1:n]
        first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return first, last, np.searchsorted(self.offsets, first, "right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.pieces(~WHITE[self.data])


def texts_of(column: pa.Array) -> Texts:
    """The texts of an Arrow string column; null counts as empty."""
    column = pc.fill_null(column, "")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(offsets):
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    return Texts(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0])


def blocks(batches, column: str, size: int = BLOCK_BYTES, most_rows: int | None = None) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut Arrow batches into runs of rows with about ``size`` bytes of text
    (a longer text is a run of its own) and at most ``most_rows`` rows, which bounds memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = texts_of(batch.column(batch.schema.get_field_index(column)))
        start = 0
        while start < len(texts):
            end = int(np.searchsorted(texts.offsets, texts.offsets[start] + size, "right")) - 1
            end = min(max(end, start + 1), len(texts), start + (most_rows or len(texts)))
            low, high = texts.offsets[start], texts.offsets[end]
            yield batch.slice(start, end - start), Texts(texts.data[low:high], texts.offsets[start : end + 1] - low)
            start = end


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flags of the values that occur more than once."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    flags = np.zeros(len(keys), bool)
    flags[order[1:][same]] = True
    flags[order[:-1][same]] = True
    return flags


def covered(flags: np.ndarray, length: int, total: int) -> np.ndarray:
    """Flags of the positions covered by the flagged windows of one length."""
    steps = np.zeros(total + 1, np.int64)
    starts = np.flatnonzero(flags)
    steps[starts] += 1
    np.subtract.at(steps, starts + length, 1)
    return np.cumsum(steps[:-1]) > 0
