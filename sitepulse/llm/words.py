"""Words and shingles of whole Arrow text columns as 64-bit hashes, without a loop over words.

A word's hash is a polynomial over per-byte constants, taken from one running sum over the
bytes of the column (the multiplier is odd, so it can be divided out again). Equal words
have equal hashes wherever they stand; different words collide with probability about
2^-64. All arithmetic is modulo 2^64."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
WHITE_SPACE = frozenset([0x20, *range(0x09, 0x0E)])
#: Bytes of words split at white space only.
TOKEN_BYTES = np.array([b not in WHITE_SPACE for b in range(256)])
#: Bytes of words made of digits, letters and everything beyond ASCII.
LETTER_BYTES = np.array([0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = U64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = np.asarray(x, U64).copy()
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))


class _Powers:
    """Powers of the multiplier and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, U64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << max(16, (n - 1).bit_length())
            out = []
            for base in (_BASE, _INVERSE):
                p = np.full(size, base, U64)
                p[0] = 1
                out.append(np.multiply.accumulate(p))
            self.up, self.down = out
        return self.up, self.down


_powers = _Powers()


def running_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(sums[end] - sums[start]) * down[start]`` is the polynomial of ``data[start:end]``."""
    up, down = _powers.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return sums, down


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``data[start:end]``."""
    sums, down = running_sums(data)
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; null is empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32, len(column) + 1, column.offset * (8 if wide else 4)) if len(column) else np.zeros(1, np.int64)
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, most: int = 1 << 21, rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of at most ``rows`` rows and about ``most`` text bytes (one row at
    least), which bounds the working memory; texts are never cut."""
    _, offsets = column_bytes(batch.column(text))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, min(at + rows, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1))
        yield batch.slice(at, end - at)
        at = end


class Words:
    """Words of each row: ``hashes`` of all words in order, ``first[i]:first[i + 1]`` those
    of row ``i``; A-Z are lower-cased unless ``lower`` is false. ``starts`` are their places
    in the column's bytes."""

    def __init__(self, column: pa.Array, word_bytes: np.ndarray = TOKEN_BYTES, lower: bool = True):
        data, offsets = column_bytes(column)
        data = LOWER[data] if lower else data
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = word_bytes[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside[:-1]
        before[offsets] = False
        starts = np.flatnonzero(inside & ~before)
        breaks = np.zeros(len(data) + 1, bool)
        breaks[offsets] = True
        after = np.zeros(len(data), bool)
        after[:] = ~inside[1:] | breaks[1:]
        ends = np.flatnonzero(inside[:-1] & after) + 1
        self.hashes = range_hashes(data, starts, ends)
        self.starts, self.lengths = starts, ends - starts
        self.first = np.searchsorted(starts, offsets)
        self.counts = np.diff(self.first)

    def shingles(self, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs of ``size`` words, and the row of each. With ``short``, a row
        of fewer words, but not none, has its whole sequence as its only one."""
        n = len(self.hashes)
        rows = np.repeat(np.arange(len(self.counts)), self.counts)
        out = np.zeros(max(0, n - size + 1), U64)
        for j in range(size):
            out = out * _STEP + self.hashes[j : j + len(out)]
        whole = rows[: len(out)] == rows[size - 1 :] if len(out) else np.zeros(0, bool)
        hashes, owner = mix(out[whole]), rows[: len(out)][whole]
        if short:
            few = np.flatnonzero((self.counts > 0) & (self.counts < size))
            if len(few):
                extra = np.zeros(len(few), U64)
                for j in range(size - 1):
                    has = self.counts[few] > j
                    extra[has] = extra[has] * _STEP + self.hashes[self.first[few[has]] + j]
                hashes = np.concatenate([hashes, mix(extra + self.counts[few].astype(U64))])
                owner = np.concatenate([owner, few])
        return hashes, owner
