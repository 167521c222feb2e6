"""Many texts as flat numpy arrays: words with 64-bit hashes, word n-grams and
sliding minima, without a Python loop over words.

Words are the maximal runs of bytes outside space, tab, line feed, vertical
tab, form feed and carriage return, as they stand in the text's UTF-8 form.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Classes of characters.
SPACE, LETTER, NUMBER, OTHER = range(4)
#: Characters that one round of array work holds, so arrays stay a few MB each.
CHUNK_CHARS = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_GRAM_BASE = 0x2545F4914F6CDD1D
_MASK = (1 << 64) - 1
_SEPARATOR = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


@functools.cache
def characters() -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code point and class of every code point."""
    points = [chr(c) if not 0xD800 <= c < 0xE000 else " " for c in range(0x110000)]
    lower = np.array([ord(x) if len(x := c.lower()) == 1 else ord(c) for c in points], np.uint32)
    first = np.array([unicodedata.category(c)[0] for c in points])
    kind = np.select([first == "L", first == "N"], [LETTER, NUMBER], OTHER).astype(np.uint8)
    kind[[m.start() for m in regex.finditer(r"\s", "".join(points))]] = SPACE
    return lower, kind[lower]


def chunks(lengths: Sequence[int], limit: int = CHUNK_CHARS) -> Iterator[slice]:
    """Consecutive slices of texts of about ``limit`` characters; a longer text
    is a slice of its own."""
    start = total = 0
    for i, n in enumerate(lengths):
        if i > start and total + n > limit:
            yield slice(start, i)
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield slice(start, len(lengths))


def text_batches(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about CHUNK_CHARS bytes of one column."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        for part in chunks(sizes):
            yield batch.slice(part.start, part.stop - part.start)


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self._bases = (base, pow(base, -1, 1 << 64))
        self._tables = (np.ones(0, np.uint64),) * 2

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self._tables[0]):
            size = 1 << max(16, (n - 1).bit_length())
            tables = []
            for base in self._bases:
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                tables.append(np.multiply.accumulate(steps))
            if size > 8 * CHUNK_CHARS:
                return tables[0][:n], tables[1][:n]
            self._tables = tuple(tables)
        return self._tables[0][:n], self._tables[1][:n]


POWERS = Powers(_BASE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of symbols[start:end] for each span; equal spans hash alike wherever they stand."""
    power, inverse = POWERS(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """(starts, ends, hashes, first, joined): the words of all texts as byte
    spans of ``joined``; text i has words first[i] to first[i + 1]."""
    joined = b"\n".join(texts)
    symbols = np.frombuffer(joined, np.uint8)
    apart = np.ones(len(symbols) + 2, np.int8)
    apart[1:-1] = _SEPARATOR[symbols]
    edges = np.flatnonzero(np.diff(apart))
    starts, ends = edges[::2], edges[1::2]
    begins = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=begins[1:])
    return starts, ends, span_hashes(symbols, starts, ends), np.searchsorted(starts, begins), joined


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n consecutive word hashes (len(hashes) - n + 1 of them)."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, done, size, factor, part, rest = np.zeros(count, np.uint64), 0, 1, _GRAM_BASE, hashes, n
    while rest:
        if rest & 1:
            total = total * np.uint64(factor) + part[done : done + count]
            done += size
        rest >>= 1
        if rest:
            part = part[:-size] * np.uint64(factor) + part[size:]
            size, factor = 2 * size, factor * factor & _MASK
    return mix(total)


def sliding(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """pick (minimum or maximum) over each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    extra = width - size
    return pick(values[:-extra], values[extra:]) if extra else values
