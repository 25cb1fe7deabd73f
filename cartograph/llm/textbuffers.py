"""Texts of Arrow batches as flat byte arrays, cut into words with numpy.

Words are runs of bytes other than space and the controls 0x09 to 0x0D, which
in UTF-8 is the same as runs of characters other than these.  All functions
work on whole texts; :func:`slices` bounds how many bytes are handled at once,
so memory does not depend on how many rows Spark puts into a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# A 64-bit value per byte and the base of the polynomial hash of a word.
_BYTE_VALUES = np.random.default_rng(20_011).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def small_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python in batches of a thousand rows.

    Ten thousand rows, the usual number, take much memory where texts are
    long.  The setting changes no results.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def slices(batches: Iterable[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        ends = flat(batch[column])[1]
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[row] + max_bytes, "right")) - 1
            stop = min(max(stop, row + 1), batch.num_rows)
            yield batch.slice(row, stop - row)
            row = stop


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string or binary column; null counts as empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or
                                  pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    buffers = column.buffers()
    if len(column) == 0 or buffers[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case; all other bytes as they are."""
    return _LOWER[data]


def without_spaces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that belong to words, and the row offsets among them."""
    inside = ~_IS_SPACE[data]
    return data[inside], np.append(0, np.cumsum(inside))[offsets]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               breaks: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and per row the offset of its first word.

    ``breaks`` tells for each value of a byte whether it separates words.
    """
    inside = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                block: int = 1 << 20) -> np.ndarray:
    """A 64-bit polynomial hash of each word; equal words have equal hashes.

    Works in blocks of about ``block`` bytes, so that a very long text takes
    eight bytes per word, not per character.
    """
    out = np.empty(len(start), np.uint64)
    first = 0
    while first < len(start):
        last = int(np.searchsorted(start, start[first] + block))
        last = max(last, first + 1)
        low, high = start[first], end[last - 1]
        powers = _powers(int(high - low) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * powers[:-1], out=sums[1:])
        s, e = start[first:last] - low, end[first:last] - low
        # Divide by the power at the start: multiply up to the common last power.
        out[first:last] = (sums[e] - sums[s]) * powers[len(powers) - 1 - s]
        out[first:last] *= _inverse_power(len(powers) - 1)
        first = last
    return mixed(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(31))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by its first word."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out *= _BASE
        out += words[k:k + count]
    return mixed(out)


def fits(rows: np.ndarray, size: int) -> np.ndarray:
    """Which window starts lie in one row: ``rows`` has each row's first word."""
    total = int(rows[-1]) if len(rows) else 0
    room = np.repeat(rows[1:], np.diff(rows)) - np.arange(total)
    return room[:max(0, total - size + 1)] >= size


def ragged(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indices ``starts[i], starts[i] + 1, ...`` (``lengths[i]`` of them) for all i."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


_POWERS = np.ones(1, np.uint64)


def _powers(count: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < count:
        _POWERS = np.full(max(count, 1 << 16), _BASE, np.uint64)
        _POWERS[0] = 1
        np.cumprod(_POWERS, out=_POWERS)
    return _POWERS[:count]


def _inverse_power(exponent: int) -> np.uint64:
    return np.uint64(pow(pow(int(_BASE), -1, 2**64), exponent, 2**64))


def string_hashes(data: np.ndarray, size: int, block: int = 1 << 20) -> np.ndarray:
    """Hash of each string of ``size`` bytes, by its first byte."""
    out = np.empty(max(0, len(data) - size + 1), np.uint64)
    for low in range(0, len(out), block):
        part = data[low:low + block + size - 1]
        powers = _powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * powers[:-1], out=sums[1:])
        count = len(part) - size + 1
        found = (sums[size:] - sums[:count]) * powers[len(part):len(part) - count:-1]
        out[low:low + count] = found * _inverse_power(len(part))
    return mixed(out)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, by the first of them."""
    values, reach = values.copy(), 1
    while reach < width:
        step = min(reach, width - reach)
        np.minimum(values[:-step], values[step:], out=values[:-step])
        reach += step
    return values[:max(0, len(values) - width + 1)]
