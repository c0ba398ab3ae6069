"""Vectorised hashing of words, word windows and lines of many texts at once.

A word is a run of characters other than space and the controls 9 to 13.  The
byte value at each position is weighted by a power of an odd number modulo
2**64 and summed up, so the hash of any byte range is the difference of two
prefix sums, divided by the power at its start.  No Python code runs per word,
and equal byte ranges have equal hashes anywhere in the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLAIN = _LOWER.copy()
_PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_IS_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80
_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(CHUNK_BYTES * 2, 1 << int(count).bit_length())
    if size not in _TABLES:
        _TABLES.clear()
        _TABLES[size] = _powers(BASE, size), _powers(_INVERSE, size)
    return _TABLES[size]


class RangeHash:
    """Hashes of byte ranges of one buffer."""

    def __init__(self, data: np.ndarray):
        forward, self._back = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * forward[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])


@dataclass
class Words:
    """The words of consecutive texts: ``row`` numbers the text of each word."""

    first: int  # position of the first text in its batch
    count: int  # number of texts
    data: np.ndarray  # the texts' bytes
    bounds: np.ndarray  # byte offsets of the texts, one more than there are texts
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    ranges: RangeHash

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Words of each text, or the sum of ``values`` over them."""
        return np.bincount(self.row, weights=values, minlength=self.count).astype(np.int64)

    def offsets(self) -> np.ndarray:
        """Index of the first word of each text, and the number of all words."""
        return np.searchsorted(self.row, np.arange(self.count + 1))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(index of the first word, hash) of each ``size`` words within one text."""
        total = len(self.hash) - size + 1
        if total <= 0:
            return np.zeros(0, np.int64), self.hash[:0]
        value = np.zeros(total, dtype=np.uint64)
        for k in range(size):
            value = value * np.uint64(BASE) + self.hash[k : k + total]
        first = np.flatnonzero(self.row[:total] == self.row[size - 1 :])
        return first, mix(value[first])


def per_row(row: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal values of the same row."""
    return mix(values + mix(row.astype(np.uint64) + np.uint64(1)))


def repeats(keys: np.ndarray) -> np.ndarray:
    """Two masks over the keys: equal to an earlier one, equal to any other one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_other[order[1:][same]] = True
    any_other[order[:-1][same]] = True
    return later, any_other


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a text column; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return offsets, np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, np.uint8)


def word_chunks(column: pa.Array, lower: bool = False, plain: bool = False, size: int = CHUNK_BYTES) -> Iterator[Words]:
    """The words of a text column, whole texts of about ``size`` bytes at a time.

    ``lower`` puts A to Z into lower case; ``plain`` also takes ASCII
    punctuation for space.
    """
    if not len(column):
        return
    offsets, everything = text_buffers(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        data = everything[offsets[first] : offsets[last]]
        if lower or plain:
            data = (_PLAIN if plain else _LOWER)[data]
        bounds = offsets[first : last + 1] - offsets[first]
        yield _words(first, last - first, data, bounds)
        first = last


def _words(first: int, count: int, data: np.ndarray, bounds: np.ndarray) -> Words:
    inside = ~_IS_SPACE[data]
    begins, stops = inside.copy(), np.ones(len(data) + 1, dtype=bool)
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[bounds] = True
    begins[1:] &= ~inside[:-1] | edges[1:-1]
    stops[:-1] = ~inside | edges[:-1]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(stops[1:] & np.append(inside, False)[: len(data)]) + 1
    row = np.searchsorted(bounds, start, side="right") - 1
    ranges = RangeHash(data)
    return Words(first, count, data, bounds, row, start, end, ranges.of(start, end), ranges)


def map_texts(
    frame: DataFrame, keep: list[str], text: str, added: str, compute: Callable[[Words], dict],
    lower: bool = False, plain: bool = False, wanted: Callable[[pa.Array], np.ndarray] | None = None,
) -> DataFrame:
    """The columns ``keep`` and what ``compute`` makes of the words of ``text``.

    ``added`` declares the new columns; ``compute`` gets whole texts, some at a
    time, and returns an array of one value per text for each of them.
    ``wanted`` tells from the first kept column which rows to take.
    """
    fields = StructType.fromDDL(added).fields
    schema = StructType([*(frame.schema[c] for c in keep), *fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if wanted:
                batch = batch.filter(pa.array(wanted(batch.column(0))))
            for words in word_chunks(batch.column(len(keep)), lower, plain):
                new = compute(words)
                kept = [c.slice(words.first, words.count) for c in batch.columns[: len(keep)]]
                values = [_as_array(new[f.name], arrow.field(f.name).type) for f in fields]
                yield pa.RecordBatch.from_arrays([*(c.cast(t.type) for c, t in zip(kept, arrow)), *values], schema=arrow)

    columns = [F.col(f"`{c}`") for c in keep]
    return frame.select(*columns, F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(run, schema)


def _as_array(values, kind: pa.DataType) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values, kind)


def lists(row: np.ndarray, values: np.ndarray, count: int) -> pa.Array:
    """One list per text of the ``values`` of its ``row`` (rows in order)."""
    offsets = np.searchsorted(row, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64) if values.dtype == np.uint64 else values))


def slot_table(frame: DataFrame, slot: Column, bits: int) -> np.ndarray:
    """Which of the ``2**bits`` values of ``slot`` (from 0) occur in ``frame``.

    The table has the same size however many rows there are.
    """
    slot = slot + 1  # bitmaps count from 1
    maps = frame.groupBy(F.bitmap_bucket_number(slot).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros((1 << bits) // 8, dtype=np.uint8)
    for k, found in maps.collect():
        part = np.frombuffer(found, dtype=np.uint8)[: len(out)]
        out[(k - 1) * len(part) : k * len(part)] = part
    return np.unpackbits(out, bitorder="little").astype(bool)


def code_points(data: np.ndarray) -> np.ndarray:
    """Number of code points before each byte, and in all."""
    out = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(_IS_FIRST_BYTE[data], out=out[1:])
    return out
