"""Words of many texts at once, as numpy arrays over Arrow's UTF-8 buffers.

A word is a maximal run of characters other than space and U+0009 to U+000D.
These separators are single bytes in UTF-8, so texts are cut without decoding
them. Hashes are 64-bit; unequal words share one with negligible probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20
LONG_SPAN = 256
ODD = np.uint64(0x9E3779B97F4A7C15)
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Texts:
    """UTF-8 bytes of some texts; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Spans:
    """Byte ranges inside texts, in text order; ``row`` is the text's index."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray


def from_arrow(column: pa.Array) -> Texts:
    """The bytes of a string column; a null counts as an empty text."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return Texts(data, offsets - offsets[0])


def spans(texts: Texts, separators: np.ndarray = SEPARATORS) -> Spans:
    """Maximal runs of non-separator bytes; none crosses from one text into the next."""
    solid = ~separators[texts.data]
    filled = texts.offsets[:-1][texts.offsets[1:] > texts.offsets[:-1]]
    before = np.zeros(len(solid) + 1, bool)
    before[1:] = solid
    before[filled] = False
    starts = np.flatnonzero(solid & ~before[:-1])
    after = np.zeros(len(solid) + 1, bool)
    after[:-1] = solid
    after[filled] = False
    ends = np.flatnonzero(solid & ~after[1:]) + 1
    return Spans(starts, ends, np.searchsorted(texts.offsets, starts, side="right") - 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * MIX_1
    h = (h ^ (h >> np.uint64(27))) * MIX_2
    return h ^ (h >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, eight bytes a step; long ranges go through XXH64."""
    size = ends - starts
    out = mix(size.astype(np.uint64) + ODD)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    at, live, step = starts, np.flatnonzero((size > 0) & (size <= LONG_SPAN)), 0
    while len(live):
        left = size[live] - 8 * step
        word = eight[at[live] + 8 * step]
        short = left < 8
        word[short] &= (np.uint64(1) << (left[short].astype(np.uint64) * np.uint64(8))) - np.uint64(1)
        out[live] = mix((out[live] ^ word) * ODD + np.uint64(step))
        live, step = live[left > 8], step + 1
    for i in np.flatnonzero(size > LONG_SPAN):
        out[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]])
    return out


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each sequence of ``n`` consecutive hashes, built from runs of doubling width."""
    power = lambda k: np.uint64(pow(int(ODD), k, 1 << 64))
    out, done, have, width = None, 0, hashes, 1
    while True:
        if n & width:
            count = max(0, len(have) - done)
            out = have if out is None else out[:count] + have[done:] * power(done)
            done += width
        if 2 * width > n:
            return mix(out)
        count = max(0, len(have) - width)
        have = have[:count] + have[width:] * power(width)
        width *= 2


def per_row(row: np.ndarray, values: np.ndarray | None, rows: int) -> np.ndarray:
    """The sum of ``values`` (or the count) for each text, as int64."""
    if values is None:
        return np.bincount(row, minlength=rows).astype(np.int64)
    return np.bincount(row, weights=values, minlength=rows).astype(np.int64)


def slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``SLICE_BYTES`` of text each; a longer text stands alone."""
    ends = from_arrow(batch.column(text)).offsets[1:]
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def with_text_columns(df: DataFrame, text: str, fields: StructType,
                      compute: Callable[[pa.Array], list[pa.Array]], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``df`` and new columns computed from whole texts, a slice of rows at a time.

    ``compute`` gets the text column of some rows and returns one array for
    each of ``fields``.
    """
    source = df.select(*[df[c] for c in keep], df[text].alias("__text"))
    schema = StructType([*source.schema.fields[:-1], *fields.fields])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, len(keep)):
                columns = [part.column(i) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(columns + compute(part.column(len(keep))), names=names)

    return source.mapInArrow(run, schema)
