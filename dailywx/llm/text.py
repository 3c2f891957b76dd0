"""Texts as Spark columns and as arrays of word hashes."""

from __future__ import annotations

import functools
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes hashed at once; bounds the memory of a task whatever the length of a text.
WINDOW = 1 << 20
FACTOR = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def texts_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, as ``doc_id`` and ``text`` (null counts as empty); other columns can't clash."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def byte_classes(separators: bytes) -> np.ndarray:
    """For each byte its lower-case form, or 0 where it separates words."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[0] = 255  # UTF-8 has no byte 255
    table[list(separators)] = 0
    return table


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without nulls, and each text's bounds in them."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


@functools.cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(FACTOR, -1, 1 << 64)
    up, down = np.full(n, FACTOR, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def word_spans(low: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word; ``low`` has the bytes' classes, and no word reaches over a text's bounds."""
    inside = low != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[first[1:] - 1] = inside[first[1:] - 1]
    return starts, np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of the texts in order, and each text's bounds in them."""
    low = classes[data]
    starts, stops = word_spans(low, bounds)
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        begin = starts[at]
        to = max(int(np.searchsorted(stops, begin + WINDOW, "right")), at + 1)
        size = int(stops[to - 1] - begin)
        up, down = _powers(max(WINDOW, 1 << (size - 1).bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(low[begin:begin + size] * up[:size], out=sums[1:])
        a, b = starts[at:to] - begin, stops[at:to] - begin
        out[at:to] = (sums[b] - sums[a]) * down[a]
        at = to
    return mixed(out), np.searchsorted(starts, bounds)


def slices(batch: pa.RecordBatch, column: int, most: int = WINDOW):
    """Parts of ``batch`` with about ``most`` bytes of text each; a longer text is a part of its own.

    After each part, memory that Arrow has no more use for goes back to the system.
    """
    sizes = np.cumsum(np.diff(text_bytes(batch.column(column))[1])) if batch.num_rows else np.zeros(0, np.int64)
    at = 0
    while at < batch.num_rows:
        done = sizes[at - 1] if at else 0
        to = max(int(np.searchsorted(sizes, done + most, "right")), at + 1)
        yield batch.slice(at, to - at)
        pa.default_memory_pool().release_unused()
        at = to
