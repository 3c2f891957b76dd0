"""Lines that stand in many documents, such as menus, notices and slogans.

Two Bloom filters tell them from the great mass of lines that stand in one document: the first takes each document's
line hashes, the second those that the first has already.  Only lines that the second filter knows are shuffled, to be
counted exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailywx.llm.text import lower_ascii
from dailywx.session import checkpoint

#: What is stripped from both ends of a line before lines are compared.
BLANKS = " \t\n\v\f\r"
#: Words of 64 bits that one row of a filter's partial result covers.
SLICE = 1 << 14


class SeenTwice:
    """A pair of Bloom filters over 64-bit hashes: those seen once and, by and large, those seen twice or more.

    A hash sets four bits of one word.  ``twice`` has every hash that was added twice, to one filter or to two that were
    merged since, and a few others.
    """

    def __init__(self, words: int):
        self.once, self.twice = np.zeros(words, np.uint64), np.zeros(words, np.uint64)

    @staticmethod
    def bits(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """The word of each hash, in the order of the hashes' size, and its bits there."""
        one, mask = np.uint64(1), np.zeros(len(hashes), np.uint64)
        for shift in (0, 6, 12, 18):
            mask |= one << ((hashes >> np.uint64(shift)) & np.uint64(63))
        return (hashes >> np.uint64(65 - words.bit_length())).astype(np.int64), mask

    def add(self, hashes: np.ndarray) -> None:
        hashes, counts = np.unique(hashes, return_counts=True)
        if len(hashes):
            at, mask = self.bits(hashes, len(self.once))
            again = (counts > 1) | (self.once[at] & mask == mask)
            first = np.flatnonzero(np.diff(at, prepend=-1))
            self.once[at[first]] |= np.bitwise_or.reduceat(mask, first)
            self.twice[at[first]] |= np.bitwise_or.reduceat(np.where(again, mask, np.uint64(0)), first)

    def merge(self, at: np.ndarray, once: np.ndarray, twice: np.ndarray) -> None:
        """Take in the words ``at`` of another pair of filters."""
        self.twice[at] |= twice | (self.once[at] & once)
        self.once[at] |= once


def _build(words: int):
    """A partition's filters as rows (slice, places, once, twice), without the words that are 0."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenTwice(words)
        for batch in batches:
            seen.add(batch.column(0).flatten().to_numpy().view(np.uint64))
        at = np.flatnonzero(seen.once)
        for part in np.split(at, np.flatnonzero(np.diff(at // SLICE)) + 1) if len(at) else []:
            yield pa.RecordBatch.from_pydict({
                "slice": pa.array([part[0] // SLICE], pa.int32()), "places": [(part % SLICE).astype(np.uint16).tobytes()],
                "once": [seen.once[part].tobytes()], "twice": [seen.twice[part].tobytes()],
            })

    return build


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All partitions' rows of a slice as one row (slice, twice)."""
    slices: dict[int, SeenTwice] = {}
    for batch in batches:
        for row in batch.to_pylist():
            places = np.frombuffer(row["places"], np.uint16)
            once, twice = np.frombuffer(row["once"], np.uint64), np.frombuffer(row["twice"], np.uint64)
            slices.setdefault(row["slice"], SeenTwice(SLICE)).merge(places, once, twice)
    for i, seen in slices.items():
        yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "twice": [seen.twice.tobytes()]})


def _keys(text: Column, min_length: int) -> Column:
    """The distinct lines of a text as they are compared: stripped, with A-Z in lower case."""
    lines = F.transform(F.split(lower_ascii(F.coalesce(text, F.lit(""))), "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))
    return F.array_distinct(F.filter(lines, lambda line: F.char_length(line) >= min_length))


def _suspected(docs: DataFrame, text_col: str, min_length: int, filter_bytes: int):
    """Whether a line's hash may stand in two rows of ``docs``; every one that does is found."""
    words = max(SLICE, 1 << (filter_bytes // 8).bit_length() - 1)
    hashes = docs.select(F.transform(_keys(docs[text_col], min_length), lambda key: F.xxhash64(key)).alias("hashes"))
    parts = hashes.mapInArrow(_build(words), "slice int, places binary, once binary, twice binary")
    twice = np.zeros(words, np.uint64)
    for row in parts.repartition("slice").mapInArrow(_merge, "slice int, twice binary").toLocalIterator():
        twice[row["slice"] * SLICE:(row["slice"] + 1) * SLICE] = np.frombuffer(row["twice"], np.uint64)
    table = docs.sparkSession.sparkContext.broadcast(twice)

    @F.arrow_udf("boolean")
    def suspected(column: pa.Array) -> pa.Array:
        at, mask = SeenTwice.bits(column.to_numpy().view(np.uint64), words)
        return pa.array(table.value[at] & mask == mask)

    return suspected


def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """The texts without the lines whose digests are listed."""
    kept, counts = [], []
    for text, digests in zip(texts.cast(pa.large_binary()), dropped):
        if not digests.is_valid:
            kept.append(None)
            counts.append(0)
            continue
        digests, lines = set(digests.as_py()), text.as_py().split(b"\n")
        rest = [x for x in lines if hashlib.sha256(x.strip(BLANKS.encode()).lower()).digest() not in digests]
        kept.append(b"\n".join(rest))
        counts.append(len(lines) - len(rest))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], ["text", "n_dropped"]
    )


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 10, min_length: int = 1, keep_first: bool = False,
    id_col: str = "doc_id", text_col: str = "text", filter_bytes: int = 1 << 25,
) -> DataFrame:
    """Drop every line that stands in at least ``min_docs`` (two or more) rows of ``docs``.

    Lines end at line feeds.  They are the same if they are so without white space at both ends and with A-Z in lower
    case; those of fewer than ``min_length`` characters always stay.  With ``keep_first``, the document with the
    smallest id keeps its copies.  Returns (row, text, n_lines, n_dropped): all columns of the document, and its other
    lines joined by line feeds.  A null text is an empty one, which has one empty line.

    The result never depends on ``filter_bytes``, the size of each filter and of what is sent to every executor: a
    filter that is too small lets more lines through to the exact count.  It works best with 1.5 bytes for each distinct
    line.  Only digests are shuffled for the count, and documents meet their dropped lines by id.
    """
    if min_docs < 2:
        raise ValueError("a repeated line stands in two documents at least")
    suspected = _suspected(docs, text_col, max(min_length, 1), filter_bytes)
    lines = docs.select(docs[id_col].alias("id"), F.explode(_keys(docs[text_col], max(min_length, 1))).alias("key"))
    lines = lines.where(suspected(F.xxhash64("key"))).select("id", F.unhex(F.sha2(F.col("key").cast("binary"), 256)).alias("digest"))
    lines = checkpoint(lines, "suspected-lines")
    counts = lines.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    # Written first, so that Spark can split a line that very many documents have when it joins the two tables.
    counts = checkpoint(counts.where(F.col("n") >= min_docs).select("digest", "first"), "repeated-lines")
    repeated = lines.join(counts, "digest")
    if keep_first:
        repeated = repeated.where(~F.col("id").eqNullSafe(F.col("first")))
    dropped = repeated.groupBy("id").agg(F.collect_set("digest").alias("dropped"))
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("own_id"), F.struct(docs["*"]).alias("row"), text.alias("text"))
    found = rows.join(dropped, F.col("own_id").eqNullSafe(F.col("id")), "left")
    without = F.arrow_udf(_without, "struct<text: string, n_dropped: bigint>")
    rest = without(F.when(F.col("dropped").isNotNull(), F.col("text")), F.col("dropped"))
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return found.select("row", "text", n_lines.cast("bigint").alias("n_lines"), rest.alias("rest")).select(
        "row", F.coalesce("rest.text", "text").alias("text"), "n_lines", F.col("rest.n_dropped").alias("n_dropped")
    )
