"""Benchmark passages in documents, by multi-pattern search with block shifts."""

from __future__ import annotations

import functools
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailywx.llm.text import slices
from dailywx.session import checkpoint

#: Words of texts whose A-Z are in lower case: everything but ASCII punctuation, white space and controls.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Bytes of benchmark text searched for in one pass, whose tables take about 150 times as much; a larger benchmark takes
#: more passes.
BLOCK_BYTES = 1 << 20
SPANS = "array<struct<start:int,stop:int>>"
SPANS_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def words_of(text: bytes) -> list[bytes]:
    return WORDS.findall(text.lower())


class PassageSearch:
    """Finds windows of words in word lists, one pass for each window length.

    The last two words under a window's end are a block.  The shift table says how far the window can move on before
    this block could stand at its place in any test string: most blocks occur in none, so most of a text is skipped.
    A shift of 0 leads to the test strings that end with the block, dealt by their first word, which are then compared
    word by word.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        strings: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                own = tuple(words[i:i + window])
                strings[len(own)][own].add(item)
        self.tables = []
        for m, own in sorted(strings.items()):
            block = min(2, m)
            shift: dict[tuple, int] = {}
            ends: dict[tuple, dict[bytes, list]] = defaultdict(lambda: defaultdict(list))
            for string, ids in own.items():
                for end in range(block, m + 1):
                    key = string[end - block:end]
                    shift[key] = min(m - end, shift.get(key, m))
                ends[string[m - block:]][string[0]].append((string, ids))
            self.tables.append((m, block, shift, ends))

    def __call__(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """Each occurrence: first word, word after the last, items."""
        for m, block, shift, ends in self.tables:
            i, most = m, m - block + 1
            while i <= len(words):
                key = tuple(words[i - block:i])
                if step := shift.get(key, most):
                    i += step
                    continue
                for string, ids in ends[key].get(words[i - m], ()):
                    if tuple(words[i - m:i]) == string:
                        yield i - m, i, ids
                i += 1


def find_passages(
    docs: DataFrame, benchmark: DataFrame, carry: Column, window: int = 13,
    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search whole texts for every ``window`` consecutive words of a benchmark item (a shorter item: all its words).

    Returns (row, n_words, spans, items): ``carry`` of the document, its number of words, the word ranges [start, stop)
    that occurrences cover, joined where they overlap, and the items they are from.  Null texts have no words; items
    without id or words are never found.  The benchmark is taken in blocks of ``block_bytes``.  Each is searched for in a
    pass of its own, so a large benchmark needs more time but no more memory, and a worker makes a block's tables once.
    """
    items = benchmark.select(
        benchmark[item_col].cast("string").alias("item"), benchmark[item_text_col].cast("binary").alias("text")
    ).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    rows = docs.select(carry.alias("row"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    if blocks == 1:
        return _one_pass(rows, "row", items, window)
    rows = checkpoint(rows.withColumn("number", F.monotonically_increasing_id()), "searched-texts")
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    passes = [checkpoint(_one_pass(rows, "number", items.where(block == i), window), "passages") for i in range(blocks)]
    found = functools.reduce(DataFrame.unionByName, passes).groupBy("number").agg(
        F.first("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )
    joined = F.arrow_udf(lambda column: pa.array([_joined(x) for x in column.to_pylist()], column.type), SPANS)
    return rows.select("number", "row").join(found, "number").select("row", "n_words", joined("spans").alias("spans"), "items")


def _joined(spans: list[dict]) -> list[dict]:
    """Word ranges in order, as one where they overlap or touch."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda x: x["start"]):
        if out and span["start"] <= out[-1]["stop"]:
            out[-1]["stop"] = max(span["stop"], out[-1]["stop"])
        else:
            out.append(dict(span))
    return out


@functools.lru_cache(maxsize=1)
def _tables(items: _Items, window: int) -> PassageSearch:
    """The tables of a block, kept by the worker for its next tasks until it gets another block."""
    return PassageSearch(items(), window)


class _Items:
    """A block's broadcast items; all copies are equal, so that a worker knows them again."""

    def __init__(self, block: str, table: Broadcast):
        self.block, self.table = block, table

    def __call__(self) -> list[tuple[str, bytes]]:
        return self.table.value

    def __eq__(self, other: object) -> bool:
        return isinstance(other, _Items) and self.block == other.block

    def __hash__(self) -> int:
        return hash(self.block)


def _one_pass(rows: DataFrame, key: str, items: DataFrame, window: int) -> DataFrame:
    """(``key``, n_words, spans, items) of every row, for a block of items."""
    table = rows.sparkSession.sparkContext.broadcast([(x["item"], bytes(x["text"])) for x in items.toLocalIterator()])
    block = _Items(uuid.uuid4().hex, table)
    kind = rows.schema[key].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _tables(block, window)
        for batch in (part for whole in batches for part in slices(whole, 1)):
            counts, spans, found = [], [], []
            for text in batch.column(1).cast(pa.large_binary()).to_pylist():
                words = words_of(text)
                hits = list(find(words))
                counts.append(len(words))
                spans.append(_joined([{"start": a, "stop": b} for a, b, _ in hits]))
                found.append(sorted({x for _, _, ids in hits for x in ids}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int32()), pa.array(spans, SPANS_ARROW), pa.array(found, pa.list_(pa.string()))],
                [key, "n_words", "spans", "items"],
            )

    return rows.select(key, "text").mapInArrow(search, f"{key} {kind}, n_words int, spans {SPANS}, items array<string>")


def words_hit() -> Column:
    """The number of words that ``spans`` cover."""
    return F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + x["stop"] - x["start"])


def is_contaminated(hit: Column, words: Column, one_in: int = 20) -> Column:
    """At least one word in ``one_in`` is hit."""
    return (hit > 0) & (one_in * hit >= words)


def clean_documents(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **names: str) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, as they are."""
    found = find_passages(docs, benchmark, F.struct(docs["*"]), text_col=text_col, **names)
    return found.where(~is_contaminated(words_hit(), F.col("n_words"))).select("row.*")
