"""Token ids in files, by a canonical Huffman code."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailywx.llm.text import slices, texts_of
from dailywx.llm.token_ids import word_encoder
from dailywx.session import checkpoint

#: Ids from one checkpoint to the next; decoding runs on all checkpoints of a block at once.
STRIDE = 256
BLOCK_BYTES = 1 << 20


def code_lengths(counts: np.ndarray, most: int) -> np.ndarray:
    """The best code lengths of up to ``most`` bits for symbols with these counts; 0 for symbols that don't occur.

    In each of ``most`` rounds neighbours of the sorted list are packed into pairs, which join the single symbols in the
    next one.  How many symbols each round contributes to the cheapest 2n - 2 entries gives the lengths.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << most:
        raise ValueError(f"{len(used)} symbols need codes of more than {most} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.float64)
    rounds, now = [], single
    for _ in range(most):
        rounds.append(now)
        pairs = now[:len(now) // 2 * 2].reshape(-1, 2).sum(1)
        now = np.concatenate([single, pairs])
        order = np.argsort(now, kind="stable")
        rounds[-1] = order < len(single)
        now = now[order]
    take = 2 * len(used) - 2
    for is_single in [*reversed(rounds[:-1]), np.ones(len(used), bool)]:
        symbols = int(is_single[:take].sum())
        lengths[used[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


class Code:
    """A canonical code: shorter codes first, and symbols in order among equal lengths, so lengths say it all."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.most = int(self.lengths.max(initial=1))
        symbols = np.flatnonzero(self.lengths)
        symbols = symbols[np.argsort(self.lengths[symbols], kind="stable")]
        room = 1 << (self.most - self.lengths[symbols])
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[symbols] = (np.cumsum(room) - room) >> (self.most - self.lengths[symbols])
        self.symbol_at = np.zeros(1 << self.most, np.int64)
        self.symbol_at[:room.sum()] = np.repeat(symbols, room)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids``, filled up to whole bytes, and the bit offset of every STRIDE-th id."""
        size = self.lengths[ids]
        ends = np.cumsum(size)
        starts = ends - size
        out = np.zeros((int(ends[-1]) + 7 >> 3) + 4, np.uint8)
        value = self.codes[ids] << (32 - size - (starts & 7))
        for i in range(4):
            np.add.at(out, (starts >> 3) + i, (value >> (24 - 8 * i) & 255).astype(np.uint8))
        return out[:-4].tobytes(), starts[::STRIDE]

    def decode(self, data: bytes, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """``counts`` ids from each bit offset of ``starts``, one after the other."""
        raw = np.frombuffer(data + bytes(4), np.uint8).astype(np.int64)
        at, out = starts.copy(), np.zeros((len(starts), int(counts.max(initial=0))), np.int64)
        for i in range(out.shape[1]):
            byte = at >> 3
            window = raw[byte] << 24 | raw[byte + 1] << 16 | raw[byte + 2] << 8 | raw[byte + 3]
            out[:, i] = self.symbol_at[window >> (32 - self.most - (at & 7)) & (1 << self.most) - 1]
            at = np.minimum(at + self.lengths[out[:, i]], 8 * len(data))
        return out[np.arange(out.shape[1]) < counts[:, None]]


def _ids(docs: DataFrame, tokenizer: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    rows = texts_of(docs, id_col, text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in (part for whole in batches for part in slices(whole, 1)):
            ids = [np.frombuffer(x + end, "<u4") for x in ids_of(batch.column(1).to_pylist())]
            short = [x.astype("<u2") if x.max() < 1 << 16 else x for x in ids]  # the length tells which
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in short])],
                ["doc_id", "n", "ids"],
            )

    return rows.mapInArrow(encode, f"doc_id {_type(rows)}, n bigint, ids binary")


def _type(rows: DataFrame) -> str:
    return rows.schema["doc_id"].dataType.simpleString()


def _array(ids: bytes, n: int) -> np.ndarray:
    return np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4").astype(np.int64)


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2, most: int = 18, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenize whole texts, end each with ``end_id`` and write the ids to ``folder`` in ascending order of document ids.

    ``blocks`` holds the coded documents, about BLOCK_BYTES to a row, each with the bit offsets of its checkpoints;
    every block can be decoded alone.  ``code`` has the code lengths, from the counts of all ids, and ``parts`` how many
    ids come before each file.  Null text is empty text: the end id alone.  Documents without an id come first.
    """
    ids = checkpoint(_ids(docs, tokenizer, end_id, id_col, text_col), "token-ids")
    spark = docs.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for n, x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = np.bincount(_array(x, n), minlength=len(total))
                own[:len(total)] += total
                total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = ids.select("n", "ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(max(counts["id"].to_pylist(), default=0) + 1, np.int64)
    table[counts["id"].to_numpy()] = counts["n"].to_numpy()
    lengths = code_lengths(table, most)
    spark.createDataFrame(pa.table({"id": np.flatnonzero(lengths), "length": lengths[lengths > 0].astype(np.int32)})).coalesce(1).write.parquet(f"{folder}/code")
    code = spark.sparkContext.broadcast(lengths)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, before = Code(code.value), TaskContext.get().partitionId(), 0
        docs_, sizes, data, offsets, filled = [], [], [], [], 0

        def block() -> pa.RecordBatch:
            row = [part, before, docs_, sizes, b"".join(data), offsets]
            return pa.RecordBatch.from_pylist([dict(zip(kind.names, row))], kind)

        kind = None
        for batch in batches:
            kind = kind or pa.schema([
                ("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(batch.schema.field(0).type)),
                ("sizes", pa.list_(pa.int64())), ("data", pa.binary()), ("offsets", pa.list_(pa.int64())),
            ])
            for doc, n, x in zip(*(c.to_pylist() for c in batch.columns)):
                bits, starts = own.encode(_array(x, n))
                offsets += (starts + 8 * filled).tolist()
                filled += len(bits)
                docs_.append(doc)
                sizes.append(n)
                data.append(bits)
                if filled >= BLOCK_BYTES:
                    yield block()
                    before += sum(sizes)
                    docs_, sizes, data, offsets, filled = [], [], [], [], 0
        if docs_:
            yield block()

    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(
        blocks, f"part int, before bigint, doc_ids array<{_type(ids)}>, sizes array<bigint>, data binary, offsets array<bigint>"
    ).write.option("compression", "none").parquet(f"{folder}/blocks")
    sizes = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda total, x: total + x)
    parts = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.max(F.col("before") + sizes).alias("n")).orderBy("part").toArrow()
    n = parts["n"].to_numpy()
    spark.createDataFrame(pa.table({"part": parts["part"], "start": np.cumsum(n) - n})).coalesce(1).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) and, if asked for, ``ids`` as little-endian 32-bit integers.

    ``start`` is the number of ids of all documents before this one.
    """
    found = spark.read.parquet(f"{folder}/code").toArrow()
    lengths = np.zeros(max(found["id"].to_pylist(), default=0) + 1, np.int64)
    lengths[found["id"].to_numpy()] = found["length"].to_numpy()
    code = spark.sparkContext.broadcast(lengths)
    parts = F.broadcast(spark.read.parquet(f"{folder}/parts"))  # one row for each file
    blocks = spark.read.parquet(f"{folder}/blocks").join(parts, "part")
    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Code(code.value)
        for batch in batches:
            for row in range(batch.num_rows):
                start, docs, sizes, data, offsets = (c[row].as_py() if i in (0, 3) else c[row].values for i, c in enumerate(batch.columns))
                sizes, offsets = sizes.to_numpy(), offsets.to_numpy()
                strides = -(-sizes // STRIDE)
                counts = np.full(len(offsets), STRIDE)
                counts[np.cumsum(strides) - 1] = sizes - (strides - 1) * STRIDE
                ids = own.decode(data, offsets, counts).astype("<u4").tobytes()
                ends = np.cumsum(sizes)
                texts = [ids[4 * a:4 * b] for a, b in zip(ends - sizes, ends)]
                columns = [
                    docs, pa.array(start + ends - sizes), pa.array(sizes), pa.array([zlib.crc32(x) for x in texts], pa.int64()),
                    *([pa.array(texts, pa.binary())] * with_ids),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.select((F.col("start") + F.col("before")).alias("start"), "doc_ids", "sizes", "data", "offsets").mapInArrow(
        decode, f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    )
