"""Best-fit packing of tokenized documents into sequences of a fixed capacity."""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailywx.llm.text import slices, texts_of
from dailywx.llm.token_ids import byte_encoder
from dailywx.session import checkpoint

#: Documents of one length are ranked in so many lines, so that a common length isn't one task's work.
LINES = 128


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
    id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False,
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut only those longer than ``capacity``.

    Returns (doc_id, piece, start, length, ids_crc32) and, if asked for, ``planes``: the lowest bytes of all ids, then the
    next ones and so on, which takes half the room once Spark has compressed it.  ``pack`` turns them into ids.
    All pieces of a cut document but its first are full.  Null text is empty text: one piece with the end id alone.
    """
    rows = texts_of(docs, id_col, text_col)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["planes"] * with_ids
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(tokenizer)
        for batch in (part for whole in batches for part in slices(whole, 1)):
            kept, out = [], []
            for i, ids in enumerate(encode(batch.column(1).to_pylist())):
                ids += end
                n = len(ids) // 4
                first = (n - 1) % capacity + 1
                for piece, stop in enumerate(range(first, n + 1, capacity)):
                    start = max(0, stop - capacity) if piece else 0
                    own = ids[4 * start:4 * stop]
                    kept.append(i)
                    planes = np.frombuffer(own, np.uint8).reshape(-1, 4).T.tobytes() if with_ids else b""
                    out.append((piece, start, stop - start, zlib.crc32(own), planes))
            columns = list(zip(*out))
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][:len(names) - 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(kept)), *map(pa.array, columns, kinds)], names
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    kinds = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", planes binary" * with_ids
    return rows.mapInArrow(cut, kinds)


def best_fit_runs(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Best-fit decreasing for ``counts[n]`` pieces of each length n, by runs instead of single pieces.

    Lengths go from long to short, and the pieces of a length stand in line by rank.  In each step the smallest gap that
    holds the length meets the whole line: every open sequence with that gap takes as many pieces as fit, in rank
    order, and moves on to its new gap.  If no gap is left the line opens new sequences.  The result is that of packing
    piece by piece, but the work depends on ``capacity`` alone and not on the number of pieces.

    A row (first, sequence, each, offset, length) says that from the piece numbered ``first`` on (all pieces in line,
    long ones first) each sequence from ``sequence`` on takes ``each`` pieces, beginning at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs (first sequence, how many)
    sizes: list[int] = []
    waiting: list[int] = []  # gaps too small for the present length
    runs, opened, first = [], 0, 0

    def leave(gap: int, sequence: int, many: int) -> None:
        if gap and many:
            if not gaps[gap]:
                heapq.heappush(sizes, gap) if gap >= length else waiting.append(gap)
            gaps[gap].append((sequence, many))

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        if not left:
            continue
        for gap in waiting:
            heapq.heappush(sizes, gap)
        waiting = []
        while sizes and sizes[0] < length:
            waiting.append(heapq.heappop(sizes))
        while left:
            if sizes:
                gap = sizes[0]
                sequence, many = gaps[gap].pop()
                if not gaps[gap]:
                    heapq.heappop(sizes)
            else:
                gap, sequence, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = gap // length
            full, rest = min(many, left // each), 0
            if full:
                runs.append((first, sequence, each, capacity - gap, length))
                leave(gap - each * length, sequence, full)
            if full < many:
                rest = left - full * each
                if rest:
                    runs.append((first + full * each, sequence + full, rest, capacity - gap, length))
                    leave(gap - rest * length, sequence + full, 1)
                leave(gap, sequence + full + bool(rest), many - full - bool(rest))
            first += full * each + rest
            left -= full * each + rest
    return np.array(runs, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place every row of ``pieces`` (doc_id, piece, length, ...) in a sequence: adds ``sequence_id`` and ``offset``.

    The pieces are counted by length and ranked within their length; only these counts, at most capacity x LINES
    numbers, reach the driver.  Rows that repeat a document are packed like any other.  ``planes`` of ids become ``ids``,
    as little-endian 32-bit integers.
    """
    spark = pieces.sparkSession
    pieces = checkpoint(pieces.withColumn("line", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(LINES)).cast("int")), "pieces")
    table = np.zeros((capacity + 1, LINES), np.int64)
    for length, line, n in pieces.groupBy("length", "line").count().collect():
        table[length, line] = n
    counts = table.sum(1)
    before = np.cumsum(table[::-1].ravel()).reshape(table.shape)[::-1] - table  # pieces in line before each (length, line)
    plan = spark.sparkContext.broadcast((before, best_fit_runs(counts, capacity)))

    planes = ["planes"] * ("planes" in pieces.columns)

    @F.pandas_udf("sequence_id bigint, offset bigint" + ", ids binary" * len(planes))
    def place(length: pd.Series, line: pd.Series, rank: pd.Series, *planes: pd.Series) -> pd.DataFrame:
        before, runs = plan.value
        at = before[length.to_numpy(), line.to_numpy()] + rank.to_numpy() - 1
        first, sequence, each, offset, size = runs[np.searchsorted(runs[:, 0], at, "right") - 1].T
        places = {"sequence_id": sequence + (at - first) // each, "offset": offset + (at - first) % each * size}
        ids = {"ids": column.map(lambda x: np.frombuffer(x, np.uint8).reshape(4, -1).T.tobytes()) for column in planes}
        return pd.DataFrame(places | ids)

    rank = F.row_number().over(Window.partitionBy("length", "line").orderBy("doc_id", "piece"))
    placed = pieces.withColumn("place", place("length", "line", rank, *planes))
    return placed.select(*[c for c in pieces.columns if c not in ("line", "planes")], "place.*")


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences (sequence_id, ids) of pieces that carry their ``ids``; a group holds one sequence."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda all_, x: F.concat(all_, x["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))
