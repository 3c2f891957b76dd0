"""Vectors in a few bytes: each of several equal parts of a vector becomes the number of its nearest codebook entry.

The codebooks are learnt by Lloyd's rounds over all vectors.  Parts live with the owner of the entry that they belong
to, in files dealt out by (place in the vector, entry, salt); the salt spreads an entry that very many parts share over
several owners.  Owners add up their resident parts to move the entry to its members' mean.  In the next round only
parts that find another entry nearer travel through the shuffle; all others stay in their file's successor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailywx.llm.vectors import common_size, lists, matrix
from dailywx.session import checkpoint, fresh_dir

#: Parts compared with a codebook at once; bounds the memory of a task.
ROWS = 4096


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the index of the nearest entry (of equally near ones the first) and the squared distance.

    Exact for whole numbers: large ones are multiplied as Python integers.
    """
    largest = float(max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)))
    kind = float if 4 * parts.shape[1] * largest**2 < 2**53 else object
    parts, entries = parts.astype(kind), entries.astype(kind)
    apart = (entries * entries).sum(1) - 2 * (parts @ entries.T)
    best = apart.argmin(1)
    return best, apart[np.arange(len(parts)), best] + (parts * parts).sum(1)


def _move(codebooks: np.ndarray):
    """Each part's nearest entry, and whether that is a new one."""

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
            place, entry = batch.column("place").to_numpy(), batch.column("entry").to_numpy()
            parts, found = matrix(batch.column("part"), codebooks.shape[2]), np.empty(len(place), np.int32)
            for i, codebook in enumerate(codebooks):
                found[place == i] = nearest(parts[place == i], codebook)[0]
            yield pa.RecordBatch.from_arrays(
                [batch.column("place"), pa.array(found), batch.column("salt"), batch.column("part"), pa.array(found != entry)],
                ["place", "entry", "salt", "part", "moved"],
            )

    return move


def _add_up(codebooks: np.ndarray):
    """Sum and number of the resident parts of each entry."""
    places, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((places * entries, width), np.int64), np.zeros(places * entries, np.int64)
        for batch in batches:
            if batch.num_rows:
                owner = batch.column("place").to_numpy() * entries + batch.column("entry").to_numpy()
                order = owner.argsort(kind="stable")
                owners, first, n = np.unique(owner[order], return_index=True, return_counts=True)
                sums[owners] += np.add.reduceat(matrix(batch.column("part"), width)[order], first)
                counts[owners] += n
        owners = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(owners.astype(np.int32)), lists(sums[owners]), pa.array(counts[owners])], ["owner", "sums", "n"]
        )

    return add_up


def learn_codebooks(vectors: DataFrame, column: str, id_col: str, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray | None:
    """One codebook for each place of a part: an array (parts, entries, numbers in a part).

    ``column`` holds whole numbers.  Codebooks start as the parts of the vectors with the smallest ids (fewer than
    ``entries`` vectors make smaller codebooks).  A round gives every part to its nearest entry and moves each entry to
    the mean of its parts, rounded down; an entry without parts stays.  Null vectors, and those of a rarer length than
    the others, don't take part.  None without vectors.  The driver holds the codebooks only.
    """
    if not 1 <= entries <= 256:
        raise ValueError(f"a codebook has 1 to 256 entries, not {entries}")
    spark = vectors.sparkSession
    vectors = vectors.select(F.col(id_col).alias("id"), F.col(column).cast("array<bigint>").alias("vector")).dropna(subset=["vector"])
    size = common_size(vectors, "vector")
    if not size:
        return None
    if size % parts:
        raise ValueError(f"vectors of {size} numbers can't be cut into {parts} equal parts")
    width = size // parts
    vectors = vectors.where(F.size("vector") == size)
    first = vectors.orderBy("id", "vector").limit(entries).collect()
    codebooks = np.array([row["vector"] for row in first], np.int64).reshape(len(first), parts, width).swapaxes(0, 1)

    # An entry that a third of all vectors share gets owners enough to be no larger than the others' files.
    salts = 1 + int(spark.conf.get("spark.sql.shuffle.partitions")) // (3 * parts)
    cut = F.array(*[F.slice("vector", 1 + i * width, width) for i in range(parts)])
    members = vectors.select(F.pmod(F.xxhash64("id"), F.lit(salts)).cast("int").alias("salt"), F.posexplode(cut).alias("place", "part"))
    members = members.select("place", F.lit(-1).alias("entry"), "salt", "part")
    schema = "place int, entry int, salt int, part array<bigint>, moved boolean"
    for _ in range(rounds):
        folder = fresh_dir(spark, "members")
        members.mapInArrow(_move(codebooks), schema).write.partitionBy("moved").parquet(folder)
        found = spark.read.schema(schema).parquet(folder)
        moved = found.where("moved").drop("moved").repartition("place", "entry", "salt")
        members = found.where("NOT moved").drop("moved").unionByName(checkpoint(moved, "moved-members"))
        sums = members.mapInArrow(_add_up(codebooks), "owner int, sums array<bigint>, n bigint").groupBy("owner").agg(
            F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"), F.sum("n").alias("n")
        )
        codebooks = codebooks.copy()
        for row in sums.collect():
            place, entry = divmod(row["owner"], codebooks.shape[1])
            codebooks[place, entry] = [s // row["n"] for s in row["sums"]]
    return codebooks


def encode(vector: Column, codebooks: np.ndarray) -> Column:
    """The vector's code, a byte for each part, and its squared distance from what the code stands for.

    A struct (code binary, error bigint); null for a null vector and for one of another length.  An error that doesn't
    fit in 64 bits is null.
    """
    parts, _, width = codebooks.shape

    @F.arrow_udf("struct<code: binary, error: bigint>")
    def encoded(column: pa.Array) -> pa.Array:
        rows = matrix(column, parts * width)
        codes, errors = np.zeros((len(rows), parts), np.uint8), []
        for at in range(0, len(rows), ROWS):
            error = 0
            for i, codebook in enumerate(codebooks):
                codes[at:at + ROWS, i], apart = nearest(rows[at:at + ROWS, i * width:(i + 1) * width], codebook)
                error = error + apart
            errors += [int(e) if e < 2**63 else None for e in error]
        return pa.StructArray.from_arrays(
            [pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(errors, pa.int64())], ["code", "error"]
        )

    usable = F.coalesce(F.size(vector) == parts * width, F.lit(False))
    filled = F.when(usable, vector).otherwise(F.array_repeat(F.lit(0), parts * width))
    return F.when(usable, encoded(filled.cast("array<bigint>")))


def decode(code: Column, codebooks: np.ndarray) -> Column:
    """The vector that a code stands for."""
    books = [F.array(*[F.array(*[F.lit(int(x)).cast("bigint") for x in entry]) for entry in codebook]) for codebook in codebooks]
    return F.flatten(F.array(*[
        F.get(book, F.conv(F.hex(F.substring(code, i + 1, 1)), 16, 10).cast("int")) for i, book in enumerate(books)
    ]))
