"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailywx.llm.components import connected_components
from dailywx.llm.text import byte_classes, mixed, slices, text_bytes, texts_of, word_hashes
from dailywx.session import checkpoint

WHITE_SPACE = b" \t\n\v\f\r"
SLOTS = 1 << 20
LEAST_BITS = 1024


class Shingles:
    """The sets of ``size``-word shingles of a batch of texts, as 64-bit hashes."""

    def __init__(self, size: int):
        self.size, self.classes = size, byte_classes(WHITE_SPACE)
        self.factors = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)

    def all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Every shingle in order, repeats included, and each text's bounds; a shorter text is one shingle."""
        words, bounds = word_hashes(*text_bytes(texts), self.classes)
        counts = np.diff(bounds)
        padded = np.append(words, np.zeros(self.size, np.uint64))
        sums = sum(padded[i:i + len(words)] * f for i, f in enumerate(self.factors)) if len(words) else words
        for i in np.flatnonzero((counts > 0) & (counts < self.size)):
            own = words[bounds[i]:bounds[i + 1]]
            sums[bounds[i]] = (own * self.factors[:len(own)]).sum() + np.uint64(len(own))
        n = np.where(counts, np.maximum(counts - self.size + 1, 1), 0)
        keep = np.arange(len(words)) - np.repeat(bounds[:-1], counts) < np.repeat(n, counts)
        return mixed(sums[keep]), np.append(0, np.cumsum(n))

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's distinct shingles, sorted."""
        hashes, bounds = self.all(texts)
        return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _levels(rows: DataFrame, shingles: Shingles) -> np.ndarray:
    """How common shingles are, by hash slot: 0, or the binary order of magnitude if a task saw its slot often.

    All texts are counted.  The result has SLOTS bytes whatever the input, and only orders the shingles of a document:
    any other order gives the same links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in (part for whole in batches for part in slices(whole, 0)):
            total += np.bincount((shingles.all(batch.column(0))[0] % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        often = np.flatnonzero(total > 16 + 3 * total.mean())
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(total[often])], ["slot", "n"])

    levels = np.zeros(SLOTS, np.uint8)
    for slot, n in rows.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").sum("n").collect():
        levels[slot] = n.bit_length()
    return levels


def _sketches(rows: DataFrame, shingles: Shingles, percent: int) -> DataFrame:
    """(doc_id, n, digest, signature, keys) of each text; see ``linked_documents``."""
    levels = rows.sparkSession.sparkContext.broadcast(_levels(rows, shingles))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            sizes, digests, signatures, keys = [], [], [], []
            for own in shingles.sets(batch.column(1)):
                n = len(own)
                sizes.append(n)
                digests.append(b"%d:%x:%x" % (n, int(own.sum()), int(mixed(own).sum())))
                bits = max(LEAST_BITS, 1 << n.bit_length())
                odd = np.bincount((own >> np.uint64(32)).astype(np.int64) % bits, minlength=bits) & 1
                signatures.append(np.packbits(odd.astype(bool)).view(np.int64))
                order = levels.value[(own % np.uint64(SLOTS)).astype(np.int64)].astype(np.uint64) << np.uint64(56) | own >> np.uint64(8)
                first = n - -(-percent * n // 100) + 1 if n else 0
                keys.append(np.sort(np.partition(order, first - 1)[:first] if n else order).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n", "digest", "signature", "keys"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        sketch, f"doc_id {id_type}, n int, digest binary, signature array<bigint>, keys array<bigint>"
    )


def _folded(signature: Column, size: Column) -> Column:
    """A signature of ``size`` words, from one of that size or twice as large."""
    halves = F.zip_with(F.slice(signature, 1, size), F.slice(signature, size + 1, size), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(signature) > size, halves).otherwise(signature)


def _similar(pairs: DataFrame, sketches: DataFrame, rows: DataFrame, shingles: Shingles, percent: int) -> DataFrame:
    """The pairs (a, b) that are linked: first by their signatures, then by their whole shingle sets."""
    side = sketches.select("doc_id", "n", "signature")
    left = side.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("signature").alias("s_a"))
    right = side.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("signature").alias("s_b"))
    size = F.least(F.size("s_a"), F.size("s_b"))
    differ = F.aggregate(
        F.zip_with(_folded(F.col("s_a"), size), _folded(F.col("s_b"), size), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
        F.lit(0), lambda total, x: total + x,
    )
    # Each bit that differs is at least one shingle that only one of the two has.
    may = pairs.join(left, "a").join(right, "b").where((100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
    may = checkpoint(may.select("a", "b").distinct(), "pairs")
    wanted = may.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = checkpoint(rows.join(wanted, "doc_id", "left_semi"), "texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 2)):
            sets = zip(shingles.sets(batch.column(2)), shingles.sets(batch.column(3)))
            same = []
            for x, y in sets:
                both = len(np.intersect1d(x, y, assume_unique=True))
                same.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(same, pa.bool_()))

    both = may.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return checkpoint(both.select("a", "b", "text_a", "text_b").mapInArrow(compare, may.schema), "links")


def linked_documents(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose sets of ``shingle``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns for every row (doc_id, n_shingles, component_id), the component's name being its least id.  Components
    are exact, whatever the texts share; the links themselves are not returned, and those inside a component that is
    already connected are not looked for.  Null, empty and blank texts have no shingles and no links.  Ids should be
    unique; rows without an id are linked with nothing.

    * Documents with the same set are one from here on, by a digest of the set.
    * Two similar sets must share one of their first few shingles, in any order that all documents keep; rare ones come
      first.  Of the smaller set fewer are needed (``core``).
    * Documents with such a shingle in common are dealt into bands of similar size.  In a tile (shingle, band) each is
      compared with one document alone, which gathers large groups by as many comparisons as they have members.
    * What is left are pairs of different groups that share such a shingle.  For every pair, parity bitmaps of the sets
      bound the overlap from above, and those that may be similar are compared by their sorted shingle arrays.
    """
    shingles = Shingles(shingle)
    rows = texts_of(docs, id_col, text_col)
    sketches = checkpoint(_sketches(rows, shingles, percent), "sketches")
    groups = sketches.where("n > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first"))
    groups = checkpoint(groups, "equal-sets")
    core = F.col("n") - F.ceil(2 * percent * F.col("n") / (100 + percent) - 1e-9) + 1
    firsts = sketches.where("n > 0").join(groups.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    posts = firsts.select("doc_id", "n", core.alias("core"), F.posexplode("keys").alias("at", "key"))
    by_key = Window.partitionBy("key")
    posts = posts.select("key", "doc_id", "n", "at", (F.col("at") < F.col("core")).alias("core"))
    posts = posts.withColumn("many", F.count(F.lit(1)).over(by_key)).withColumn("any", F.max("core").over(by_key))
    posts = checkpoint(posts.where("many > 1 AND any").drop("many", "any"), "shared-shingles")

    gathered = _similar(_one_per_tile(posts, percent), sketches, rows, shingles, percent)
    links = gathered.unionByName(
        _similar(_across_groups(posts, connected_components(gathered), percent), sketches, rows, shingles, percent)
    )
    names = connected_components(links).withColumnRenamed("node", "first")
    named = checkpoint(
        groups.join(names, "first", "left").select("digest", F.coalesce("component", "first").alias("component")), "names"
    )
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketches.select("doc_id", "n", "digest").join(named, "digest", "left").select(
        "doc_id", F.col("n").cast("bigint").alias("n_shingles"), own.alias("component_id")
    )


def _one_per_tile(posts: DataFrame, percent: int) -> DataFrame:
    """For each document the one it shares most tiles with among those that come first in a tile."""
    width = -math.log(percent / 100) or 1e-3
    band = F.log("n") / width
    # Two bandings, shifted by half a band, so that documents of about the same size always meet in one.
    tiles = posts.withColumn("band", F.explode(F.array(F.floor(band), -1 - F.floor(band + 0.5))))
    head = F.min(F.when(F.col("core"), F.struct("n", "doc_id"))).over(Window.partitionBy("key", "band"))
    pairs = tiles.select("doc_id", head["doc_id"].alias("head")).where("head <> doc_id")
    counted = pairs.groupBy("doc_id", "head").count()
    return counted.groupBy("doc_id").agg(F.max_by("head", F.struct("count", "head")).alias("a")).select("a", F.col("doc_id").alias("b"))


def _across_groups(posts: DataFrame, names: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents of different groups that share a shingle and are of similar size."""
    named = posts.join(names.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    named = named.withColumn("component", F.coalesce("component", "doc_id"))
    by_key = Window.partitionBy("key")
    mixed_keys = F.min("component").over(by_key) < F.max("component").over(by_key)
    named = checkpoint(named.withColumn("mixed", mixed_keys).where("mixed").drop("mixed"), "mixed-shingles")

    def side(x: str) -> list[Column]:
        return [F.col("key"), *(F.col(c).alias(f"{c}_{x}") for c in ("doc_id", "n", "at", "component"))]

    pairs = named.where("core").select(side("a")).join(named.select(side("b")), "key").where(
        f"component_a <> component_b AND struct(n_a, doc_id_a) < struct(n_b, doc_id_b) AND 100 * n_a >= {percent} * n_b "
        # The first shingle that two sets share leaves room for the others only behind it in both.
        f"AND {100 + percent} * least(n_a - at_a, n_b - at_b) >= {percent} * (n_a + n_b)"
    )
    return pairs.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()
