"""Text quality by the perplexity of a model of trusted text: its words, its pairs of words and how words are spelled."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailywx.llm.near_duplicates import WHITE_SPACE
from dailywx.llm.text import FACTOR, byte_classes, mixed, slices, text_bytes, texts_of, word_hashes, word_spans
from dailywx.session import checkpoint

ORDER = 4
SYMBOLS = 64
START, REPEAT = 63, 62
FILTER_BITS = 1 << 26
#: Words and pairs that a task holds while it counts them.
HELD_KEYS = 1 << 20
#: Up to so many ids of trusted documents go to every executor (64 MB); more are joined by a shuffle.
BROADCAST_IDS = 8_000_000


def _symbol_table() -> np.ndarray:
    """The symbol of each byte: letters of either case, digits, space, stops and other signs, and bytes beyond ASCII."""
    table = np.full(256, 32, np.int32)  # signs that are rare in prose
    table[ord("a"):ord("z") + 1] = np.arange(26)
    table[ord("A"):ord("Z") + 1] = 26
    table[ord("0"):ord("9") + 1] = 27
    for symbol, signs in ((28, b" \t\v\f\r"), (29, b"\n"), (30, b"."), (31, b","), (33, b"!?;:'\"()-")):
        table[list(signs)] = symbol
    table[0x80:0xC0] = 34 + np.arange(64) % 16
    table[0xC0:] = 50 + np.arange(64) // 16
    return table


def _before(marks: np.ndarray) -> np.ndarray:
    """How many marks are set before each place, and in all; texts are taken in slices far below 2^31 characters."""
    out = np.zeros(len(marks) + 1, np.int32 if len(marks) < 2**31 else np.int64)
    np.cumsum(marks, out=out[1:])
    return out


class Grams:
    """Every text as a sequence of SYMBOLS symbols, and each symbol with the ones before it as a number.

    A word that only repeats the one before it, with the space after it, is one REPEAT symbol, which later symbols don't
    see: each repeat is as odd as the first, even if some trusted text stutters.
    """

    def __init__(self):
        self.symbols, self.classes = _symbol_table(), byte_classes(WHITE_SPACE)
        self.exact = np.where(self.classes, np.arange(256), 0).astype(np.uint8)  # tells upper from lower case
        self.exact[0] = self.classes[0]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = text_bytes(texts)
        words, own = word_hashes(data, bounds, self.classes)
        starts, stops = word_spans(self.classes[data], bounds)
        again = np.zeros(len(words), bool)
        again[1:] = words[1:] == words[:-1]
        again[own[:-1][own[:-1] < len(words)]] = False
        symbols = self.symbols[data]
        symbols[starts[again]] = REPEAT
        cut = np.zeros(len(data) + 2, np.int32)
        np.add.at(cut, starts[again] + 1, 1)
        np.add.at(cut, np.minimum(stops + 1, np.repeat(bounds[1:], np.diff(own)))[again], -1)
        keep = np.cumsum(cut[:len(data)], dtype=np.int32) == 0
        kept = _before(keep)
        whole, bounds = bounds, kept[bounds]
        symbols = symbols[keep]
        context = symbols[symbols != REPEAT]
        before = _before(symbols != REPEAT)  # symbols of the context before each place
        first = np.repeat(before[bounds[:-1]], np.diff(bounds))
        self.spans = kept[starts[~again]], kept[stops[~again]], np.repeat(np.arange(len(texts)), np.diff(own))[~again]
        self.words = word_hashes(data, whole, self.exact)[0][~again]
        grams = symbols.copy()
        for back in range(1, ORDER):
            at = before[:-1] - back
            grams += np.where(at >= first, context[np.maximum(at, 0)] if len(context) else START, np.int32(START)) * np.int32(SYMBOLS**back)
        return grams, bounds

    def passages(self, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words and pairs of words of the texts last seen, without repeats: hash, text, and what its letters cost.

        ``costs`` are sums over the symbols before each place.  The last bit of a hash tells a pair from a word.
        """
        starts, stops, own = self.spans
        spelled, one = costs[stops] - costs[starts], np.uint64(1)
        beside = np.flatnonzero(own[1:] == own[:-1])
        pairs = mixed(self.words[beside] * np.uint64(FACTOR) + self.words[beside + 1]) | one
        return (
            np.concatenate([self.words & ~one, pairs]), np.concatenate([own, own[beside]]),
            np.concatenate([spelled, spelled[beside] + spelled[beside + 1]]),
        )


def _interpolated(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney: discounts for counts of 1, 2 and more; what they free goes to the next lower order."""
    n = [np.count_nonzero(counts == i) for i in range(5)]
    y = n[1] / max(n[1] + 2 * n[2], 1)
    cut = np.array([0, *(min(i, max(0.1, i - (i + 1) * y * n[i + 1] / max(n[i], 1))) for i in (1, 2, 3))], np.float32)
    out = np.empty(counts.shape, np.float32)
    for at in range(0, len(counts), len(lower)):  # the contexts after one more symbol, so that little memory is held
        own = counts[at:at + len(lower)]
        cuts = cut[np.minimum(own, 3)]
        total = own.sum(1, keepdims=True, dtype=np.float32)
        seen = np.maximum(total, 1)
        free = np.where(total, cuts.sum(1, keepdims=True) / seen, 1)
        out[at:at + len(lower)] = (own - cuts) / seen + free * lower
    return out


def surprises(counts: np.ndarray) -> np.ndarray:
    """-log p of each symbol after the ORDER - 1 before it, from the counts of all n-grams.

    Below the highest order an n-gram counts by how many different symbols came before it.
    """
    orders = [counts.reshape((SYMBOLS,) * ORDER)]
    while orders[-1].ndim > 1:
        orders.append(np.count_nonzero(orders[-1], axis=0).astype(np.int32))
    p = np.full((1, SYMBOLS), 1 / SYMBOLS, np.float32)
    for own in reversed(orders):
        p = _interpolated(own.reshape(-1, SYMBOLS), p)
    np.log(p, out=p)
    return np.negative(p, out=p).ravel().astype(np.float16)


def train(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Model the letters in the column ``text`` of trusted documents, all of them, and count the words.

    This tells how words are spelled that no trusted document has.  Tasks count n-grams; the counts are summed in shards
    by n-gram.  The alphabet is fixed, so this part of the model has SYMBOLS ** ORDER entries (32 MB).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, total, words = Grams(), np.zeros(SYMBOLS**ORDER, np.int32), 0
        for batch in (part for whole in batches for part in slices(whole, 0)):
            found, n = np.unique(grams(batch.column(0))[0], return_counts=True)
            total[found] += n.astype(np.int32)
            words += len(grams.words)
        yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([words], pa.int64())], ["gram", "n"])
        seen = np.flatnonzero(total)
        for at in range(0, len(seen), 100_000):
            own = seen[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), pa.array(total[own].astype(np.int64))], ["gram", "n"])

    sums = texts.select("text").mapInArrow(count, "gram int, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = np.zeros(SYMBOLS**ORDER, np.int32)
    found = sums.toArrow()
    grams, n = found["gram"].to_numpy(), found["n"].to_numpy()
    counts[grams[grams >= 0]] = np.minimum(n[grams >= 0], 2**31 - 1)
    return surprises(counts), int(n[grams < 0].sum())


def passages(texts: DataFrame, model, shards: int) -> DataFrame:
    """How often trusted texts have each word and each pair of words, by shard, summed over many texts at a time.

    A row holds the ``keys`` of a shard, their ``counts``, and ``spelled``: the mean surprise of their letters.
    """

    def packed(keys: np.ndarray, n: np.ndarray, spelled: np.ndarray) -> pa.RecordBatch:
        means = (spelled / n).astype(np.float16)
        shard, keys = _shard(keys, shards), keys.astype(np.uint32)
        order = np.lexsort((keys, shard))
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        parts = [(i, order[x:y]) for i, (x, y) in enumerate(zip(cuts, cuts[1:])) if y > x]
        return pa.RecordBatch.from_arrays([
            pa.array([i for i, _ in parts], pa.int32()),
            pa.array([_packed(np.diff(keys[own], prepend=np.uint32(0))) for _, own in parts], pa.binary()),
            pa.array([_packed(n[own].astype(np.int32)) for _, own in parts], pa.binary()),
            pa.array([_packed(means[own]) for _, own in parts], pa.binary()),
        ], ["shard", "keys", "counts", "spelled"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, held, size = Grams(), [], 0
        for batch in (part for whole in batches for part in slices(whole, 0)):
            found, _ = grams(batch.column(0))
            costs = np.append(0, np.cumsum(model.value[found], dtype=np.float64))
            seen, _, spelled = grams.passages(costs)
            held.append(_summed([(seen, np.ones(len(seen), np.int64), spelled)]))
            size += len(held[-1][0])
            if size > HELD_KEYS:
                held = [_summed(held)]
                size = len(held[0][0])
                if 2 * size > HELD_KEYS:
                    yield packed(*held[0])
                    held, size = [], 0
        yield packed(*_summed(held))

    return texts.select("text").mapInArrow(count, "shard int, keys binary, counts binary, spelled binary")


def _summed(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys of (keys, counts, costs), with their counts and costs added up."""
    nothing = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0)
    keys, n, costs = (np.concatenate(column) for column in zip(nothing, *parts))
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, n, len(keys)), np.bincount(at, costs, len(keys))


def _shard(grams: np.ndarray, shards: int) -> np.ndarray:
    """The upper half of a hash names the shard; the lower half is the key in it."""
    return ((grams >> np.uint64(32)) % np.uint64(shards)).astype(np.int32)


def _packed(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, compressed: most high bytes are alike."""
    coder = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return coder.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()) + coder.flush()


def _unpacked(column: pa.ChunkedArray, kind) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    planes = (np.frombuffer(zlib.decompress(x), np.uint8).reshape(size, -1) for x in column.to_pylist())
    return [np.ascontiguousarray(x.T).view(kind).ravel() for x in planes]


def with_surprise(docs: DataFrame, trusted: DataFrame, carry: Column, text_col: str = "text") -> DataFrame:
    """(row, surprise, held_out): ``carry`` and the mean -log p of the text's symbols, null if it has none.

    ``trusted`` has the texts to learn from.  A text is as likely as its letters, its words and its pairs of words make
    it: half of the weight is on single words and half on pairs, and either is drawn as often from the trusted texts as
    spelled letter by letter.  ``held_out`` is the surprise if the text's own words are taken off the counts, for texts
    that are trusted themselves.

    The counts grow with the trusted texts, so they stay in shards.  Each shard is joined with the distinct words and
    pairs of the documents, and what it finds is summed by document.
    """
    spark = docs.sparkSession
    table, n_words = train(trusted)
    model = spark.sparkContext.broadcast(table)
    # A task takes a shard as a whole, so shards are as many as partitions.
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(carry.alias("row"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    row_type = rows.schema["row"].dataType.simpleString()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, number = Grams(), TaskContext.get().partitionId() << 32
        for batch in (part for whole in batches for part in slices(whole, 1)):
            found, bounds = grams(batch.column(1))
            costs = np.append(0, np.cumsum(model.value[found], dtype=np.float64))
            seen, own, _ = grams.passages(costs)
            size = batch.num_rows
            words = np.bincount(own[(seen & np.uint64(1)) == 0], minlength=size)
            # Choosing between the trusted texts and the letters costs log 2 for each word and each two words.
            base = np.diff(costs[bounds]) + 0.75 * math.log(2) * words
            shard, seen = _shard(seen, shards), seen.astype(np.uint32)
            order = np.lexsort((own, seen, shard))
            shard, seen, own = shard[order], seen[order], own[order].astype(np.int32)
            other = np.ones(len(seen), bool)
            other[1:] = (seen[1:] != seen[:-1]) | (shard[1:] != shard[:-1])
            first = np.flatnonzero(other | (np.diff(own, prepend=-1) != 0))  # of a key in a document
            n = np.diff(np.append(first, len(seen))).astype(np.int32)
            shard, seen, own, other = shard[first], seen[first], own[first], other[first]
            cuts = np.searchsorted(shard, np.arange(shards + 1))
            home = number % shards  # the shard that also passes the rows on
            parts = [(i, x, y) for i, (x, y) in enumerate(zip(cuts, cuts[1:])) if y > x or i == home]
            heads = np.cumsum([0] + [size * (i == home) for i, _, _ in parts]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array([i for i, _, _ in parts], pa.int32()), pa.array([number] * len(parts), pa.int64()),
                pa.array([_packed(np.diff(seen[x:y][other[x:y]], prepend=np.uint32(0))) for _, x, y in parts], pa.binary()),
                pa.array([_packed(n[x:y]) for _, x, y in parts], pa.binary()),
                pa.array([_packed(own[x:y]) for _, x, y in parts], pa.binary()),
                pa.array([_packed(other[x:y]) for _, x, y in parts], pa.binary()),
                pa.ListArray.from_arrays(pa.array(heads), batch.column(0)),
                pa.array([np.stack([base, np.diff(bounds)]).tobytes() if i == home else b"" for i, _, _ in parts], pa.binary()),
            ], ["shard", "batch", "keys", "counts", "texts", "starts", "rows", "base"])
            number += 1

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        n_seen = np.concatenate([np.zeros(0, np.int32), *_unpacked(known["counts"], np.int32)])
        means = np.concatenate([np.zeros(0), *_unpacked(known["spelled"], np.float16)])
        keys = [np.cumsum(x, dtype=np.uint32) for x in _unpacked(known["keys"], np.uint32)]
        keys, at = np.unique(np.concatenate([np.zeros(0, np.uint32), *keys]), return_inverse=True)
        counts = np.bincount(at, n_seen, len(keys))
        spelled = np.bincount(at, n_seen * means, len(keys)) / np.maximum(counts, 1)
        each = np.exp(np.minimum(spelled, 600)) / max(n_words, 1)
        sums = []
        columns = (("keys", np.uint32), ("counts", np.int32), ("texts", np.int32), ("starts", bool))
        for own, n, text, starts in zip(*(_unpacked(asked[c], kind) for c, kind in columns)):
            own = np.cumsum(own, dtype=np.uint32)
            out, found = np.zeros((2, 0), np.float32), np.zeros(0, np.int32)
            if len(keys) and len(own):
                place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                which = np.cumsum(starts) - 1
                hit = np.flatnonzero((keys[place] == own)[which])
                own, place, n, text = own[which[hit]], place[which[hit]], n[hit], text[hit]
                weight = n * np.where(own & 1, 0.25, 0.5)  # a word is in two pairs
                found, text = np.unique(text, return_inverse=True)  # most shards have words of some documents only
                lefts = (counts[place], np.maximum(counts[place] - n, 0))
                out = np.array([np.bincount(text, weight * np.log1p(left * each[place]), len(found)) for left in lefts], np.float32)
            sums.append(np.concatenate([found.astype(np.int32).view(np.float32), out.ravel()]).tobytes())
        return pa.table([asked["batch"], asked["rows"], asked["base"], pa.array(sums, pa.binary())], ["batch", "rows", "base", "sums"])

    def total(parts: pa.Table) -> pa.Table:
        base, n = np.frombuffer(b"".join(parts["base"].to_pylist())).reshape(2, -1)
        sums = np.zeros((2, len(n)))
        for part in parts["sums"].to_pylist():
            found, *own = np.frombuffer(part, np.float32).reshape(3, -1)
            sums[:, found.view(np.int32)] += own
        means = [pa.array((base - own) / np.maximum(n, 1), mask=n == 0) for own in sums]
        return pa.table([parts["rows"].combine_chunks().flatten(), *means], ["row", "surprise", "held_out"])

    asked = rows.mapInArrow(
        ask, f"shard int, batch bigint, keys binary, counts binary, texts binary, starts binary, "
        f"rows array<{row_type}>, base binary",
    )
    answered = asked.groupBy("shard").cogroup(passages(trusted, model, shards).groupBy("shard")).applyInArrow(
        answer, f"batch bigint, rows array<{row_type}>, base binary, sums binary"
    )
    return answered.groupBy("batch").applyInArrow(total, f"row {row_type}, surprise double, held_out double")


def _trusted_texts(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of the ``rows`` whose doc_id is in ``ids``, to be read more than once.

    Few ids are sent to where the texts are, which then need no room of their own.  Beyond BROADCAST_IDS, the texts are
    joined with them and written.
    """
    if ids.count() <= BROADCAST_IDS:
        return rows.join(F.broadcast(ids), "doc_id", "left_semi").select("text")
    return checkpoint(_members(rows, ids).select("text"), "trusted")


def _members(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose doc_id is in ``ids``, however many these are.

    A bitmap of FILTER_BITS hashed ids, of one size for any input, drops most of the others before the join moves texts.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = ids.select(F.floor(bit / 64).cast("int").alias("word"), (bit % 64).cast("int").alias("at"))
    found = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("bits")).toArrow()
    filled = np.zeros(FILTER_BITS // 64, np.int64)
    filled[found["word"].to_numpy()] = found["bits"].to_numpy()
    table = rows.sparkSession.sparkContext.broadcast(filled)

    @F.pandas_udf("boolean")
    def may_be_in(bit: pd.Series) -> pd.Series:
        at = bit.to_numpy()
        return pd.Series(table.value[at >> 6] >> (at & 63) & 1 == 1)

    return rows.where(may_be_in(bit)).join(ids.hint("merge"), "doc_id", "left_semi")


def judge(
    docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, slack: float = 0.25,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """Accept the documents that read like trusted ones; ``trusted`` lists the ids of those in a column ``doc_id``.

    Returns (row, surprise, most, accepted), ``row`` being id and language.  ``most`` is the surprise that the given
    quantile of the language's trusted documents stays within, plus ``slack`` of it.  A trusted document is judged by what
    the others have.  A language without trusted documents, or null, takes the value for all languages.  Texts without
    any character are accepted, and so is everything if nothing is trusted.
    """
    good = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
    texts = _trusted_texts(texts_of(docs, id_col, text_col), good)
    key = F.struct(docs[id_col].alias("doc_id"), docs[lang_col].alias("lang"))
    found = with_surprise(docs, texts, key, text_col).select("row.*", "surprise", "held_out")
    found = found.join(good.withColumn("known", F.lit(True)), "doc_id", "left")
    scored = checkpoint(
        found.select("doc_id", "lang", F.when(F.col("known"), F.col("held_out")).otherwise(F.col("surprise")).alias("surprise"), "known"),
        "surprises",
    )
    known = scored.where("known")
    limit = (F.percentile_approx("surprise", quantile, 10_000) * (1 + slack)).alias("most")
    limits = checkpoint(known.where("lang IS NOT NULL").groupBy("lang").agg(limit), "limits")
    overall = known.agg(limit).first()[0]
    most = F.coalesce("most", F.lit(overall).cast("double"))
    accepted = F.coalesce(F.col("surprise") <= most, F.lit(True))
    return scored.join(limits, "lang", "left").select(
        F.struct("doc_id", "lang").alias("row"), "surprise", most.alias("most"), accepted.alias("accepted")
    )
