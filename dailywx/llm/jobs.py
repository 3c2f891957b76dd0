"""Corpus jobs over a folder of tables, each as ``job(spark, tables_dir) -> DataFrame``.

Tokenizer files are looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailywx.llm import contamination, digest_index, licenses, near_duplicates, packing, quality, shard_table, token_files
from dailywx.llm import examples, page_text, repeated_lines, url_filter, vector_codes, vectors, whitening
from dailywx.session import checkpoint, fresh_dir


#: Rows that Spark hands to Python at once.  Its own default, ten times as many, takes much memory for texts.
BATCH_ROWS = 1000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of texts or vectors; from here on, the session hands rows to Python in batches that suit them."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays: texts are equal if they differ in the case of A-Z only."""
    index = digest_index.DigestIndex(spark, fresh_dir(spark, "digest-index"), partitions(spark))
    return index.judge(table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2048, as few as best-fit packing needs."""
    pieces = packing.token_pieces(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(pieces)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 13 words that a benchmark item has too, and which items."""
    found = contamination.find_passages(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), F.struct("doc_id")
    )
    hit, n_words = contamination.words_hit(), F.col("n_words").cast("bigint")
    return found.select(
        "row.doc_id", n_words.alias("n_words"), hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")).cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated(hit, n_words).alias("contaminated"),
    )


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each document, linked where 85 % of the four-word shingles are shared."""
    return near_duplicates.linked_documents(table(spark, tables_dir, "documents"), shingle=4, percent=85)


def documents_on_shards(spark: SparkSession, tables_dir: str, shards: int = 64) -> DataFrame:
    """The shard of each document, which stays when other shards go."""
    docs = table(spark, tables_dir, "documents").select("doc_id")
    return shard_table.place(docs, F.col("doc_id"), [f"shard-{i:04d}" for i in range(shards)])


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return licenses.scan_licenses(table(spark, tables_dir, "documents")).drop("spans")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every page, whether its URL is allowed or blocked, and by which rule; the library's own examples train the rest."""
    return url_filter.judge_urls(table(spark, tables_dir, "pages"), url_filter.train(examples.labelled_urls(spark)))


def texts_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, by a model of the library's own examples."""
    return page_text.extract_text(table(spark, tables_dir, "pages"), examples.labelled_pages(spark))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document reads like those labelled as good: its perplexity and its language's limit."""
    good = table(spark, tables_dir, "labels").where("quality = 1")
    return quality.judge(table(spark, tables_dir, "documents"), good).select(
        "row.doc_id", "row.lang", F.exp("surprise").alias("perplexity"), F.exp("most").alias("limit"), "accepted"
    )


def tokens_in_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids stand, read back from the coded files they were written to."""
    folder = fresh_dir(spark, "token-files")
    token_files.write_token_files(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), folder)
    return token_files.read_token_files(spark, folder, with_ids=False)


def in_steps(vector: Column, steps: int) -> Column:
    """The entries as whole numbers of ``steps`` to 1, rounded down; those beyond 2^30 count as 2^30."""
    most = float(1 << 30)
    return F.transform(vector, lambda c: F.floor(F.least(F.greatest(c.cast("double"), F.lit(-most)), F.lit(most)) * steps))


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 32) -> DataFrame:
    """Every embedding along the directions in which all of them vary most, uncorrelated and of variance 1.

    Entries count in steps of 1/64 from -1,000,000.  One row for each vector and direction; vectors that are null or
    hold anything but finite numbers are left out.  ``deviation`` is n^2 times the vector's squared distance from the
    mean (null if it doesn't fit in 64 bits); ``identity_error`` tells how exact the whitening is over all rows.
    """
    rows = table(spark, tables_dir, "embeddings").where(vectors.is_finite(F.col("embedding"))).select(
        "vec_id", F.transform(in_steps(F.col("embedding"), 64), lambda x: x + 1_000_000).alias("x")
    )
    schema = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    found = whitening.fit(rows, "x", components)
    if found is None:
        return spark.createDataFrame([], schema)
    whitened = rows.select("vec_id", "x", found.whiten(F.col("x")).alias("whitened"))
    error = whitening.identity_error(whitened, "whitened", len(found.variances))
    sums = F.array(*[F.lit(s).cast("bigint") for s in found.sums])
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(found.n).cast("bigint")), s))
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(v / found.total_variance)) for v in found.variances])
    # Both in one array, so that the deviation is computed once a vector and not for every component.
    both = F.arrays_zip("whitened", F.array_repeat(deviation, len(found.variances)).alias("deviation"))
    by_place = whitened.where(F.size("x") == len(found.sums)).select("vec_id", F.posexplode_outer(both).alias("place", "on"))
    return by_place.where("on IS NOT NULL").select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(found.n).cast("bigint").alias("n"), "on.deviation",
        "on.whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def coded_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as a code of four bytes, and what is lost by it.

    Entries count in steps of 1/1024.  Vectors that are null or hold anything but finite numbers are left out.
    ``error`` is the squared distance, in steps, from what the code stands for; ``label_error`` adds it up over the
    vectors of the same label (null for sums over 64 bits).
    """
    rows = table(spark, tables_dir, "embeddings").where(vectors.is_finite(F.col("embedding"))).select(
        "vec_id", "label", in_steps(F.col("embedding"), 1024).alias("x")
    )
    schema = "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string"
    codebooks = vector_codes.learn_codebooks(rows, "x", "vec_id")
    if codebooks is None:
        return spark.createDataFrame([], schema)
    coded = rows.select("vec_id", "label", vector_codes.encode(F.col("x"), codebooks).alias("x")).where("x IS NOT NULL")
    coded = checkpoint(coded.select("vec_id", "label", "x.*"), "codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its lines stand in ten or more documents, and the digest of all others."""
    rest = repeated_lines.drop_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return rest.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
