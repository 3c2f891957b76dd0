"""Exact duplicates, by a persistent index of text digests."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailywx.llm.text import lower_ascii, texts_of
from dailywx.session import checkpoint


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, with A-Z in lower case; null counts as empty."""
    return F.sha2(lower_ascii(F.coalesce(text, F.lit(""))).cast("binary"), 256)


class DigestIndex:
    """One row (digest, doc_id) for each distinct text seen so far, in a folder that outlives the session.

    The files are bucketed and sorted by digest.  New documents are reduced to one row a digest before they are
    shuffled, and meet the index in a sort-merge anti-join that leaves the index where it lies.  Open a folder
    always with the same number of ``buckets``; choose it so that a bucket fits in a task.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int, id_type: str = "bigint"):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest STRING, doc_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'"
        )

    def entries(self) -> DataFrame:
        """All rows of the index."""
        return self.spark.table(self.table)

    def _unseen(self, groups: DataFrame) -> DataFrame:
        return groups.repartition(self.buckets, "digest").join(self.entries().hint("merge"), "digest", "left_anti")

    def _append(self, rows: DataFrame) -> None:
        rows.select("digest", "doc_id").repartition(self.buckets, "digest").write.insertInto(self.table)

    def judge(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Add ``docs`` to the index and say for each row which document stays for its text.

        Returns (doc_id, keep_id, group_size, kept, text_sha256): ``keep_id`` is the indexed document if the text was
        known, else the largest id among the new copies; ``group_size`` counts the copies in ``docs``.  Null text is
        empty text.  An id of null is smaller than any other.  Rows that repeat an id and text share its verdict.
        """
        rows = checkpoint(
            texts_of(docs, id_col, text_col).select("doc_id", text_digest(F.col("text")).alias("digest")), "digests"
        )
        groups = rows.groupBy("digest").agg(F.max("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("group_size"))
        self._append(self._unseen(groups))
        sizes = groups.select("digest", "group_size").repartition(self.buckets, "digest")
        kept = checkpoint(sizes.join(self.entries().withColumnRenamed("doc_id", "keep_id"), "digest"), "digest-groups")
        return rows.join(kept, "digest").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )

    def unseen_documents(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """The rows of ``docs`` with a new text, one for each text (the largest id), all columns; adds them to the index."""
        rows = docs.select(
            text_digest(docs[text_col]).alias("digest"), docs[id_col].alias("doc_id"), F.struct(docs["*"]).alias("row")
        )
        best = rows.groupBy("digest").agg(
            F.max("doc_id").alias("doc_id"), F.max_by("row", F.struct("doc_id")).alias("row")
        )
        fresh = checkpoint(self._unseen(best), "unseen")
        self._append(fresh)
        return fresh.select("row.*")
