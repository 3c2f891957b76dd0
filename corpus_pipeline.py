"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailywx.llm import contamination, digest_index, jobs, near_duplicates, packing, quality
from dailywx.session import checkpoint, fresh_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that don't read like those labelled as good."""
    good = jobs.table(spark, tables_dir, "labels").where("quality = 1")
    return docs.join(quality.judge(docs, good).where("NOT accepted").select("row.doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document for each text, whatever the case of A-Z."""
    index = digest_index.DigestIndex(
        spark, fresh_dir(spark, "digest-index"), jobs.partitions(spark), docs.schema["doc_id"].dataType.simpleString()
    )
    return index.unseen_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group that five-word shingles link at a similarity of 0.8."""
    named = near_duplicates.linked_documents(docs, shingle=5, percent=80)
    return docs.join(named.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark passages."""
    return contamination.clean_documents(docs, jobs.table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048; each piece carries its ids."""
    return packing.pack(packing.token_pieces(docs, jobs.tokenizer_file("byte_bpe_50k.json"), with_ids=True))


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark copies", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each is written to the shared folder before the next one reads it."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
