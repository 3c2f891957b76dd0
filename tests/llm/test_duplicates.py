import hashlib

from corpus import SCHEMA, documents, linked
from pyspark.sql import functions as F

from dailywx.llm.digest_index import DigestIndex
from dailywx.llm.near_duplicates import linked_documents


def _digest(text):
    return hashlib.sha256("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode()).hexdigest()


def test_exact_copies_and_a_second_batch(spark, tmp_path):
    rows = documents() + [(300, "ÀB c", "en", "x"), (301, "Àb C", "en", "x"), (302, "àb c", "en", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    index = DigestIndex(spark, str(tmp_path / "index"), 4)
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(_digest(text), []).append(doc_id)
    for r in index.judge(docs).collect():
        own = groups[r.text_sha256]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
    assert index.entries().count() == len(groups)

    again = DigestIndex(spark, str(tmp_path / "index"), 4)  # as a later session would open it
    more = spark.createDataFrame([(999, rows[0][1], "en", "x"), (1000, "brand new", "en", "x"), (1000, "brand new", "en", "x")], SCHEMA)
    new = again.unseen_documents(more)
    assert new.columns == docs.columns and [tuple(r) for r in new.collect()] == [(1000, "brand new", "en", "x")]
    assert again.unseen_documents(docs.limit(0)).count() == 0


def test_near_copies_match_comparing_all_pairs(spark):
    rows = documents(2)
    docs = spark.createDataFrame(rows, SCHEMA)
    for size, percent in ((4, 85), (5, 80)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in linked_documents(docs, size, percent).collect()}
        assert found == linked(rows, size, percent)
    odd = docs.limit(0).union(spark.createDataFrame([(None, "a b c d e", "en", "x")], SCHEMA))
    assert [tuple(r) for r in linked_documents(odd).collect()] == [(None, 1, None)]
    assert linked_documents(docs.where(F.lit(False))).count() == 0
