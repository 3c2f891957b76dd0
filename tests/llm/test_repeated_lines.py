import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from dailywx.llm import jobs
from dailywx.llm.repeated_lines import SeenTwice, drop_repeated_lines

SCHEMA = "doc_id bigint, text string, id string"


def _documents(seed: int = 4) -> list[tuple]:
    """Made-up documents that share some lines in other spellings, odd ones among them; a column has a clashing name."""
    made = random.Random(seed)
    shared = ["Subscribe now", "ÄRGER im Büro", "all rights reserved", "x", "mostly Rare"]
    rows = []
    for i in range(60):
        lines = [f"own line {i} {made.random()}" for _ in range(made.randrange(4))] + [""] * made.randrange(3)
        lines += [made.choice(["", " ", "\t\r"]) + made.choice([x, x.upper(), x]) + made.choice(["", "\v ", "\r"]) for x in shared[:4] if made.random() < 0.6]
        made.shuffle(lines)
        rows.append((i, "\n".join(lines + lines[:1]), "x"))
    rows += [(100 + i, shared[4], "x") for i in range(9)]
    return rows + [(200, None, None), (201, "", "x"), (202, "\n\n", "x"), (203, "x\n" * 5000, "x"), (None, "x\nonly here", "x")]


def _key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


def _expected(rows: list[tuple], min_docs: int, keep_first: bool = False) -> dict:
    """The same in plain Python: {doc_id: (rest, lines, dropped lines)}."""
    found = Counter(key for _, text, _ in rows for key in {_key(x) for x in (text or "").split("\n")} if key)
    first = {}
    for i, text, _ in sorted((r for r in rows if r[0] is not None), reverse=True):
        first |= {_key(x): i for x in (text or "").split("\n")}
    out = {}
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        rest = [x for x in lines if found[_key(x)] < min_docs or keep_first and first[_key(x)] == i]
        out[i] = ("\n".join(rest), len(lines), len(lines) - len(rest))
    return out


@pytest.mark.parametrize("keep_first", [False, True])
def test_lines_of_many_documents_go(spark, keep_first):
    rows = _documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for size in (1 << 10, 1 << 20):  # the result doesn't depend on the filter's size
        got = drop_repeated_lines(docs, keep_first=keep_first, filter_bytes=size).collect()
        assert {r.row.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == _expected(rows, 10, keep_first)
        assert len(got) == len(rows) and got[0].row.asDict().keys() == {"doc_id", "text", "id"}
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_the_job_returns_digests_of_what_is_left(spark, tmp_path):
    rows = _documents(5)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.kept_sha256, r.n_lines, r.n_dropped) for r in jobs.documents_without_repeated_lines(spark, str(tmp_path)).collect()}
    assert got == {i: (hashlib.sha256(rest.encode()).hexdigest(), *n) for i, (rest, *n) in _expected(rows, 10).items()}


def test_filters_know_every_hash_that_was_added_twice():
    made = np.random.default_rng(1)
    hashes = made.integers(0, 2**63, 3000).astype(np.uint64) * np.uint64(2)
    whole, other = SeenTwice(4096), SeenTwice(4096)
    whole.add(hashes[:2000])
    whole.add(hashes[:300])
    other.add(np.concatenate([hashes[1500:], hashes[2900:]]))
    whole.merge(np.arange(4096), other.once, other.twice)
    at, mask = SeenTwice.bits(hashes, 4096)
    known = whole.twice[at] & mask == mask
    assert known[:300].all() and known[1500:2000].all() and known[2900:].all()
    assert known[300:1500].mean() < 0.05 and known[2000:2900].mean() < 0.05
