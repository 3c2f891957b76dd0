import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dailywx.llm import jobs, vector_codes, whitening

ODD = [(900, None, 1), (901, [], 1), (902, [1.0, None, 0.0, 0.0], 1), (903, [float("nan")] * 4, None), (904, [float("inf"), 0.0, 0.0, 0.0], 2)]
SCHEMA = "vec_id bigint, embedding array<float>, label int"


def _tables(spark, folder, rows) -> str:
    """A tables folder with these embeddings."""
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def _vectors(n: int, size: int, seed: int = 3) -> list[tuple]:
    """Made-up vectors of dependent entries; some stand there several times."""
    made = np.random.default_rng(seed)
    rows = (made.normal(size=(n, size)) @ made.normal(size=(size, size)) / 4).astype(np.float32)
    rows[n // 2:n // 2 + n // 8] = rows[0]
    return [(i, [float(c) for c in row], i % 5 or None) for i, row in enumerate(rows)]


def test_the_factor_of_a_scatter_matrix_and_its_eigenvectors():
    made = np.random.default_rng(1)
    for size, rank in ((1, 1), (2, 1), (7, 7), (12, 5)):
        rows = made.normal(size=(50, rank)) @ made.normal(size=(rank, size))
        scatter = rows.T @ rows
        factor = whitening.pivoted_cholesky(scatter)
        assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, scatter)
        columns = whitening.orthogonal_columns(factor)
        products = columns.T @ columns
        assert np.allclose(products, np.diag(np.diag(products)), atol=1e-10 * products.max())
        assert np.allclose(sorted(np.diag(products)), np.linalg.eigvalsh(scatter)[-rank:])
    assert whitening.pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


def test_whitened_embeddings_match_a_plain_eigendecomposition(spark, tmp_path):
    rows = _vectors(300, 8)
    got = jobs.whitened_embeddings(spark, _tables(spark, tmp_path, rows + ODD), components=5).collect()
    x = np.floor(64 * np.array([v for _, v, _ in rows])).astype(int) + 1_000_000
    apart = len(x) * x - x.sum(0)
    variances, axes = np.linalg.eigh((apart / len(x)).T @ (apart / len(x)) / len(x))
    assert len(got) == 300 * 5
    by_component = {}
    for r in got:
        assert (r.n, r.deviation) == (300, int((apart[r.vec_id] ** 2).sum()))
        assert r.identity_error < 1e-9
        by_component.setdefault(r.component, {})[r.vec_id] = (r.whitened, r.explained)
    for component, found in by_component.items():
        expected = apart / len(x) @ axes[:, -component] / np.sqrt(variances[-component])
        whitened = np.array([found[i][0] for i in range(300)])
        assert np.allclose(whitened, expected) or np.allclose(whitened, -expected)
        assert found[0][1] == pytest.approx(variances[-component] / variances.sum())


def test_whitening_without_variance_or_rows(spark, tmp_path):
    assert jobs.whitened_embeddings(spark, _tables(spark, tmp_path / "none", ODD)).count() == 0
    same = _tables(spark, tmp_path / "same", [(i, [0.5, 0.25, 0.0], 1) for i in range(4)])
    assert jobs.whitened_embeddings(spark, same).count() == 0
    flat = _tables(spark, tmp_path / "flat", [(i, [float(i), 0.25, 0.0], 1) for i in range(4)] + [(9, [1.0], 1)])
    rows = jobs.whitened_embeddings(spark, flat).orderBy("vec_id").collect()
    assert [(r.vec_id, r.component, round(r.explained, 9)) for r in rows] == [(i, 1, 1.0) for i in range(4)]


def test_whitening_takes_any_numbers_and_keeps_other_columns(spark):
    rows = spark.createDataFrame([([1.5, 2.0], "a"), ([2.5, 2.0], "b"), (None, "c"), ([1.0], "d")], "v array<double>, whitened string")
    found = whitening.fit(rows, "v", 2)
    got = rows.withColumn("w", found.whiten(F.col("v"))).collect()
    assert [(r.whitened, r.w and [round(abs(x), 9) for x in r.w]) for r in got] == [("a", [1.0]), ("b", [1.0]), ("c", None), ("d", None)]


def _coded(rows: list[tuple], parts: int = 4, entries: int = 256, rounds: int = 4):
    """Lloyd's rounds in plain Python integers: {vec_id: (code, error)} and the codebooks."""
    x = {i: [int(np.floor(1024 * float(np.float32(c)))) for c in v] for i, v, _ in rows}
    width = len(next(iter(x.values()))) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(x[i], p) for i in sorted(x)[:entries]] for p in range(parts)]
    best = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), j) for j, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in x.values():
                members.setdefault(best(cut(v, p), book)[1], []).append(cut(v, p))
            books[p] = [[sum(c) // len(c) for c in zip(*members[j])] if j in members else e for j, e in enumerate(book)]
    found = {i: [best(cut(v, p), books[p]) for p in range(parts)] for i, v in x.items()}
    return {i: ("".join(f"{j:02x}" for _, j in f), sum(e for e, _ in f)) for i, f in found.items()}, books


def test_codes_match_lloyds_rounds_in_plain_python(spark, tmp_path):
    rows = _vectors(400, 8)
    expected, books = _coded(rows)
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    labels = {i: label for i, _, label in rows}
    got = jobs.coded_embeddings(spark, _tables(spark, tmp_path, rows + ODD)).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == expected and len(got) == 400
    for r in got:
        assert r.label_error == sum(e for i, (_, e) in expected.items() if labels[i] == labels[r.vec_id])
        assert r.codebooks_sha256 == digest


def test_codes_of_few_large_or_no_vectors(spark, tmp_path):
    assert jobs.coded_embeddings(spark, _tables(spark, tmp_path / "none", ODD)).count() == 0
    rows = [(i, [1e6 * i, -3.0, 0.5, 1e6], None) for i in range(3)] + [(7, [1.0], 1)]
    got = jobs.coded_embeddings(spark, _tables(spark, tmp_path / "few", rows)).orderBy("vec_id").collect()
    assert [(r.vec_id, r.error, r.label_error) for r in got] == [(i, 0, 0) for i in range(3)]
    with pytest.raises(ValueError, match="equal parts"):
        jobs.coded_embeddings(spark, _tables(spark, tmp_path / "three", [(1, [1.0, 2.0, 3.0], 1)]))


def test_codes_stand_for_near_vectors(spark):
    rows = spark.createDataFrame([(i, [i, 2 * i, -i, 0]) for i in range(40)] + [(None, None)], "id int, v array<int>")
    books = vector_codes.learn_codebooks(rows, "v", "id", parts=2, entries=10, rounds=3)
    coded = rows.select("v", vector_codes.encode(F.col("v"), books).alias("c"))
    for r in coded.select("v", "c.error", vector_codes.decode(F.col("c.code"), books).alias("near")).collect():
        assert r.v is None and r.near is None or r.error == sum((a - b) ** 2 for a, b in zip(r.v, r.near))
