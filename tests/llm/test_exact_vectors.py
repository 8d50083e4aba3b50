"""Whitening and compression of embeddings against plain integer arithmetic, on vectors that the tests make up."""

import hashlib
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorecraft.llm import vectorcodes, whitening

SCHEMA = "vec_id long, embedding array<double>, label int, component string, coded int"
UNUSABLE = [(900, None, 1), (901, [None] * 10, 1), (902, [float("nan")] + [0.0] * 9, 1), (903, [float("-inf")] * 10, None), (904, [1.0, 2.0], 1), (905, [], 1)]


def usable() -> list[tuple]:
    """Vectors with exact copies, a constant component, one large component and repeated rows."""
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 10)) @ rng.normal(size=(10, 10))
    x[:, 3], x[:, 4], x[50:80] = 0.25, x[:, 4] * 1e3, x[50]
    rows = [(i, row.tolist(), None if i % 7 == 0 else i % 3) for i, row in enumerate(x)]
    return rows + rows[:2]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(5)


@pytest.mark.parametrize("top", [1, 200, 1 << 40])
def test_shared_bits_give_exact_products(top):
    x = np.random.default_rng(2).integers(-top, top, (150, 6))
    x[:, 2], x[:, -1] = -top, 1
    assert (whitening.cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitening_matches_exact_covariance(spark):
    rows = usable()
    got = whitening.whiten(frame(spark, rows + UNUSABLE), components=4).toPandas()
    x = [[int(np.floor(64 * c)) + 1_000_000 for c in v] for _, v, _ in rows]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    exact = [[float(Fraction(sum(r[i] * r[j] for r in x) * n - sums[i] * sums[j], n * n)) for j in range(10)] for i in range(10)]
    values = np.linalg.eigvalsh(exact)[::-1]
    assert len(got) == 4 * n and set(got.n) == {n} and got.identity_error.max() < 1e-8
    deviation = {i: sum((n * c - s) ** 2 for c, s in zip(row, sums)) for (i, _, _), row in zip(rows, x)}
    assert all(int(d) == deviation[i] for i, d in zip(got.vec_id, got.deviation))
    table = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    table = table.loc[[i for i, _, _ in rows]].to_numpy()
    assert np.allclose(np.cov(table.T, bias=True), np.eye(4), atol=1e-7) and np.allclose(table.mean(0), 0, atol=1e-9)
    centred = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(row, sums)] for row in x])
    assert np.allclose(np.abs(centred.T @ table / n).T @ np.ones(10), np.abs(np.linalg.eigh(exact)[1][:, ::-1][:, :4] * np.sqrt(values[:4])).sum(0), rtol=1e-6)
    assert np.allclose(got.sort_values("component").drop_duplicates("component").explained, values[:4] / values.sum())


def test_whitening_without_variance_or_rows(spark):
    same = frame(spark, [(i, [1.0, 2.0], None) for i in range(3)] + UNUSABLE[:3])
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0


@pytest.mark.parametrize("top", [3, 1 << 20, 1 << 28])
def test_products_of_limbs_are_exact(top):
    rng = np.random.default_rng(3)
    a, b = rng.integers(-top, top, (40, 8)), rng.integers(-top, top, (16, 8))
    assert (vectorcodes.exact_product(a, b) == a.astype(object) @ b.astype(object).T).all()


def plain_codebooks(rows: list[tuple], parts: int, entries: int, rounds: int):
    """The same codebooks and codes by loops over Python integers."""
    kept = sorted(rows)
    x = [[int(np.floor(4096 * c)) for c in v] for _, v, _ in kept]
    cuts = np.array_split(np.arange(len(x[0])), parts)
    books, codes, errors = [], [], np.zeros(len(x), object)
    for cut in cuts:
        part = [[row[i] for i in cut] for row in x]
        book = part[:entries]

        def place():
            return [min((sum((a - b) ** 2 for a, b in zip(p, e)), k) for k, e in enumerate(book)) for p in part]
        for _ in range(rounds):
            near = [k for _, k in place()]
            book = [[sum(c) // near.count(k) for c in zip(*(p for p, own in zip(part, near) if own == k))] if k in near else e for k, e in enumerate(book)]
        found = place()
        books.append(book)
        codes.append([k for _, k in found])
        errors += np.array([d for d, _ in found], object)
    text = ",".join(str(v) for book in books for entry in book for v in entry)
    return [r[0] for r in kept], list(zip(*codes)), errors.tolist(), hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("n", [300, 5])
def test_codes_match_plain_arithmetic(spark, n):
    rows = [(i, [c / 10 for c in v], label) for i, v, label in usable()[:n]]
    table = frame(spark, rows + UNUSABLE)
    books = vectorcodes.fit_codebooks(table, parts=4, entries=6, rounds=3)
    ids, codes, errors, digest = plain_codebooks(rows, 4, 6, 3)
    got = vectorcodes.encode(table, books).select("vec_id", "coded.*").orderBy("vec_id").collect()
    assert books.digest() == digest
    assert [(r["vec_id"], tuple(r["code"]), r["error"]) for r in got] == list(zip(ids, codes, errors))


def test_no_vectors_no_codes(spark):
    table = frame(spark, UNUSABLE[:4])
    assert vectorcodes.encode(table, vectorcodes.fit_codebooks(table)).count() == 0
    huge = frame(spark, [(i, [1e300 * (-1) ** i, 0.0], 1) for i in range(4)])
    errors = vectorcodes.encode(huge, vectorcodes.fit_codebooks(huge, parts=2, entries=1)).agg(F.min("coded.error")).first()[0]
    assert errors > 0
