"""Vector operators against brute-force versions. All vectors are made up for the tests."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from secmdm.llm import nearest_neighbours as search
from secmdm.llm.nearest_neighbours import Index, nearest_neighbours
from secmdm.llm.vector_codes import Coding, compress_vectors, hilbert_keys
from secmdm.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, label string, key string, cell int, rank int"


def table(spark, vectors, labels=None):
    """Rows with columns whose names the operators use themselves."""
    labels = labels or [None] * len(vectors)
    rows = [(i, [float(x) for x in v] if v is not None else None, lab, "k", 7, 3) for (i, v), lab in zip(vectors, labels)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def mixed():
    """Clusters, a third of all vectors equal, and vectors that take no part."""
    rng = np.random.default_rng(5)
    near = np.float32(rng.normal(size=(8, 12))[rng.integers(0, 8, 400)] + 0.3 * rng.normal(size=(400, 12)))
    usable = [(i, v) for i, v in enumerate(np.vstack([near, np.repeat(near[:1], 200, axis=0)]).tolist())]
    unusable = [(1000, None), (1050, [1.0] * 11), (1100, [float("nan")] * 12), (1150, [float("inf")] + [0.0] * 11)]
    return usable, unusable


def test_whitening_against_the_covariance(spark, mixed):
    usable, unusable = mixed
    rows = table(spark, usable + unusable)
    got = {(r.vec_id, r.component): r for r in whiten(rows, fit_whitening(rows, most=5)).collect()}
    x = np.floor(64 * np.array([v for _, v in usable])).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 5 * n
    for c in range(1, 6):
        expected = (x - sums / n) @ vectors[:, -c] / np.sqrt(values[-c])
        found = np.array([got[i, c].whitened for i, _ in usable])
        assert np.allclose(found * np.sign(found @ expected), expected, atol=1e-9)
        assert got[0, c].explained == pytest.approx(values[-c] / values.sum(), rel=1e-9)
    assert [got[i, 1].deviation for i, _ in usable] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert got[0, 1].identity_error < 1e-9 and got[0, 1].n == n


def test_whitening_leaves_out_dimensions_without_variance(spark):
    rng = np.random.default_rng(1)
    flat = [(i, [a, a, b, 1.0]) for i, (a, b) in enumerate(rng.normal(size=(50, 2)))]
    rows = table(spark, flat)
    out = whiten(rows, fit_whitening(rows)).collect()
    assert {r.component for r in out} == {1, 2} and max(r.identity_error for r in out) < 1e-6
    for without in ([(1, [1.0, 2.0])] * 3, [(1, None)], []):
        rows = table(spark, without)
        assert whiten(rows, fit_whitening(rows)).collect() == []


def test_hilbert_keys_visit_neighbours():
    for dimensions, bits in ((2, 4), (4, 2), (3, 3)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
        keys = hilbert_keys(grid, bits)
        assert sorted(keys.tolist()) == list(range(len(grid)))
        assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def brute_codes(vectors, coding):
    """Codes, errors and codebooks by comparing every part with every entry."""
    numbers = np.floor(np.array([v for _, v in sorted(vectors)]) * coding.steps).astype(int)
    codes, errors, books = [], 0, []
    for part in np.array_split(numbers, coding.parts, axis=1):
        book = part[:coding.entries].copy()
        for _ in range(coding.rounds):
            nearest = ((part[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            for j in set(nearest.tolist()):
                book[j] = part[nearest == j].sum(axis=0) // (nearest == j).sum()
        distances = ((part[:, None] - book) ** 2).sum(axis=2)
        codes.append(distances.argmin(axis=1))
        errors = errors + distances.min(axis=1)
        books += book.ravel().tolist()
    return ["".join(f"{c:02x}" for c in row) for row in zip(*codes)], errors.tolist(), sha256(",".join(map(str, books)).encode()).hexdigest()


@pytest.mark.parametrize("coding", [Coding(parts=3, entries=16, chunk=100, block=8), Coding(parts=5, entries=200, rounds=1)])
def test_codes_against_brute_force(spark, mixed, coding):
    usable, unusable = mixed
    labels = [("a", None)[i % 2] for i in range(len(usable + unusable))]
    got = sorted(compress_vectors(table(spark, usable + unusable, labels), coding).collect())
    codes, errors, digest = brute_codes(usable, coding)
    assert [(r.vec_id, r.code, r.error) for r in got] == list(zip(range(len(usable)), codes, errors))
    assert {r.codebooks_sha256 for r in got} == {digest}
    assert [r.label for r in got] == labels[:len(usable)]


def test_codes_of_few_or_no_vectors(spark):
    assert compress_vectors(table(spark, [(1, None)])).collect() == []
    assert compress_vectors(table(spark, [])).collect() == []
    got = compress_vectors(table(spark, [(None, [1.0] * 16), (2, [0.5] * 16), (2, [0.5] * 16)])).collect()
    assert Counter((r.vec_id, r.error) for r in got) == {(None, 0): 1, (2, 0): 2}


def test_neighbours_against_brute_force(spark, mixed):
    usable, unusable = mixed
    small = Index(block=64, leaf=8, sample=300, together=4)  # many cells, blocks and leaves
    rows = table(spark, [*usable, *unusable, (2000, [0.0] * 12), (None, [1.0] * 12), usable[0]])
    got = nearest_neighbours(rows, every=10, index=small).collect()
    matrix = np.array([v for _, v in usable])
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    found = total = 0
    for query in range(0, len(usable), 10):
        scores = np.round(matrix @ matrix[query], 12)
        scores[query] = -2
        expected = np.lexsort((np.arange(len(scores)), -scores))[:5].tolist()
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in mine], scores[[r.vec_id for r in mine]])
        found += len({r.vec_id for r in mine} & set(expected))
        total += 5
        if query == 0 or query >= 400:  # one of the equal vectors: ties go to the smallest ids
            assert [r.vec_id for r in mine] == expected
    assert found / total >= 0.95 and len(got) == total


def test_query_blocks_are_never_broadcast(spark, mixed, monkeypatch):
    plans, store = {}, search.stored

    def watched(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, label)

    monkeypatch.setattr(search, "stored", watched)
    nearest_neighbours(table(spark, mixed[0]), every=10, index=Index(block=64, leaf=8, sample=300, together=4))
    assert "Join" in plans["candidates"] and "Broadcast" not in plans["candidates"]


def test_neighbours_of_few_or_no_vectors(spark):
    assert nearest_neighbours(table(spark, [])).collect() == []
    assert nearest_neighbours(table(spark, [(0, None), (50, [0.0, 0.0])])).collect() == []
    got = sorted(nearest_neighbours(table(spark, [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (7, [-1.0, 0.0])])).collect())
    assert [(r.query_id, r["rank"], r.vec_id, round(r.score, 12)) for r in got] == [(0, 1, 3, 1.0), (0, 2, 7, -1.0)]
