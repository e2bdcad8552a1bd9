"""Whitened embeddings against NumPy's own solver, on vectors drawn here."""

import numpy as np
import pytest

from tillwise.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 2, 40), np.repeat([3.0, 1.0], 20), np.ones(16), np.zeros(5), np.geomspace(1e-8, 1, 50),
        np.r_[np.ones(20), 1 + 1e-9 * np.arange(8)], np.r_[np.zeros(10), np.linspace(1, 2, 10)], [7.0],
    ],
)
def test_eigenvectors_of_near_and_equal_values(values):
    values = np.asarray(values)
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T * 1e5
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.eigenvectors(matrix)
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ axes - axes * found).max() < 1e-14 * 1e5 * 4
    assert np.allclose(found, 1e5 * np.sort(values)[::-1], atol=1e-9) and (np.diff(found) <= 0).all()


def vectors() -> list[tuple]:
    draw = np.random.default_rng(4)
    rows = (draw.normal(size=(60, 12)) * np.geomspace(1, 0.2, 12) + 0.3).tolist()
    odd = [None, [], [None, *[1.0] * 11], [float("nan")] * 12, [float("inf")] * 12, [1.0] * 11, [0.0] * 12]
    return [(i, v, "given") for i, v in enumerate([*rows, *rows[:9], *odd])]


def test_components_equal_numpy(spark):
    rows = whitening.whiten(spark.createDataFrame(vectors(), SCHEMA).repartition(4), most=5).orderBy("vec_id").collect()
    assert [r.vec_id for r in rows] == [*range(69), 75]  # repeats stay, unusable vectors go
    given = {i: v for i, v, _ in vectors()}
    x = np.floor(64 * np.array([given[r.vec_id] for r in rows], dtype=np.float32).astype(float)) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (x - sums / n) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = np.array([r.whitened for r in rows])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert {r.n for r in rows} == {n} and rows[0].identity_error < 1e-10
    assert np.allclose(rows[0].explained, values[::-1][:5] / values.sum())
    assert [r.deviation for r in rows] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]


def test_tables_without_spread(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "a"), (2, [1.0, 2.0], "b")], SCHEMA)
    assert sorted(tuple(r) for r in whitening.whiten(same, keep=("vec_id", "embedding")).collect()) == [(i, [1.0, 2.0], 1, 0, [], [], 0.0) for i in (1, 2)]
    empty = whitening.whiten(same.limit(0))
    assert empty.count() == 0 and empty.columns == whitening.whiten(same).columns
    huge = spark.createDataFrame([(1, [3e38, 0.0], ""), (2, [-3e38, 0.0], "")], SCHEMA)
    assert [r.deviation for r in whitening.whiten(huge).collect()] == [None, None]
