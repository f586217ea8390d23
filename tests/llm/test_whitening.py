"""Whitening against exact fractions and the definition of its covariance."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from nestrec.llm import whitening


@pytest.mark.parametrize("count_copies", [False, True])
def test_matches_the_definition(spark, count_copies):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(5 * d, 1 + d) for d in range(6)]) for i in range(150)]
    rows += [(i, rows[3][1]) for i in range(150, 260)] + [rows[9], (None, [0.5] * 6)]
    odd = [(300, None), (301, []), (302, [1.0] * 5 + [None]), (303, [math.nan] * 6), (304, [math.inf] + [0.0] * 5), (305, [1.0, 2.0])]
    table = spark.createDataFrame([(v, i, "x") for i, v in rows + odd], "embedding array<double>, vec_id long, x string")
    whole = [(i, tuple(math.floor(64 * c) + 1_000_000 for c in v)) for i, v in rows]
    fit = [x for _, x in whole] if count_copies else sorted({x for _, x in whole})
    n, sums = len(fit), [sum(col) for col in zip(*fit, strict=True)]
    near = np.array([[float(Fraction(n * a - s, n)) for a, s in zip(x, sums, strict=True)] for x in fit])
    covariance = near.T @ near / n
    values = np.sort(np.linalg.eigvalsh(covariance))[::-1]

    got = whitening.whiten(table, most=4, count_copies=count_copies).collect()
    assert sorted((str(r["vec_id"]), r["component"]) for r in got) == sorted((str(i), c) for i, _ in whole for c in range(1, 5))
    apart = {i: sum((n * a - s) ** 2 for a, s in zip(x, sums, strict=True)) for i, x in whole}
    white: dict = {}
    for r in got:
        assert r["n"] == n and r["deviation"] == apart[r["vec_id"]] and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-9)
        white.setdefault(r["vec_id"], {})[r["component"]] = r["whitened"]
    by_vector = {x: [white[i][c] for c in range(1, 5)] for i, x in whole}
    found = np.array([by_vector[x] for x in fit])
    assert np.allclose(found.T @ found / n, np.eye(4), atol=1e-9)
    # Each column is a projection on an eigenvector: the axis recovered from it solves the eigenvalue equation.
    axes = np.linalg.lstsq(near, found * np.sqrt(values[:4]), rcond=None)[0]
    assert np.allclose(covariance @ axes, axes * values[:4], rtol=1e-7, atol=1e-6 * values[0])


def test_tables_without_variance_give_no_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    for table in (same, same.limit(0), same.selectExpr("vec_id", "CAST(null AS array<float>) AS embedding")):
        assert whitening.whiten(table).collect() == []


def test_deviation_beyond_a_long_is_null():
    rows = np.array([[10 ** 9, 0], [10 ** 7, 0], [3 * 10 ** 9, 0]])
    assert whitening.deviations(rows, [1, 0, 0]) == [10 ** 18, 10 ** 14, 9 * 10 ** 18]
    assert whitening.deviations(rows * 2, [1, 0, 0]) == [4 * 10 ** 18, 4 * 10 ** 14, None]
