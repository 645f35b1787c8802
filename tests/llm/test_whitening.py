"""Whitened vectors against a direct computation with Python integers and numpy; the vectors are made up."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from shoplake.llm.whitening import scatter, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, x int"


def test_bit_sliced_products_equal_plain_ones():
    rng = np.random.default_rng(3)
    for rows, low, high in ((1, -5, 5), (64, 0, 1), (200, -300, 900), (3, -2 ** 40, 2 ** 40)):
        x = rng.integers(low, high, (rows, 5))
        assert (scatter(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitened_rows_equal_a_direct_computation(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(120, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    rows = [(i, v, "clash", 0) for i, v in enumerate(vectors + vectors[:1] * 40)]           # one vector many times
    odd = [(None, vectors[1], None, None), (900, None, "", 0), (901, [], "", 0), (902, [1.0] * 5 + [None], "", 0),
           (903, [float("nan")] * 6, "", 0), (904, [float("-inf")] * 6, "", 0), (905, [1.0, 2.0], "", 0)]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(3)).collect()
    assert len(found) == 4 * (len(rows) + 1)

    x = {i: [int(np.floor(256 * float(c))) for c in v] for i, v, *_ in rows}
    distinct = np.array(sorted(set(map(tuple, x.values()))), object)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.array([[float(Fraction(int(n * (distinct[:, i] * distinct[:, j]).sum() - sums[i] * sums[j]), n * n))
                            for j in range(6)] for i in range(6)])
    values, components = np.linalg.eigh(covariance)
    for row in found:
        if row.vec_id is None:
            continue
        c, own = row.component, np.array(x[row.vec_id], object)
        assert row.n == n and int(row.deviation) == sum((n * own - sums) ** 2)
        want = float((own - sums / n).astype(float) @ components[:, -c]) / np.sqrt(values[-c])
        assert abs(row.whitened) == pytest.approx(abs(want), rel=1e-8, abs=1e-9)
        assert row.explained == pytest.approx(values[-c] / values.sum())
        assert row.identity_error < 1e-9


def test_vectors_that_do_not_vary_and_empty_tables(spark):
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0], "", 0), (2, [1.0, 2.0], "", 0)], SCHEMA)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in same] == [(1, 0, None, None)] * 4
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
