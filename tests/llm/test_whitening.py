import math

import numpy as np
import pytest

from trove.llm import whitening


@pytest.mark.parametrize("spectrum", [[5.0], [3, 3, 3, 1], list(range(1, 65)), [7] * 20 + [1] * 44, [1 + i * 1e-4 for i in range(150)], [0.0] * 5, [4, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]])
def test_axes_match_a_dense_solver(spectrum):
    d = len(spectrum)
    turn = np.linalg.qr(np.random.default_rng(d).standard_normal((d, d)))[0]
    matrix = turn * np.array(spectrum, float) @ turn.T
    passes = []
    values, axes = whitening.leading_axes(lambda x: passes.append(1) or matrix @ x, d, 8)
    k = min(8, d)
    assert values == pytest.approx(sorted(spectrum, reverse=True)[:k], abs=1e-11)
    assert np.abs(axes.T @ axes - np.eye(k)).max() < 1e-13
    assert np.abs(matrix @ axes - axes * values).max() <= 1e-11 * max(spectrum)
    assert len(passes) < 300


def made_up_rows(n=300, d=11):
    rng = np.random.default_rng(2)
    return (rng.standard_normal((n, d)) * np.linspace(0.1, 2, d)).astype(np.float32)


def test_whitened_vectors_match_the_covariance_written_out(spark):
    c = made_up_rows()
    rows = [(i, [float(v) for v in r], "clash", 1.0) for i, r in enumerate(c)] + [(0, [float(v) for v in c[0]], "again", 1.0)]
    odd = [(900, None, "", 0.0), (901, [None] + [1.0] * 10, "", 0.0), (902, [math.nan] + [1.0] * 10, "", 0.0), (903, [math.inf] + [1.0] * 10, "", 0.0), (904, [1.0, 2.0], "", 0.0), (905, [], "", 0.0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, vector string, whitened double").repartition(3)
    vectors = whitening.whole_vectors(df)
    model = whitening.fit_whitening(vectors)
    got = sorted(whitening.whiten(vectors, model).collect())
    x = [[math.floor(1024 * v) + 100_000 for v in r[1]] for r in sorted(rows)]
    n, sums = len(x), [sum(col) for col in zip(*x)]
    assert (model.n, model.sums) == (n, sums)
    assert [r.deviation for r in got] == [sum((n * v - s) ** 2 for v, s in zip(r, sums)) for r in x]
    centred = np.array(x) - np.array(sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    assert model.variances == pytest.approx(values, rel=1e-12)
    assert model.total_variance == pytest.approx((centred ** 2).sum() / n, rel=1e-12)
    expected = centred @ axes / np.sqrt(values)
    found = np.array([r.whitened for r in got])
    assert np.abs(found - expected * np.sign((found * expected).sum(axis=0))).max() < 1e-9
    assert whitening.identity_error(whitening.whiten(vectors, model), 8) < 1e-12


def test_vectors_without_variance_or_rows(spark):
    df = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, vector array<long>")
    model = whitening.fit_whitening(df)
    assert [tuple(r) for r in whitening.whiten(df, model).collect()] == [(1, [], 0), (2, [], 0)]
    assert whitening.fit_whitening(df.limit(0)) is None
    line = spark.createDataFrame([(i, [i, 2 * i, 0]) for i in range(5)], "vec_id long, vector array<long>")
    assert len(whitening.fit_whitening(line).variances) == 1


def test_sums_and_deviations_are_exact_or_null(spark):
    big = whitening.LARGEST
    df = spark.createDataFrame([(1, [1e30, 0.0]), (2, [-1e30, 0.5])], "vec_id long, embedding array<double>")
    vectors = whitening.whole_vectors(df)
    model = whitening.fit_whitening(vectors)
    assert model.sums == [200_000, 200_512] and sorted(r.vector[0] for r in vectors.collect()) == [100_000 - big, 100_000 + big]
    assert {r.deviation for r in whitening.whiten(vectors, model).collect()} == {None}
