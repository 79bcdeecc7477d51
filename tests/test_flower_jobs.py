"""Properties of the flower k-NN jobs on the whole table."""

import os

import numpy as np
import pytest

from trove.plans import flowers


def test_space_compare_agrees_with_sweep(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    sweep = {r["k"]: r["accuracy"] for r in flowers.knn_k_sweep(spark, folder).collect()}
    comp = flowers.knn_space_compare(spark, folder).collect()
    std = {r["k"]: r["accuracy"] for r in comp if r["space"] == "standardized"}
    assert sorted(sweep) == [1, 3, 5, 7, 9, 11]
    assert std.keys() == sweep.keys() and all(std[k] == pytest.approx(sweep[k], abs=1e-12) for k in sweep)
    assert all(0.0 <= r["accuracy"] <= 1.0 for r in comp)


def test_pca_laws(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pc = np.array([r["pc"] for r in flowers.pca3(spark, folder).collect()])
    assert np.allclose(pc.mean(axis=0), 0, atol=1e-9)
    cov = np.cov(pc.T, bias=True)
    assert np.allclose(cov - np.diag(np.diag(cov)), 0, atol=1e-9)
    assert np.all(np.diff(np.diag(cov)) <= 1e-12)
