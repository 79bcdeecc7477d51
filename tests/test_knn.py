"""Blocked k-NN join against brute force, including duplicate vectors and fold exclusion."""

import numpy as np
import pytest

from trove.operators import knn
from trove.operators.cells import MedianCells


def brute(q, c, k, exclude_self, qg=None, cg=None):
    out = {}
    for qi, qv in q.items():
        cand = []
        for ci, cv in c.items():
            if exclude_self and ci == qi:
                continue
            if qg is not None and qg[qi] == cg[ci]:
                continue
            cand.append((round(float(np.sqrt(((np.array(qv) - np.array(cv)) ** 2).sum())), 9), ci))
        out[qi] = [ci for _, ci in sorted(cand)[:k]]
    return out


def make(seed, n, dup_every=5):
    rng = np.random.default_rng(seed)
    pts = {}
    last = None
    for i in range(n):
        # coarse values (one decimal) so identical vectors and ties are common
        v = np.round(rng.normal(size=4) * 2, 1).tolist()
        if i % dup_every == 0 and last is not None:
            v = last
        pts[1000 + i * 7] = v
        last = v
    return pts


def test_knn_join_matches_brute_force(spark):
    pts = make(1, 300)
    cands = {i: v for i, v in pts.items() if i % 3 != 0}
    q = spark.createDataFrame([(i, v) for i, v in pts.items()], "qid long, vec array<double>")
    c = spark.createDataFrame([(i, v) for i, v in cands.items()], "cid long, vec array<double>")
    got = {}
    for r in knn.knn_join(q, c, 5, exclude_self=True).collect():
        got.setdefault(r["qid"], []).append((r["rank"], r["cid"]))
    got = {k: [c for _, c in sorted(v)] for k, v in got.items()}
    assert got == brute(pts, cands, 5, True)


def test_knn_join_with_groups(spark):
    pts = make(2, 200)
    fold = {i: (i // 7) % 5 for i in pts}
    q = spark.createDataFrame([(i, v, fold[i]) for i, v in pts.items()], "qid long, vec array<double>, fold int")
    c = spark.createDataFrame([(i, v, fold[i]) for i, v in pts.items()], "cid long, vec array<double>, fold int")
    got = {}
    for r in knn.knn_join(q, c, 11, exclude_self=False, group="fold").collect():
        got.setdefault(r["qid"], []).append((r["rank"], r["cid"]))
    got = {k: [c for _, c in sorted(v)] for k, v in got.items()}
    assert got == brute(pts, pts, 11, False, fold, fold)


@pytest.mark.parametrize("group_rows", [knn.GROUP_ROWS, 7])
def test_small_cells_and_groups_give_the_same_neighbours(spark, monkeypatch, group_rows):
    monkeypatch.setattr(knn, "CELL_POINTS", 4)
    monkeypatch.setattr(knn, "GROUP_ROWS", group_rows)
    pts = make(3, 240)
    # most points of some cells share one fold, so that their queries must look further
    fold = {i: 0 if v[0] < 0 else (i // 7) % 5 for i, v in pts.items()}
    far = {5: [900.0, 0.0, 0.0, 0.0], 6: [-900.0, -900.0, 3.0, 3.0]}
    q = spark.createDataFrame([(i, v, fold.get(i, 1)) for i, v in (pts | far).items()], "qid long, vec array<double>, fold int")
    c = spark.createDataFrame([(i, v, fold[i]) for i, v in pts.items()], "cid long, vec array<double>, fold int")
    for group, exclude in (("fold", False), (None, True)):
        got = {}
        for r in knn.knn_join(q, c, 6, exclude_self=exclude, group=group).collect():
            got.setdefault(r["qid"], []).append((r["rank"], r["cid"]))
        expected = brute(pts | far, pts, 6, exclude, *((fold | {5: 1, 6: 1}, fold) if group else ()))
        assert {k: [c for _, c in sorted(v)] for k, v in got.items()} == expected


def test_fewer_candidates_than_asked_for_and_none(spark):
    q = spark.createDataFrame([(1, [0.0]), (2, [5.0])], "qid long, vec array<double>")
    c = spark.createDataFrame([(1, [0.0]), (7, [4.0])], "cid long, vec array<double>")
    got = sorted(tuple(r) for r in knn.knn_join(q, c, 5).collect())
    assert got == [(1, 1, 7, 4.0), (2, 1, 7, 1.0), (2, 2, 1, 5.0)]
    assert knn.knn_join(q, c.limit(0), 5).count() == 0
    assert knn.knn_join(q.limit(0), c, 5).count() == 0


def test_a_tight_cluster_is_cut_into_cells_of_bounded_size(spark):
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.normal(size=(100_000, 3)) * 1e-6, rng.normal(size=(2_000, 3)) * 100])
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(points.tolist())], "cid long, vec array<double>").repartition(4)
    cands = rows.selectExpr("vec as __v", "cast(-1 as long) as __g", "array(cid) as cids")
    tree, celled = knn._build_cells(cands, len(points))
    sizes = [r["count"] for r in celled.groupBy("cell").count().collect()]
    assert max(sizes) <= 4 * knn.CELL_POINTS and len(sizes) > 100
    asked = [0, 17, 99_999, 100_000, 101_999]
    got = {}
    for r in knn.knn_join(rows.where(rows.cid.isin(asked)).withColumnRenamed("cid", "qid"), rows, 4).collect():
        got.setdefault(r["qid"], []).append((r["rank"], r["cid"]))
    for i in asked:
        distance = np.round(np.sqrt(((points - points[i]) ** 2).sum(axis=1)), 9)
        order = [j for j in np.lexsort((np.arange(len(points)), distance)) if j != i][:4]
        assert [c for _, c in sorted(got[i])] == order


def test_cells_within_a_radius_hold_every_point_that_near():
    rng = np.random.default_rng(6)
    points = np.round(rng.normal(size=(500, 2)), 1)
    tree = MedianCells(points[::3], 5)
    cell = tree.cell_of(points)
    used = np.unique(cell)
    tree.bound(used, *(np.array([f(points[cell == c], axis=0) for c in used]) for f in (np.min, np.max)))
    radius = rng.random(500)
    met = set(zip(*(x.tolist() for x in tree.within(points, radius))))
    for i in range(500):
        near = np.sqrt(((points - points[i]) ** 2).sum(axis=1)) <= radius[i]
        assert {(i, c) for c in cell[near].tolist()} <= met
    assert len(met) < 500 * len(used) / 2


def test_vote_tie_rules(spark):
    nb = spark.createDataFrame([(1, 1, 10), (1, 2, 11), (1, 3, 12), (1, 4, 13)], "qid long, rank int, cid long")
    labels = spark.createDataFrame([(10, "b"), (11, "a"), (12, "a"), (13, "b")], "id long, label string")
    near = {r["k"]: r["pred"] for r in knn.vote(nb, labels, [1, 2, 4], tie="nearest").collect()}
    assert near == {1: "b", 2: "b", 4: "b"}
    order = {r["k"]: r["pred"] for r in knn.vote(nb, labels, [2, 4], tie="order", class_order=["a", "b"]).collect()}
    assert order == {2: "a", 4: "a"}
