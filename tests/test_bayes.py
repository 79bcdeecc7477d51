"""Naive Bayes tables against the formulas computed with NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trove.operators import bayes
from trove.plans.text_pipeline import fit_tfidf

DOCS = [(1, "ham", {"a": 0.6, "b": 0.8}), (2, "ham", {"a": 1.0}), (3, "spam", {"c": 0.5, "b": 0.5}),
        (4, "spam", {"c": 1.0}), (5, "ham", {"b": 1.0})]
VOCAB = ["a", "b", "c", "d"]


def frames(spark):
    w = spark.createDataFrame([(i, t, x) for i, _, d in DOCS for t, x in d.items()], "id long, term string, weight double")
    lab = spark.createDataFrame([(i, l) for i, l, _ in DOCS], "id long, label string")
    voc = spark.createDataFrame([(t,) for t in VOCAB], "term string")
    return w, lab, voc


def dense():
    classes = ["ham", "spam"]
    Fm = np.zeros((2, len(VOCAB)))
    P = np.zeros((2, len(VOCAB)))
    for _, l, d in DOCS:
        for t, x in d.items():
            Fm[classes.index(l), VOCAB.index(t)] += x
            P[classes.index(l), VOCAB.index(t)] += 1
    nc = np.array([3, 2])
    return classes, Fm, P, nc


def as_dict(df):
    return {(r["label"], r["term"]): (r["weight"], r["bias"]) for r in df.collect()}


def test_multinomial(spark):
    w, lab, voc = frames(spark)
    got = as_dict(bayes.fit_multinomial(w, lab, voc, "id", 0.5))
    classes, Fm, _, nc = dense()
    W = np.log((Fm + 0.5) / (Fm.sum(1, keepdims=True) + 0.5 * len(VOCAB)))
    for ci, c in enumerate(classes):
        for ti, t in enumerate(VOCAB):
            assert got[(c, t)][0] == pytest.approx(W[ci, ti], rel=1e-12)
            assert got[(c, t)][1] == pytest.approx(np.log(nc[ci] / 5), rel=1e-12)


@pytest.mark.parametrize("norm", [True, False])
def test_complement(spark, norm):
    w, lab, voc = frames(spark)
    got = as_dict(bayes.fit_complement(w, lab, voc, "id", 0.5, norm=norm))
    classes, Fm, _, _ = dense()
    G = 0.5 + Fm.sum(0, keepdims=True) - Fm
    L = np.log(G / G.sum(1, keepdims=True))
    W = L / L.sum(1, keepdims=True) if norm else -L
    for ci, c in enumerate(classes):
        for ti, t in enumerate(VOCAB):
            assert got[(c, t)][0] == pytest.approx(W[ci, ti], rel=1e-12)


def test_bernoulli_and_scores(spark):
    w, lab, voc = frames(spark)
    model = bayes.fit_bernoulli(w, lab, voc, "id", 0.5)
    got = as_dict(model)
    classes, _, P, nc = dense()
    p = (P + 0.5) / (nc[:, None] + 1.0)
    bias = np.log(nc / 5) + np.log(1 - p).sum(1)
    for ci, c in enumerate(classes):
        for ti, t in enumerate(VOCAB):
            assert got[(c, t)][0] == pytest.approx(np.log(p[ci, ti]) - np.log(1 - p[ci, ti]), rel=1e-12)
            assert got[(c, t)][1] == pytest.approx(bias[ci], rel=1e-12)
    # a document with no known term scores its bias; probabilities sum to 1
    docs = lab.union(spark.createDataFrame([(9, "ham")], "id long, label string"))
    scores = bayes.class_scores(model, w, docs, "id", binary=True)
    pred = bayes.predict(scores, docs, "id").collect()
    for r in pred:
        assert sum(r["proba"].values()) == pytest.approx(1.0, abs=1e-12)
        assert r["pred_label"] == max(r["proba"], key=lambda c: (r["proba"][c], c == "ham"))
    s9 = {r["label"]: r["score"] for r in scores.filter(F.col("id") == 9).collect()}
    assert s9["ham"] == pytest.approx(bias[0]) and s9["spam"] == pytest.approx(bias[1])


def test_single_terms_are_not_shuffled_by_document(spark):
    docs = spark.createDataFrame([(1, "ham", ["a", "b", "a"]), (2, "spam", ["b"]), (3, "ham", ["a"])], "id long, label string, terms array<string>")
    tf = fit_tfidf(docs.select("id", "terms"), docs.select("id", "label"), "id")
    assert "hashpartitioning" not in tf.train._jdf.queryExecution().toString()
    idf = math.log(4 / 3) + 1
    assert {(r.id, r.label, r.term): r.weight for r in tf.train.collect()} == pytest.approx(
        {(1, "ham", "a"): 2 * idf / math.hypot(2 * idf, idf), (1, "ham", "b"): idf / math.hypot(2 * idf, idf), (2, "spam", "b"): 1.0, (3, "ham", "a"): 1.0})
