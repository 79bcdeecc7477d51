"""Vocabulary, TF-IDF, chi-square and hashed TF-IDF against plain Python over whole tables."""

import math
import os
import re
from collections import Counter

import duckdb
import pytest
import regex
from pyspark.sql import functions as F

from tests.murmur import murmur3_32
from trove.operators import features
from trove.plans import messages

WS = r"[\s\x1c-\x1f]+"


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def load(folder):
    msgs = {}
    for i, lab, t in duckdb.sql(f"SELECT msg_id, label, text FROM read_parquet('{folder}/messages.parquet')").fetchall():
        msgs[i] = (lab, t)
    stops = {l.strip() for (l,) in duckdb.sql(f"SELECT line FROM read_parquet('{folder}/stopwords.parquet')").fetchall()}
    stops.discard("")
    return msgs, stops


def terms_of(t, stops):
    toks = [w for w in regex.findall(r"[\p{L}\p{N}_]{2,}", t.lower()) if w not in stops]
    return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]


def py_tfidf(docs, stops):
    counts = {i: Counter(terms_of(t, stops)) for i, t in docs.items()}
    df = Counter(t for c in counts.values() for t in c)
    total = Counter()
    for c in counts.values():
        total.update(c)
    kept = sorted((t for t in df if df[t] >= 2), key=lambda t: (-total[t], t))[:20000]
    vocab = {t: r + 1 for r, t in enumerate(kept)}
    n = len(docs)
    w = {}
    for i, c in counts.items():
        raw = {t: k * (math.log((1 + n) / (1 + df[t])) + 1) for t, k in c.items() if t in vocab}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            w[(i, t)] = v / norm
    return vocab, df, total, w


def test_vocabulary_and_tfidf(spark, folder):
    msgs, stops = load(folder)
    docs = {i: t for i, (_, t) in msgs.items() if t is not None}
    vocab, df, total, w = py_tfidf(docs, stops)
    got = {r["term"]: (r["rank"], r["df"], r["total"]) for r in messages.message_vocabulary(spark, folder).collect()}
    assert got == {t: (r, df[t], total[t]) for t, r in vocab.items()}
    gw = {(r["msg_id"], r["term"]): r["weight"] for r in messages.message_tfidf(spark, folder).collect()}
    assert gw.keys() == w.keys()
    assert all(gw[k] == pytest.approx(v, rel=1e-9) for k, v in w.items())


def test_chi2(spark, folder):
    msgs, stops = load(folder)
    docs = {}
    for i, (lab, t) in msgs.items():
        lab = None if lab is None else re.sub(f"^{WS}|{WS}$", "", lab).lower()
        if t is not None and lab in ("ham", "spam"):
            docs[i] = (lab, t)
    vocab, df, total, w = py_tfidf({i: t for i, (_, t) in docs.items()}, stops)
    n = len(docs)
    prior = Counter(lab for lab, _ in docs.values())
    obs = Counter()
    tot = Counter()
    for (i, t), v in w.items():
        obs[(docs[i][0], t)] += v
        tot[t] += v
    score = {}
    for t in tot:
        s = 0.0
        for c in ("ham", "spam"):
            e = prior[c] / n * tot[t]
            s += (obs[(c, t)] - e) ** 2 / e
        score[t] = s
    got = {r["term"]: r["score"] for r in messages.chi2_terms(spark, folder).collect()}
    assert got.keys() == set(sorted(score, key=lambda t: (-score[t], t))[:15000])
    assert all(got[t] == pytest.approx(score[t], rel=1e-9, abs=1e-12) for t in got)


def test_hashed_tfidf(spark, folder):
    msgs, _ = load(folder)
    docs = {i: t for i, (_, t) in msgs.items() if t is not None}
    tf = {}
    for i, t in docs.items():
        toks = [p for p in re.split(r"[^A-Za-z0-9_]+", re.sub(WS, " ", t).lower()) if p]
        tf[i] = Counter(murmur3_32(p.encode()) % 20000 for p in toks)
    df = Counter(f for c in tf.values() for f in c)
    n = len(docs)
    want = {(i, f): k * (math.log((n + 1) / (df[f] + 1)) if df[f] >= 2 else 0.0) for i, c in tf.items() for f, k in c.items()}
    got = {(r["msg_id"], r["feature"]): r["weight"] for r in messages.message_hashed_tfidf(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v, rel=1e-12, abs=1e-12) for k, v in want.items())


def test_vocabulary_counts_only_terms_that_may_be_frequent(spark, monkeypatch):
    monkeypatch.setattr(features, "TERM_BUCKETS", 64)
    texts = [sorted(f"t{k}" for k in range(40) for _ in range((i * (k + 3)) % 7 // (1 + k // 4))) + [f"u{i}"] * 2 for i in range(50)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, terms array<string>")
    counts = features.term_counts(docs, "id", "terms")
    for size in (5, 12, 1000):
        got = features.vocabulary(docs, "terms", 2, size).collect()
        assert sorted(got) == sorted(features.build_vocabulary(counts, 2, size).collect()) and got

    counted = []
    whole = features.term_statistics
    monkeypatch.setattr(features, "term_statistics", lambda *a, **k: counted.append(whole(*a, **k)) or counted[-1])
    features.vocabulary(docs, "terms", 2, 5).collect()
    assert counted[-1].count() < docs.select(F.explode("terms")).distinct().count() / 2
