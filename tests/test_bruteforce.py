"""Jobs without a SQL statement against plain-Python versions over whole tables
(the ``odd`` copy has nulls, repeated rows and repeated keys)."""

import json
import math
import os
import re

import duckdb
import numpy as np
import pytest

from trove.plans import corpora, messages, news, scores

WS = r"[\s\x1c-\x1f]+"


def table(folder, name, cols="*"):
    return duckdb.sql(f"SELECT {cols} FROM read_parquet('{os.path.join(folder, name + '.parquet')}')").fetchall()


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def py_normalize(t):
    t = "" if t is None else t
    t = t.replace("﻿", "")
    t = re.sub("[\x00\r\n]", " ", t)
    return re.sub(WS, " ", t).strip()


def py_clean(t):
    t = re.sub(WS, " ", t)
    t = re.sub(r"[^一-龥A-Za-z0-9%：:，,。.!！?？￥$（）()《》<>@#\-+*/]", " ", t)
    return t.strip()


def test_normalize_and_clean(spark, folder):
    msgs = {i: t for i, t in table(folder, "messages", "msg_id, text")}
    got = {r["msg_id"]: r["text_norm"] for r in messages.normalized_texts(spark, folder).collect()}
    assert got == {i: py_normalize(t) for i, t in msgs.items()}
    got = {r["msg_id"]: r["text_clean"] for r in messages.cleaned_texts(spark, folder).collect()}
    assert got == {i: py_clean(t) for i, t in msgs.items() if t is not None}


def test_ascii_tokens(spark, folder):
    msgs = {i: t for i, t in table(folder, "messages", "msg_id, text") if t is not None}
    got = {r["msg_id"]: r["tokens_ascii"] for r in messages.token_modes(spark, folder).collect()}
    want = {i: [p for p in re.split(r"[^A-Za-z0-9_]+", re.sub(WS, " ", t).lower()) if p] for i, t in msgs.items()}
    assert got == want


def py_sms(rows, suffix="textmsgcorpus"):
    by_archive = {}
    for archive, member, member_no, line_no, raw in rows:
        by_archive.setdefault(archive, []).append((member_no, member, line_no, raw))
    out = {}
    for archive, items in by_archive.items():
        nos = sorted({no for no, m, _, _ in items if m.lower().endswith(suffix)})
        assert nos, archive
        for no, m, line_no, raw in items:
            if no != nos[0]:
                continue
            s = bytes(raw).decode("utf-8", errors="ignore").strip()
            if not s:
                continue
            if "\t" in s:
                lab, text = s.split("\t", 1)
            elif "," in s and s.split(",", 1)[0].lower() in ("spam", "ham"):
                lab, text = s.split(",", 1)
            else:
                continue
            out[(archive, line_no)] = (lab.strip().lower(), text.strip())
    return out


def test_sms_corpus(spark, folder, tmp_path):
    rows = table(folder, "sms_raw", "archive, member, member_no, line_no, raw")
    got = {(r["archive"], r["line_no"]): (r["label"], r["text"])
           for r in corpora.sms_corpus(spark, folder, out_dir=str(tmp_path / "sms")).collect()}
    assert got == py_sms(rows)


def py_topics(rows, include_test, merged):
    recs = []
    for line_id, file, line_no, line in rows:
        s = line.strip()
        if not s:
            continue
        try:
            obj = json.loads(s)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        split = file.rsplit("/", 1)[-1].removesuffix(".json")
        if split == "test" and not include_test:
            continue
        lab = obj.get("label_desc")
        if lab is not None and not isinstance(lab, str):
            lab = json.dumps(lab)
        if lab is None or lab == "":
            if split != "test":
                continue
            lab = "unknown"
        text = obj.get("sentence")
        text = "" if text is None else text
        text = text.replace("﻿", "").replace("\x00", " ")
        text = re.sub(WS, " ", text).strip()
        recs.append(((("train", "dev", "test").index(split), file, line_no), split, lab, text))
    best = {}
    for order, split, lab, text in sorted(recs):
        key = (lab, text) if merged else (split, lab, text)
        best.setdefault(key, (split, order[1], order[2]))
    return best


@pytest.mark.parametrize("merged", [True, False])
def test_topic_corpus(spark, folder, merged, tmp_path):
    rows = table(folder, "topic_lines", "line_id, file, line_no, line")
    df = corpora.topic_corpus(spark, folder, include_test=not merged, merged=merged, out_dir=str(tmp_path / "t"))
    if merged:
        got = {(r["label"], r["text"]): (r["split"], r["file"], r["line_no"]) for r in df.collect()}
    else:
        got = {(r["split"], r["label"], r["text"]): (r["split"], r["file"], r["line_no"]) for r in df.collect()}
    assert got == py_topics(rows, not merged, merged)


def py_decode(b):
    for enc in ("utf-8", "utf-8-sig", "gb18030", "latin-1"):
        try:
            return b.decode(enc)
        except UnicodeDecodeError:
            continue


def test_news_corpus(spark, folder):
    root = "/corpora/newsroot/"
    want = {}
    for path, content in table(folder, "news_files", "path, content"):
        rel = path[len(root):]
        if not path.startswith(root) or "/" not in rel or not rel.rsplit("/", 1)[-1].lower().endswith(".txt"):
            continue
        t = py_decode(bytes(content)).replace("﻿", "")
        t = re.sub("[\x00\r\n]", " ", t)
        t = re.sub(WS, " ", t).strip()
        if len(t) >= 2:
            want[path] = (rel.split("/", 1)[0], t)
    got = {r["path"]: (r["label"], r["text"]) for r in news.news_corpus(spark, folder).collect()}
    assert got == want


def matrix(folder):
    rows = sorted((sid, sc) for sid, sc in table(folder, "exam_scores", "student_id, scores")
                  if sc is not None and len(sc) == 6)
    return [sid for sid, _ in rows], np.array([[np.nan if v is None else v for v in sc] for _, sc in rows], dtype=float)


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_column_stats(spark, folder):
    ids, m = matrix(folder)
    got = {r["position"]: r for r in scores.column_stats(spark, folder).collect()}
    for pos in list(range(6)) + [None]:
        col = m.ravel() if pos is None else m[:, pos]
        ok = ~np.isnan(col)
        r = got[pos]
        assert r["n_nan"] == int((~ok).sum())
        v = col[ok]
        with np.errstate(invalid="ignore"):
            assert close(r["sum"], float(v.sum())) and close(r["min"], float(v.min())) and close(r["max"], float(v.max()))
            assert close(r["mean"], float(v.mean())) and close(r["std"], float(v.std()))
        idx = np.where(ok)[0]
        assert r["argmin_row"] == int(idx[np.argmin(v)]) and r["argmax_row"] == int(idx[np.argmax(v)])


def test_row_stats_and_cumsum(spark, folder):
    ids, m = matrix(folder)
    got = {r["student_id"]: r for r in scores.row_stats(spark, folder).collect()}
    for sid, row in zip(ids, m):
        r = got[sid]
        ok = ~np.isnan(row)
        assert r["n_nan"] == int((~ok).sum())
        if ok.any():
            v = row[ok]
            with np.errstate(invalid="ignore"):
                assert close(r["sum"], float(v.sum())) and close(r["std"], float(v.std()))
            assert r["argmin"] == int(np.where(ok)[0][np.argmin(v)])
    cs = {r["student_id"]: r for r in scores.cumsums(spark, folder).collect()}
    z = np.where(np.isnan(m), 0.0, m)
    with np.errstate(invalid="ignore"):
        col = np.cumsum(z, axis=0)
    for k, sid in enumerate(ids):
        assert cs[sid]["row_pos"] == k
        assert all(close(a, float(b)) for a, b in zip(cs[sid]["col_cumsum"], col[k]))


def test_length_histogram(spark, folder):
    lengths = [len(t) for t in {i: t for i, t in table(folder, "messages", "msg_id, text") if t is not None}.values()]
    lo, hi = min(lengths), max(lengths)
    bins = max(int((hi - lo) // 2), 1)
    counts, _ = np.histogram(lengths, bins=bins, range=(lo, hi))
    got = sorted((r["bin"], r["n"]) for r in messages.length_histogram(spark, folder).collect())
    assert [n for _, n in got] == counts.tolist()
