"""Streaming ingestion survives a restart without losing or doubling rows."""

import datetime

from trove.operators import bayes
from trove.operators.corpus import labelled_documents
from trove.plans.text_pipeline import fit_tfidf, plain_terms
from trove.streaming import messages as stream
from trove.streaming import spam_filter

SCHEMA = "msg_id bigint, source string, label string, text string, lang string, sent_at timestamp, ingested_at timestamp"


def rows(start, n):
    t0 = datetime.datetime(2024, 1, 1)
    out = []
    for i in range(start, start + n):
        lab = [" Ham", "spam", "SPAM ", "", None, "ham"][i % 6]
        out.append((i % 17, f"s{i % 3}", lab, f"text\t {i % 17}", "en", t0 + datetime.timedelta(days=i % 4),
                    t0 + datetime.timedelta(hours=i)))
    return out


def write_batch(spark, folder, name, data):
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_ingest_and_counts_resume_after_restart(spark, tmp_path):
    src = str(tmp_path / "src")
    write_batch(spark, src, "part1", rows(0, 30))
    base = str(tmp_path / "run")
    q = stream.ingest_corpus(spark, f"{src}/*", f"{base}/t", f"{base}/c", max_files_per_trigger=1)
    q.awaitTermination()
    c = stream.daily_counts(spark, f"{src}/*", f"{base}/d", f"{base}/dc", max_files_per_trigger=1)
    c.awaitTermination()
    write_batch(spark, src, "part2", rows(30, 40))
    stream.ingest_corpus(spark, f"{src}/*", f"{base}/t", f"{base}/c", max_files_per_trigger=1).awaitTermination()
    stream.daily_counts(spark, f"{src}/*", f"{base}/d", f"{base}/dc", max_files_per_trigger=1).awaitTermination()
    got = stream.read_corpus_table(spark, f"{base}/t")
    allrows = spark.createDataFrame(rows(0, 70), SCHEMA)
    expect = stream.corpus_rows(allrows).dropDuplicates(["msg_id"])
    assert got.count() == expect.count() == got.select("msg_id").distinct().count()
    assert sorted(r["msg_id"] for r in got.collect()) == sorted(r["msg_id"] for r in expect.collect())
    counts = {(r["day"], r["label"]): r["n"] for r in stream.read_daily_counts(spark, f"{base}/d").collect()}
    batch = {(r["day"], r["label"]): r["n"] for r in stream.count_rows(allrows).collect()}
    assert counts == batch


def test_late_counts_do_not_depend_on_batches(spark, tmp_path):
    data = [(i, *row[1:]) for i, row in enumerate(rows(0, 700))]
    expected = {}
    for msg_id, _, label, _, _, sent, arrived in data:
        label = (label or "").strip().lower()
        if label and arrived < sent.replace(hour=0) + datetime.timedelta(days=8):
            expected.setdefault((sent.date(), label), set()).add(msg_id)
    base, src = str(tmp_path / "run"), str(tmp_path / "src")
    for part in range(4):
        write_batch(spark, src, f"part{part}", data[part * 175:(part + 1) * 175] + data[part * 175:][:5])
        stream.late_counts(spark, f"{src}/*", f"{base}/t", f"{base}/c", max_files_per_trigger=1).awaitTermination()
    got = {(r.day, r.label): r.n for r in stream.read_late_counts(spark, f"{base}/t").collect()}
    assert got == {k: len(v) for k, v in expected.items()}


def test_saved_spam_model_scores_each_new_message_once(spark, tmp_path):
    # made-up messages
    t = datetime.datetime(2024, 1, 1)
    words = {"ham": "meet lunch today friend", "spam": "win prize money claim"}
    past = [(i, "s", " Spam" if i % 3 == 0 else "ham", " ".join(words["spam" if i % 3 == 0 else "ham"].split()[i % 2:]), "en", t, t) for i in range(40)]
    new = [(100, "s", None, "win money", "en", t, t), (101, "s", "spam", "lunch today the friend", "en", t, t), (102, "s", "ham", "unknown", "en", t, t),
           (103, "s", "ham", None, "en", t, t), (104, "s", "ham", "", "en", t, t)]
    model, src, base = (str(tmp_path / x) for x in ("model", "src", "run"))
    past = spark.createDataFrame(past, SCHEMA)
    spam_filter.save_model(past, ["the"], model)
    for part, data in enumerate([new[:2], new]):
        write_batch(spark, src, f"part{part}", data)
        messages = stream.message_stream(spark, f"{src}/*", 1)
        spam_filter.filter_stream(spark, messages, ["the"], model, f"{base}/t", f"{base}/c").awaitTermination()
    got = sorted(spark.read.parquet(f"{base}/t").collect())
    assert [(r.msg_id, r.pred_label) for r in got] == [(100, "spam"), (101, "ham"), (102, "ham"), (104, "ham")]
    assert all(abs(r.proba_ham + r.proba_spam - 1) < 1e-12 for r in got) and got[2].proba_ham == 0.5

    docs = labelled_documents(past)
    tf = fit_tfidf(plain_terms(docs, ["the"]), docs, "msg_id")
    table = bayes.fit_complement(tf.train, docs.select("msg_id", "label"), tf.vocab, "msg_id")
    plain = {r.msg_id: r.proba for r in bayes.predict(bayes.class_scores(table, tf.train, docs, "msg_id"), docs, "msg_id").collect()}
    for r in spam_filter.score_messages(spark, past, ["the"], model).collect():
        assert abs(r.proba_ham - plain[r.msg_id]["ham"]) < 1e-12
