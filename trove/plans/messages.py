"""Jobs over the ``messages`` table: cleaning, tokens, features, labels,
splits, counts and the Naive Bayes models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trove.functions.text import clean_text, normalize_text, regex_prefix_match
from trove.operators import bayes, corpus, features, metrics, sampling
from trove.operators.segment import segmenter
from trove.plans.text_pipeline import (
    fit_tfidf,
    labelled_messages,
    message_texts,
    plain_terms,
    stop_list,
    with_split,
)
from trove.session import cut_lineage, fresh_path, read_table, stored
from trove.sources.csv_io import read_corpus_csv, write_corpus_csv


# ---------------------------------------------------------------- text columns

def normalized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Storage form of every message: no BOM, NUL or line breaks, single spaces, stripped."""
    m = corpus.distinct_by_key(read_table(spark, folder, "messages").select("msg_id", "text"), "msg_id")
    return m.select("msg_id", normalize_text(F.col("text")).alias("text_norm"))


def cleaned_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Whitelist-cleaned text of every message with text."""
    return message_texts(spark, folder).select("msg_id", clean_text(F.col("text")).alias("text_clean"))


def token_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Word-mode and ASCII-mode tokens of every message with text."""
    t = F.col("text")
    return message_texts(spark, folder).select(
        "msg_id", features.tokens_word(t).alias("tokens_word"), features.tokens_ascii(t).alias("tokens_ascii")
    )


def chinese_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon segmentation of Chinese messages."""
    m = read_table(spark, folder, "messages").select("msg_id", "text", "lang").filter(
        (F.col("lang") == "cn") & F.col("text").isNotNull()
    )
    seg = segmenter(spark, read_table(spark, folder, "lexicon"))
    return corpus.distinct_by_key(m, "msg_id").select("msg_id", seg(F.col("text")).alias("tokens"))


def tokens_without_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens minus the stop list, order and repeats kept."""
    stops = stop_list(spark, folder)
    toks = features.stopword_filter(features.tokens_word(F.col("text")), stops)
    return message_texts(spark, folder).select("msg_id", toks.alias("tokens"))


def message_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Unigrams then bigrams of the stop-word-filtered tokens."""
    return plain_terms(message_texts(spark, folder), stop_list(spark, folder))


def message_vocabulary(spark: SparkSession, folder: str, min_df: int = 2, max_features: int = 20000) -> DataFrame:
    """Terms kept for features: ``df >= min_df``, then the largest totals."""
    docs = stored(message_terms(spark, folder).select(F.sort_array("terms").alias("terms")))
    return features.vocabulary(docs, "terms", min_df, max_features)


def message_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """L2-normalised TF-IDF of vocabulary terms for every message."""
    return fit_tfidf(message_terms(spark, folder), None, "msg_id").train


def message_hashed_tfidf(spark: SparkSession, folder: str, num_features: int = 20000, min_df: int = 2) -> DataFrame:
    """Hashed term frequencies times ``ln((N+1)/(df+1))`` (0 below min_df)."""
    docs = message_texts(spark, folder).select("msg_id", features.tokens_ascii(F.col("text")).alias("tokens"))
    tf = features.hashed_tf(docs, "msg_id", "tokens", num_features)
    n_docs = docs.agg(F.count("*").cast("double").alias("N"))
    idf = features.hashed_idf(tf, n_docs, min_df)
    return tf.join(F.broadcast(idf), "feature").select(
        "msg_id", F.col("feature").cast("int"), "tf", (F.col("tf") * F.col("idf")).alias("weight")
    )


def chi2_terms(spark: SparkSession, folder: str, k: int = 15000) -> DataFrame:
    """Top-k vocabulary terms by chi-square against the ham/spam label."""
    docs = labelled_messages(spark, folder)
    terms = plain_terms(docs, stop_list(spark, folder))
    tf = fit_tfidf(terms, docs.select("msg_id", "label"), "msg_id")
    return features.chi2_scores(tf.train, docs, "msg_id", k)


# ---------------------------------------------------------------- corpus jobs

def prefix_matches(spark: SparkSession, folder: str, pattern: str = "[A-Z][a-z]*") -> DataFrame:
    """Whether each message starts with ``pattern`` and the matched prefix."""
    matched, prefix = regex_prefix_match(F.col("text"), pattern)
    return message_texts(spark, folder).select("msg_id", matched.alias("matched"), prefix.alias("prefix"))


def first_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """One message per (label, text), the earliest ingested; with the number of copies."""
    acc = corpus.accepted_messages(read_table(spark, folder, "messages"), extra=("ingested_at",))
    kept = corpus.dedup_keep_first(acc.select("label", "text", "ingested_at", "msg_id"),
                                   keys=("label", "text"), order=("ingested_at", "msg_id"))
    return kept.select("msg_id", "label", "text", "copies")


def class_counts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per (source, label), source totals and a grand total."""
    acc = corpus.accepted_messages(read_table(spark, folder, "messages"), extra=("source",))
    return corpus.class_counts(acc, by=("source",)).select("source", "label", F.col("n").cast("bigint"))


def label_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Integer label codes by descending frequency, ties by label."""
    return corpus.label_codes(corpus.accepted_messages(read_table(spark, folder, "messages")))


def length_histogram(spark: SparkSession, folder: str, width: float = 2.0) -> DataFrame:
    """Equal-width histogram of text lengths (code points) over the observed range."""
    from trove.operators.matrix import histogram

    vals = message_texts(spark, folder).select(F.char_length("text").cast("double").alias("v"))
    return histogram(vals, "v", width)


def csv_roundtrip(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Complete messages written to CSV and read back with a declared schema."""
    m = read_table(spark, folder, "messages")
    kept = corpus.drop_incomplete(m.select("msg_id", "label", "text"))
    path = out_path or fresh_path(spark, "messages-csv")
    write_corpus_csv(kept, path)
    return read_corpus_csv(spark, path, "msg_id bigint, label string, text string")


# ---------------------------------------------------------------- splits

def random_splits(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    m = corpus.distinct_by_key(read_table(spark, folder, "messages").select("msg_id"), "msg_id")
    return sampling.random_split(m, "msg_id", test_size, seed)


def stratified_splits(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    docs = labelled_messages(spark, folder).select("msg_id", "label")
    return sampling.stratified_split(docs, "msg_id", "label", test_size, seed).select("msg_id", "label", "split")


def fold_assignments(spark: SparkSession, folder: str, n: int = 5, seed: int = 42) -> DataFrame:
    docs = labelled_messages(spark, folder).select("msg_id", "label")
    plain = sampling.kfold_assign(docs, "msg_id", n, seed)
    return sampling.kfold_assign(plain, "msg_id", n, seed, label_col="label", out_col="fold_stratified").select(
        "msg_id", "label", "fold", "fold_stratified"
    )


# ---------------------------------------------------------------- models

def _train_test_tfidf(spark: SparkSession, folder: str):
    docs = labelled_messages(spark, folder)
    # read three times
    ids = stored(docs.select("msg_id", "label"))
    split = cut_lineage(sampling.stratified_split(ids, "msg_id", "label", 0.2, 42))
    terms = plain_terms(with_split(docs, split), stop_list(spark, folder), keep=("label", "learned"))
    train = split.filter(F.col("split") == "train").select("msg_id", "label")
    test = split.filter(F.col("split") == "test").select("msg_id", "label")
    return fit_tfidf(terms, None, "msg_id"), train, test


def multinomial_model(spark: SparkSession, folder: str, alpha: float = 0.5) -> DataFrame:
    tf, train, _ = _train_test_tfidf(spark, folder)
    return bayes.fit_multinomial(tf.train, train, tf.vocab, "msg_id", alpha)


def complement_model(spark: SparkSession, folder: str, alpha: float = 0.5) -> DataFrame:
    tf, train, _ = _train_test_tfidf(spark, folder)
    return bayes.fit_complement(tf.train, train, tf.vocab, "msg_id", alpha, norm=True)


def bernoulli_model(spark: SparkSession, folder: str, alpha: float = 0.5) -> DataFrame:
    tf, train, _ = _train_test_tfidf(spark, folder)
    return bayes.fit_bernoulli(tf.train, train, tf.vocab, "msg_id", alpha)


def complement_predictions(spark: SparkSession, folder: str, alpha: float = 0.5) -> DataFrame:
    """Test messages scored by the normalised complement model."""
    tf, train, test = _train_test_tfidf(spark, folder)
    model = bayes.fit_complement(tf.train, train, tf.vocab, "msg_id", alpha, norm=True)
    pred = bayes.predict(bayes.class_scores(model, tf.test, test, "msg_id"), test, "msg_id")
    return pred.select(
        "msg_id", "label", "pred_label",
        F.coalesce(F.col("proba")["ham"], F.lit(0.0)).alias("proba_ham"),
        F.coalesce(F.col("proba")["spam"], F.lit(0.0)).alias("proba_spam"),
    )


# ---------------------------------------------------------------- metrics on keyword predictions

STAND_IN_WORDS = ("call", "visit", "reply", "claim")


def keyword_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """A rule predictor used to exercise the metrics: spam when the text
    mentions any of :data:`STAND_IN_WORDS`."""
    docs = labelled_messages(spark, folder, extra=("source",))
    low = F.lower("text")
    hit = F.lit(False)
    for w in STAND_IN_WORDS:
        hit = hit | low.contains(w)
    return docs.select("msg_id", "source", "label", F.when(hit, "spam").otherwise("ham").alias("pred_label"))


def keyword_confusion(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_counts(keyword_predictions(spark, folder), dense=True)


def keyword_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.classification_report(keyword_predictions(spark, folder))


def keyword_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = metrics.summary_with_overall(keyword_predictions(spark, folder), "source")
    return s.select("source", "n", "accuracy", "f1_weighted", "f1_macro")


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB)

# Python's white space, for trimming labels in SQL
_PY_WS_CHARS = "||".join(
    f"chr({c})" for c in [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
)
LABEL_SQL = f"lower(trim(label, {_PY_WS_CHARS}))"
_H_SQL = "('0x' || substr(md5('42:' || CAST(msg_id AS VARCHAR)), 1, 8))::BIGINT"

_ACCEPTED_SQL = f"""
SELECT DISTINCT msg_id, source, {LABEL_SQL} AS label, text
FROM messages WHERE text IS NOT NULL AND label IS NOT NULL AND {LABEL_SQL} <> ''
"""
_DOCS_SQL = f"""
SELECT DISTINCT msg_id, source, {LABEL_SQL} AS label, text
FROM messages WHERE text IS NOT NULL AND {LABEL_SQL} IN ('ham', 'spam')
"""

CLASS_COUNTS_BY_SOURCE_SQL = f"""
WITH a AS ({_ACCEPTED_SQL})
SELECT source, label, count(*) AS n FROM a GROUP BY ROLLUP (source, label)
"""

LABEL_CODES_SQL = f"""
WITH a AS ({_ACCEPTED_SQL}), c AS (SELECT label, count(*) AS n FROM a GROUP BY label)
SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS INTEGER) AS code FROM c
"""

RANDOM_SPLITS_SQL = f"""
SELECT DISTINCT msg_id, CASE WHEN {_H_SQL} < 0.2 * 4294967296 THEN 'test' ELSE 'train' END AS split FROM messages
"""

STRATIFIED_SPLITS_SQL = f"""
WITH d AS ({_DOCS_SQL}),
n AS (SELECT label, count(*) AS nc, sum(count(*)) OVER () AS nn FROM d GROUP BY label),
t AS (SELECT *, CAST(ceil(0.2 * nn) AS BIGINT) AS tt FROM n),
q AS (SELECT label, (tt * nc) // nn AS q0, (tt * nc) % nn AS rem, tt FROM t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS er, tt - sum(q0) OVER () AS left_ FROM q),
quota AS (SELECT label, q0 + CASE WHEN er <= left_ THEN 1 ELSE 0 END AS qc FROM r),
ranked AS (SELECT msg_id, label, row_number() OVER (PARTITION BY label ORDER BY {_H_SQL}, msg_id) - 1 AS rk FROM d)
SELECT msg_id, ranked.label, CASE WHEN rk < qc THEN 'test' ELSE 'train' END AS split
FROM ranked JOIN quota USING (label)
"""

FOLD_ASSIGNMENTS_SQL = f"""
WITH d AS ({_DOCS_SQL})
SELECT msg_id, label,
  CAST((row_number() OVER (ORDER BY {_H_SQL}, msg_id) - 1) % 5 AS INTEGER) AS fold,
  CAST((row_number() OVER (PARTITION BY label ORDER BY {_H_SQL}, msg_id) - 1) % 5 AS INTEGER) AS fold_stratified
FROM d
"""

FIRST_ARRIVALS_SQL = f"""
WITH a AS (SELECT DISTINCT msg_id, {LABEL_SQL} AS label, text, ingested_at FROM messages
           WHERE text IS NOT NULL AND label IS NOT NULL AND {LABEL_SQL} <> '')
SELECT arg_min(msg_id, (ingested_at, msg_id)) AS msg_id, label, text, count(*) AS copies
FROM a GROUP BY label, text
"""

_KEYWORD_SQL = f"""
SELECT msg_id, source, label,
  CASE WHEN contains(lower(text), 'call') OR contains(lower(text), 'visit') OR contains(lower(text), 'reply')
            OR contains(lower(text), 'claim') THEN 'spam' ELSE 'ham' END AS pred_label
FROM ({_DOCS_SQL})
"""

KEYWORD_CONFUSION_SQL = f"""
WITH p AS ({_KEYWORD_SQL}),
l AS (SELECT label AS x FROM p UNION SELECT pred_label FROM p),
c AS (SELECT label, pred_label, count(*) AS n FROM p GROUP BY ALL)
SELECT a.x AS label, b.x AS pred_label, coalesce(c.n, 0) AS n
FROM l a CROSS JOIN l b LEFT JOIN c ON c.label = a.x AND c.pred_label = b.x
"""

PREFIX_MATCHES_SQL = """
WITH t AS (SELECT DISTINCT msg_id, text FROM messages WHERE text IS NOT NULL)
SELECT msg_id, regexp_matches(text, '^[A-Z][a-z]*') AS matched,
       CASE WHEN regexp_matches(text, '^[A-Z][a-z]*') THEN regexp_extract(text, '^([A-Z][a-z]*)', 1) END AS prefix
FROM t
"""

KEYWORD_SUMMARY_SQL = f"""
WITH p AS ({_KEYWORD_SQL}),
g AS (SELECT source, label, pred_label FROM p UNION ALL SELECT NULL AS source, label, pred_label FROM p),
sides AS (
  SELECT source, label AS cls, CASE WHEN label = pred_label THEN 1 ELSE 0 END AS tp, 1 AS nt, 0 AS np FROM g
  UNION ALL SELECT source, pred_label AS cls, 0, 0, 1 FROM g),
c AS (SELECT source, cls, sum(tp) AS tp, sum(nt) AS nt, sum(np) AS np FROM sides GROUP BY source, cls),
f AS (SELECT *, CASE WHEN tp > 0 THEN 2.0 * tp / (nt + np) ELSE 0.0 END AS f1 FROM c)
SELECT source, sum(nt) AS n, sum(tp) / sum(nt) AS accuracy, sum(f1 * nt) / sum(nt) AS f1_weighted, avg(f1) AS f1_macro
FROM f GROUP BY source
"""

KEYWORD_REPORT_SQL = f"""
WITH p AS ({_KEYWORD_SQL}),
sides AS (
  SELECT label AS cls, CASE WHEN label = pred_label THEN 1 ELSE 0 END AS tp, 1 AS nt, 0 AS np FROM p
  UNION ALL SELECT pred_label AS cls, 0, 0, 1 FROM p),
c AS (SELECT cls, sum(tp) AS tp, sum(nt) AS nt, sum(np) AS np FROM sides GROUP BY cls),
f AS (SELECT cls, nt,
        CASE WHEN np > 0 THEN tp / np ELSE 0.0 END AS precision,
        CASE WHEN nt > 0 THEN tp / nt ELSE 0.0 END AS recall,
        CASE WHEN tp > 0 THEN 2.0 * tp / (nt + np) ELSE 0.0 END AS f1 FROM c)
SELECT cls AS row, precision, recall, f1, nt AS support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(nt) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * nt) / sum(nt), sum(recall * nt) / sum(nt), sum(f1 * nt) / sum(nt), sum(nt) FROM f
"""

LENGTH_HISTOGRAM_SQL = """
WITH v AS (SELECT DISTINCT msg_id, length(text) AS v FROM messages WHERE text IS NOT NULL),
s AS (SELECT min(v) AS mn, max(v) AS mx, greatest(floor((max(v) - min(v)) / 2), 1)::INTEGER AS bins FROM v),
w AS (SELECT mn, mx, bins, (mx - mn) / bins AS w FROM s),
b AS (SELECT least(CASE WHEN w > 0 THEN floor((v - mn) / w) ELSE 0 END, bins - 1)::INTEGER AS bin FROM v, w),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
g AS (SELECT unnest(range(bins)) AS bin, mn, w FROM w)
SELECT g.bin::INTEGER AS bin, mn + g.bin * w AS lo, mn + (g.bin + 1) * w AS hi, coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON c.bin = g.bin
"""
