"""Spam filter: a model is fitted on past messages and saved, and scores new ones as a stream."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trove.operators import bayes, corpus
from trove.plans.text_pipeline import fit_tfidf, plain_terms
from trove.session import cut_lineage

CLASSES = ["ham", "spam"]


def save_model(past: DataFrame, stops: list[str], path: str, alpha: float = 0.5, max_features: int = 20000) -> None:
    """Fit a normalised complement Naive Bayes model on labelled messages and write it as a table.

    The table has a row per term and class: ``term, idf, label, weight, bias``.
    """
    docs = cut_lineage(corpus.labelled_documents(past, keep=("text",)))
    tf = fit_tfidf(plain_terms(docs, stops), docs, "msg_id", max_features=max_features)
    vocab = cut_lineage(tf.vocab)
    model = bayes.fit_complement(tf.train, docs.select("msg_id", "label"), vocab, "msg_id", alpha)
    # the vocabulary is bounded by max_features
    model.join(F.broadcast(vocab.select("term", "idf")), "term").write.parquet(path)


def score_messages(spark: SparkSession, messages: DataFrame, stops: list[str], model_path: str) -> DataFrame:
    """``msg_id, pred_label, proba_ham, proba_spam`` of messages with text, by a saved model.

    Works on streams and tables alike, since every row is scored on its own: the
    saved model is bounded by its ``max_features`` and goes to the tasks whole.
    Equal scores mean ``ham``; a text without known terms scores the bias alone.
    """
    saved = spark.read.parquet(model_path).toPandas()
    weights = saved.pivot(index="term", columns="label", values="weight")
    if set(weights.columns) != set(CLASSES):
        raise ValueError("the model must be fitted on both ham and spam messages")
    idf = saved.drop_duplicates("term").set_index("term")["idf"].reindex(weights.index).to_numpy()
    bias = saved.drop_duplicates("label").set_index("label")["bias"]

    @F.pandas_udf("ham double, spam double")
    def class_scores(terms: pd.Series) -> pd.DataFrame:
        owner = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        code = weights.index.get_indexer(np.concatenate([np.array([], dtype=object), *terms]))
        known, count = np.unique((owner * len(idf) + code)[code >= 0], return_counts=True)
        owner, code = np.divmod(known, len(idf))
        raw = count * idf[code]
        norm = np.sqrt(np.bincount(owner, raw * raw, len(terms)))
        norm[norm == 0] = 1
        return pd.DataFrame({c: bias[c] + np.bincount(owner, raw * weights[c].to_numpy()[code], len(terms)) / norm for c in CLASSES})

    scored = plain_terms(messages.where("text is not null"), stops).select("msg_id", class_scores("terms").alias("score"))
    ham, spam = F.col("score.ham"), F.col("score.spam")
    return scored.select(
        "msg_id", F.when(F.round(ham, 12) >= F.round(spam, 12), "ham").otherwise("spam").alias("pred_label"),
        (1 / (1 + F.exp(spam - ham))).alias("proba_ham"), (1 / (1 + F.exp(ham - spam))).alias("proba_spam"))


def filter_stream(spark: SparkSession, messages: DataFrame, stops: list[str], model_path: str, table_path: str, checkpoint: str):
    """Start (or resume) scoring a stream of messages; returns the StreamingQuery.

    Re-deliveries are dropped by ``msg_id``, and the file sink commits each
    micro-batch once, so every message is written exactly once.
    """
    scored = score_messages(spark, messages.select("msg_id", "text").where("text is not null").dropDuplicates(["msg_id"]), stops, model_path)
    return (scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start(table_path))
