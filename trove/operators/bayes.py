"""Naive Bayes models as tables and their scoring.

Models are ``(*keys, label, term, weight, bias)`` tables over the full class x
vocabulary grid (terms a class never uses included).  ``keys`` are extra
grouping columns (a cross-validation fold, a smoothing value) so many models
are fitted in one plan.  The grid is bounded by ``classes x max_features`` per
key, which is what lets scoring broadcast the model.

Formulas (McCallum and Nigam 1998; Rennie et al. 2003), with ``F[c,t]`` the
summed feature value of term t in class c and ``V`` the vocabulary size:

* multinomial: ``ln((F + a) / (sum_t F + a V))``, bias ``ln(N_c / N)``
* complement: ``G = a + sum_{c' != c} F[c',t]``, ``L = ln(G / sum_t G)``,
  weight ``L / sum_t L`` (normalised) or ``-L``; bias 0
* Bernoulli: ``p = (n[c,t] + a) / (N_c + 2a)``, weight ``ln p - ln(1-p)``,
  bias ``ln(N_c / N) + sum_t ln(1-p)``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _join_keys(left: DataFrame, right: DataFrame, keys, broadcast_right: bool = True) -> DataFrame:
    r = F.broadcast(right) if broadcast_right else right
    return left.join(r, list(keys)) if keys else left.crossJoin(r)


def class_sizes(doc_labels: DataFrame, keys=()) -> DataFrame:
    """``(*keys, label, Nc, N)``; one row per key and class."""
    keys = list(keys)
    n = doc_labels.groupBy(*keys, "label").agg(F.count("*").alias("Nc"))
    return n.withColumn("N", F.sum("Nc").over(Window.partitionBy(*keys)))


def _grid(vocab: DataFrame, sizes: DataFrame, keys) -> DataFrame:
    # every vocabulary term with every class of the same key: the dense part of the model
    return _join_keys(vocab, sizes, keys)


def _class_term(weights: DataFrame, doc_labels: DataFrame, id_col: str, value, keys) -> DataFrame:
    keys = list(keys)
    # weights that carry their document's label need no join
    labelled = weights if "label" in weights.columns else weights.join(doc_labels.select(*keys, id_col, "label"), [*keys, id_col])
    return labelled.groupBy(*keys, "label", "term").agg(F.sum(value).alias("F"))


def _filled_grid(weights, doc_labels, vocab, id_col, keys, value=None):
    # keys present in the documents (a fold) index the statistics; keys only in
    # the vocabulary (a smoothing value) just replicate the grid
    data_keys = [k for k in keys if k in doc_labels.columns]
    sizes = class_sizes(doc_labels, data_keys)
    ft = _class_term(weights, doc_labels, id_col, F.col("weight") if value is None else value, data_keys)
    g = _grid(vocab.select(*keys, "term"), sizes, data_keys).join(ft, [*data_keys, "label", "term"], "left")
    return g.withColumn("F", F.coalesce("F", F.lit(0.0)))


def _alpha(alpha):
    return F.col("alpha") if alpha is None else F.lit(float(alpha))


def fit_multinomial(weights: DataFrame, doc_labels: DataFrame, vocab: DataFrame, id_col: str,
                    alpha: float | None = 0.5, prior: str = "empirical", keys=()) -> DataFrame:
    """Multinomial NB.  ``prior='smoothed'`` gives ``ln((N_c + a) / (N + a C))``.
    ``alpha=None`` reads the smoothing value from an ``alpha`` key column."""
    return multinomial_model(_filled_grid(weights, doc_labels, vocab, id_col, keys), alpha, prior, keys)


def multinomial_model(g: DataFrame, alpha: float | None = 0.5, prior: str = "empirical", keys=()) -> DataFrame:
    """Multinomial NB from the statistics ``(*keys, label, term, F, Nc, N)`` of every class and term."""
    keys = list(keys)
    a = _alpha(alpha)
    wc = Window.partitionBy(*keys, "label")
    denom = F.sum("F").over(wc) + a * F.count("*").over(wc)
    if prior == "smoothed":
        n_classes = F.size(F.collect_set("label").over(Window.partitionBy(*keys)))
        bias = F.log((F.col("Nc") + a) / (F.col("N") + a * n_classes))
    else:
        bias = F.log(F.col("Nc") / F.col("N"))
    return g.select(*keys, "label", "term", F.log((F.col("F") + a) / denom).alias("weight"), bias.alias("bias"))


def fit_complement(weights: DataFrame, doc_labels: DataFrame, vocab: DataFrame, id_col: str,
                   alpha: float | None = 0.5, norm: bool = True, keys=()) -> DataFrame:
    """Complement NB, normalised (``L / sum L``) or not (``-L``); bias 0."""
    return complement_model(_filled_grid(weights, doc_labels, vocab, id_col, keys), alpha, norm, keys)


def complement_model(g: DataFrame, alpha: float | None = 0.5, norm: bool = True, keys=()) -> DataFrame:
    """Complement NB from the statistics ``(*keys, label, term, F)`` of every class and term."""
    keys = list(keys)
    a = _alpha(alpha)
    g = g.withColumn("G", a + F.sum("F").over(Window.partitionBy(*keys, "term")) - F.col("F"))
    wc = Window.partitionBy(*keys, "label")
    g = g.withColumn("L", F.log(F.col("G") / F.sum("G").over(wc)))
    weight = F.col("L") / F.sum("L").over(wc) if norm else -F.col("L")
    return g.select(*keys, "label", "term", weight.alias("weight"), F.lit(0.0).alias("bias"))


def fit_bernoulli(weights: DataFrame, doc_labels: DataFrame, vocab: DataFrame, id_col: str,
                  alpha: float | None = 0.5, keys=()) -> DataFrame:
    """Bernoulli NB on presence (feature value > 0)."""
    present = weights.filter(F.col("weight") > 0)
    return bernoulli_model(_filled_grid(present, doc_labels, vocab, id_col, keys, value=F.lit(1.0)), alpha, keys)


def bernoulli_model(g: DataFrame, alpha: float | None = 0.5, keys=()) -> DataFrame:
    """Bernoulli NB from ``(*keys, label, term, F, Nc, N)``, ``F`` being the documents of a class that hold a term."""
    keys = list(keys)
    a = _alpha(alpha)
    g = g.withColumn("p", (F.col("F") + a) / (F.col("Nc") + 2 * a))
    bias = F.log(F.col("Nc") / F.col("N")) + F.sum(F.log(1 - F.col("p"))).over(Window.partitionBy(*keys, "label"))
    return g.select(*keys, "label", "term", (F.log("p") - F.log(1 - F.col("p"))).alias("weight"), bias.alias("bias"))


def class_scores(model: DataFrame, weights: DataFrame, docs: DataFrame, id_col: str,
                 binary: bool = False, keys=(), model_keys=()) -> DataFrame:
    """``(*keys, *model_keys, id, label, score)`` for every document and class:
    ``bias + sum_t x * weight`` (x = 1 for present terms when ``binary``).  A
    document without known terms scores its bias.  ``keys`` are shared by
    documents and model (a fold); ``model_keys`` only index models (alpha)."""
    keys, model_keys = list(keys), list(model_keys)
    x = F.when(F.col("weight") > 0, F.lit(1.0)).otherwise(F.lit(0.0)) if binary else F.col("weight")
    # the model is bounded by keys x classes x max_features rows
    m = model.select(*keys, *model_keys, "term", "label", F.col("weight").alias("w"))
    contrib = (
        weights.select(*keys, id_col, "term", x.alias("x"))
        .join(F.broadcast(m), [*keys, "term"])
        .groupBy(*keys, *model_keys, id_col, "label")
        .agg(F.sum(F.col("x") * F.col("w")).alias("s"))
    )
    bias = model.select(*keys, *model_keys, "label", "bias").distinct()
    base = _join_keys(docs.select(*keys, id_col), bias, keys)
    return base.join(contrib, [*keys, *model_keys, id_col, "label"], "left").select(
        *keys, *model_keys, id_col, "label", (F.col("bias") + F.coalesce("s", F.lit(0.0))).alias("score")
    )


def predict(scores: DataFrame, docs: DataFrame, id_col: str, decimals: int = 12, keys=(),
            model_keys=()) -> DataFrame:
    """``(*keys, *model_keys, id, label, pred_label, proba map)``: highest score
    wins after rounding to ``decimals`` places, ties to the smallest label;
    probabilities are the softmax of the scores."""
    keys, model_keys = list(keys), list(model_keys)
    group = [*keys, *model_keys, id_col]
    w = Window.partitionBy(*group)
    s = scores.withColumn("__m", F.max("score").over(w))
    s = s.withColumn("__e", F.exp(F.col("score") - F.col("__m")))
    s = s.withColumn("__p", F.col("__e") / F.sum("__e").over(w))
    best = F.min(F.struct((-F.round("score", decimals)).alias("k"), F.col("label").alias("l")))
    agg = s.groupBy(*group).agg(
        best.getField("l").alias("pred_label"),
        F.map_from_entries(F.collect_list(F.struct("label", "__p"))).alias("proba"),
    )
    return docs.select(*keys, id_col, "label").join(agg, [*keys, id_col])
