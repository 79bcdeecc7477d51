"""Text features: tokens, stop words, n-grams, vocabulary, TF-IDF, hashed
TF-IDF and chi-square selection.

Documents are rows ``(id, ...)``; term statistics are long tables
``(id, term, ...)`` of non-zeros.  Per-document steps are aggregates keyed by
the document id, so once the corpus is hash-partitioned by id (deduplication
does that) they run without a further shuffle.  Corpus-wide statistics
(document frequency, vocabulary, IDF) are small per-term aggregates; the
vocabulary is bounded by ``max_features`` and is broadcast on that bound.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trove.functions.text import collapse_ws
from trove.session import cut_lineage

# Runs of two or more word characters: letters, numbers and underscore; a combining mark ends a run.
WORD_TOKEN = r"[\p{L}\p{N}_]{2,}"
# Pieces of ASCII letters, digits and underscore.
ASCII_TOKEN = r"[A-Za-z0-9_]+"
# Terms are first counted by hash, in so many buckets however many terms there are.
TERM_BUCKETS = 1 << 20


def tokens_word(text: Column) -> Column:
    """Lower-cased maximal runs of two or more word characters, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_TOKEN), 0)


def tokens_ascii(text: Column) -> Column:
    """White space collapsed, lower-cased, split at every non-[A-Za-z0-9_] run."""
    return F.regexp_extract_all(F.lower(collapse_ws(text)), F.lit(ASCII_TOKEN), 0)


def stopword_filter(tokens: Column, words: list[str]) -> Column:
    """Tokens minus exact matches of ``words``, order and repeats kept.

    The words become one set that is looked up by hash, however long the list.
    """
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(*sorted(set(words))))


def stopword_list(stop_words: DataFrame) -> list[str]:
    """Collect a cleaned stop list: distinct words of a language, so it does not grow with the corpus."""
    return [r["word"] for r in stop_words.select("word").distinct().collect()]


def ngrams(tokens: Column, lo: int = 1, hi: int = 2) -> Column:
    """All n-grams for n in [lo, hi]: every unigram in order, then every bigram, ...
    joined by one space.  Short documents yield no n-gram of a larger n.

    Built with ``zip_with`` over shifted slices, so no lambda refers back to
    ``tokens``: if the optimizer inlines the token expression, it is still
    evaluated a fixed number of times per row, not once per element.
    """
    parts = []
    size = F.size(tokens)
    for n in range(lo, hi + 1):
        if n == 1:
            parts.append(tokens)
            continue
        width = size - (n - 1)
        acc = F.slice(tokens, 1, width)
        for k in range(1, n):
            acc = F.zip_with(acc, F.slice(tokens, k + 1, width), lambda a, b: F.concat(a, F.lit(" "), b))
        parts.append(F.when(size >= n, acc).otherwise(F.array().cast("array<string>")))
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def term_counts(docs: DataFrame, id_col: str, terms_col: str) -> DataFrame:
    """``(id, term, c)``: occurrences of each term in each document."""
    return (
        # explode_outer + null filter: plain explode makes Spark infer a
        # size() > 0 filter that it may push below (and re-evaluate) the
        # expression producing the terms
        docs.select(id_col, F.explode_outer(terms_col).alias("term"))
        .filter(F.col("term").isNotNull())
        .groupBy(id_col, "term")
        .agg(F.count("*").alias("c"))
    )


def _bucket() -> Column:
    return F.pmod(F.xxhash64("term"), F.lit(TERM_BUCKETS)).cast("int")


def term_statistics(docs: DataFrame, terms_col: str, keys=(), buckets: DataFrame | None = None, copies: str | None = None) -> DataFrame:
    """``(*keys, term, df, total)``: how many documents hold a term, and how often.

    ``terms_col`` holds each document's terms in sorted order, so that the first of
    equal terms counts the document and only terms are grouped, not pairs of
    document and term.  ``buckets`` leaves out the terms of all others.  ``copies`` names
    a column that tells how many equal documents a row stands for.
    """
    marked = F.transform(terms_col, lambda t, i: F.struct(t.alias("term"), (~F.get(F.col(terms_col), i - 1).eqNullSafe(t)).alias("first")))
    single = docs.select(*keys, *([F.col(copies).alias("n")] if copies else []), F.inline(marked))
    if buckets is not None:
        single = single.withColumn("bucket", _bucket()).join(F.broadcast(buckets), "bucket", "left_semi")
    counted = (F.sum(F.when(F.col("first"), F.col("n")).otherwise(0)), F.sum("n")) if copies else (F.count_if("first"), F.count("*"))
    return single.groupBy(*keys, "term").agg(counted[0].alias("df"), counted[1].alias("total"))


def promising_buckets(docs: DataFrame, terms_col: str, max_features: int, least_total: Callable[[DataFrame], int],
                      copies: str | None = None) -> DataFrame | None:
    """``bucket``: where the ``max_features`` most frequent terms lie; None if that may be anywhere.

    Most terms of a large corpus are rare and never reach a vocabulary.  All occurrences
    are counted by bucket, so no task and no shuffle holds every term.  ``least_total``
    gets the fullest buckets and returns how often the last of the ``max_features`` best
    terms in them occurs, or 0 if there are fewer.  A bucket with less in all holds none
    of the terms wanted.
    """
    single = docs.select((F.col(copies) if copies else F.lit(1)).alias("n"), F.explode(terms_col).alias("term"))
    loads = single.groupBy(_bucket().alias("bucket")).agg(F.sum("n").alias("load"))
    loads = cut_lineage(loads)
    least = least_total(loads.orderBy(F.desc("load")).limit(2 * max_features).select("bucket"))
    return loads.where(F.col("load") >= least).select("bucket") if least else None


def vocabulary(docs: DataFrame, terms_col: str, min_df: int = 2, max_features: int | None = 20000, copies: str | None = None) -> DataFrame:
    """The vocabulary, as :func:`build_vocabulary` returns it, of documents with sorted terms, which are read three times."""
    def least_total(buckets: DataFrame) -> int:
        best = top_terms(term_statistics(docs, terms_col, buckets=buckets, copies=copies), min_df, max_features)
        found = best.agg(F.count("*").alias("n"), F.min("total").alias("least")).head()
        return found.least if found.n == max_features else 0

    buckets = promising_buckets(docs, terms_col, int(max_features), least_total, copies) if max_features else None
    return top_terms(term_statistics(docs, terms_col, buckets=buckets, copies=copies), min_df, max_features)


def build_vocabulary(counts: DataFrame, min_df: int = 2, max_features: int | None = 20000, keys=(),
                     copies: str | None = None) -> DataFrame:
    """``(*keys, term, df, total, rank)``: terms with ``df >= min_df``, then the
    ``max_features`` largest totals, ties by term.

    Without keys the top-k plans as a bounded ``TakeOrderedAndProject``; with
    keys (one vocabulary per fold) it is a per-key rank.  ``copies`` names a column
    that tells how many equal documents a row stands for.
    """
    keys = list(keys)
    n = F.col(copies) if copies else F.lit(1)
    return top_terms(counts.groupBy(*keys, "term").agg(F.sum(n).alias("df"), F.sum(F.col("c") * n).alias("total")), min_df, max_features, keys)


def top_terms(stats: DataFrame, min_df: int = 2, max_features: int | None = 20000, keys=()) -> DataFrame:
    """The vocabulary, as :func:`build_vocabulary` returns it, from the statistics ``(*keys, term, df, total)``."""
    keys = list(keys)
    stats = stats.where(F.col("df") >= min_df)
    order = [F.col("total").desc(), F.col("term").asc()]
    if not keys:
        ordered = stats.orderBy(*order)
        if max_features:
            ordered = ordered.limit(int(max_features))
        # the ranked set is bounded by max_features, so one ordered partition is fine
        ranked = ordered.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    else:
        if max_features:
            # salted first phase: no task ranks all terms of one key
            from trove.operators.ordering import top_n_per_group

            stats = top_n_per_group(stats, keys, order, int(max_features))
        ranked = stats.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.select(*keys, "term", F.col("df").cast("bigint"), F.col("total").cast("bigint"),
                         F.col("rank").cast("int"))


def with_idf(vocab: DataFrame, n_docs: DataFrame, keys=()) -> DataFrame:
    """Adds smoothed ``idf = ln((1 + N) / (1 + df)) + 1``; ``n_docs`` has ``(*keys, N)``."""
    keys = list(keys)
    joined = vocab.join(F.broadcast(n_docs), keys) if keys else vocab.crossJoin(F.broadcast(n_docs))
    return joined.withColumn("idf", F.log((F.lit(1.0) + F.col("N")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))


def tfidf(counts: DataFrame, vocab_idf: DataFrame, id_col: str, keys=()) -> DataFrame:
    """``(*keys, id, term, weight)``: ``c * idf`` L2-normalised over each
    document's vocabulary terms; unseen terms are ignored and a document with
    none has no rows.

    ``vocab_idf`` is bounded by ``max_features`` (per key) and broadcast; the
    per-document norm is a window over the id, which reuses the id
    partitioning of ``counts``.
    """
    keys = list(keys)
    raw = counts.join(F.broadcast(vocab_idf.select(*keys, "term", "idf")), [*keys, "term"]).select(
        *keys, id_col, "term", (F.col("c") * F.col("idf")).alias("raw")
    )
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(*keys, id_col)))
    return raw.select(*keys, id_col, "term", (F.col("raw") / norm).alias("weight"))


def count_vectors(docs: DataFrame, terms_col: str, vocabulary: list[str]) -> DataFrame:
    """Replace ``terms_col`` by ``counts``, a vector with a place for each term of the vocabulary."""
    from pyspark.ml.feature import CountVectorizerModel

    # a model needs one term at least; no document holds an empty one
    model = CountVectorizerModel.from_vocabulary(vocabulary or [""], terms_col, "counts")
    return model.transform(docs).drop(terms_col)


def tfidf_vectors(docs: DataFrame, terms_col: str, vocabulary: list[str], idf: list[float]) -> DataFrame:
    """Replace ``terms_col`` by ``weights``, the non-zeros ``(indices, values)`` of what :func:`tfidf` computes.

    A document stays one row, so nothing is shuffled.
    """
    from pyspark.ml.feature import ElementwiseProduct, Normalizer
    from pyspark.ml.linalg import Vectors

    raw = ElementwiseProduct(scalingVec=Vectors.dense(idf or [0.0]), inputCol="counts", outputCol="raw").transform(count_vectors(docs, terms_col, vocabulary))
    weighted = Normalizer(p=2.0, inputCol="raw", outputCol="weights").transform(raw).drop("counts", "raw")
    return weighted.withColumn("weights", F.unwrap_udt("weights")).withColumn("weights", F.struct("weights.indices", "weights.values"))


def hashed_tf(docs: DataFrame, id_col: str, tokens_col: str, num_features: int = 20000) -> DataFrame:
    """``(id, feature, tf)`` of documents with unique ids, by Spark ML's ``HashingTF``."""
    from pyspark.ml.feature import HashingTF

    tokens = docs.select(id_col, F.coalesce(F.col(tokens_col), F.array().cast("array<string>")).alias("tokens"))
    vector = F.unwrap_udt("vector")
    return HashingTF(numFeatures=num_features, inputCol="tokens", outputCol="vector").transform(tokens).select(
        id_col, F.explode(F.map_from_arrays(vector["indices"], vector["values"])).alias("feature", "tf"))


def hashed_idf(tf: DataFrame, n_docs: DataFrame, min_df: int = 2) -> DataFrame:
    """``(feature, idf)``: ``ln((N + 1) / (df + 1))``, 0 below ``min_df``."""
    df = tf.groupBy("feature").agg(F.count("*").alias("df"))
    return df.crossJoin(F.broadcast(n_docs)).select(
        "feature",
        F.when(F.col("df") >= F.lit(max(int(min_df), 0)), F.log((F.col("N") + 1.0) / (F.col("df") + 1.0)))
        .otherwise(F.lit(0.0))
        .alias("idf"),
    )


def chi2_scores(weights: DataFrame, doc_labels: DataFrame, id_col: str, k: int | None = 15000) -> DataFrame:
    """``(term, score, rank)``: chi-square of summed weights against the label, as :func:`chi2_ranking` orders it.

    Weights that carry their document's ``label`` are summed without a join.
    """
    labelled = weights if "label" in weights.columns else weights.join(doc_labels.select(id_col, "label"), id_col)
    return chi2_ranking(labelled.groupBy("term", "label").agg(F.sum("weight").alias("F")),
                        doc_labels.groupBy("label").agg(F.count("*").alias("Nc")), k)


def chi2_ranking(observed: DataFrame, sizes: DataFrame, k: int | None = 15000) -> DataFrame:
    """``(term, score, rank)`` of the ``k`` terms that tell the classes apart best.

    ``observed`` holds the summed weights ``(term, label, F)`` and may lack pairs without
    any; ``sizes`` holds the documents ``(label, Nc)`` of each class.  Scores count as
    equal when they agree to 9 decimals, since the last digits depend on the order of
    summation; such terms rank by name.
    """
    prior = sizes.crossJoin(F.broadcast(sizes.agg(F.sum("Nc").alias("N")))).select(
        "label", (F.col("Nc") / F.col("N")).alias("p")
    )
    tot = observed.groupBy("term").agg(F.sum("F").alias("T"))
    # grid of every vocabulary term with every class; the class table is tiny
    grid = tot.crossJoin(F.broadcast(prior))
    cell = grid.join(observed, ["term", "label"], "left").select(
        "term", (F.col("p") * F.col("T")).alias("E"), F.coalesce("F", F.lit(0.0)).alias("O")
    )
    scores = cell.groupBy("term").agg(
        F.sum((F.col("O") - F.col("E")) * (F.col("O") - F.col("E")) / F.col("E")).alias("score")
    )
    order = [F.round("score", 9).desc(), F.col("term").asc()]
    ordered = scores.orderBy(*order)
    if k:
        ordered = ordered.limit(int(k))
    return ordered.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
