"""Shared text pipeline of the message and news jobs: documents, terms,
TF-IDF fitted on a training subset."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trove.functions.text import CJK_CLASS, clean_text
from trove.operators import corpus, features
from trove.operators.segment import segmenter
from trove.session import cut_lineage, read_table, stored
from trove.sources.wordlists import clean_word_list


def stop_list(spark: SparkSession, folder: str) -> list[str]:
    """The cleaned stop-word list (size-checked before it is inlined)."""
    return features.stopword_list(clean_word_list(read_table(spark, folder, "stopwords")))


def message_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages with non-null text: ``msg_id, text``."""
    m = read_table(spark, folder, "messages").select("msg_id", "text").filter(F.col("text").isNotNull())
    return corpus.distinct_by_key(m, "msg_id")


def labelled_messages(spark: SparkSession, folder: str, extra=()) -> DataFrame:
    """Distinct messages labelled ham or spam (normalised label): ``msg_id, label, text``."""
    return corpus.labelled_documents(read_table(spark, folder, "messages"), keep=("text", *extra))


def plain_terms(docs: DataFrame, stops: list[str], id_col: str = "msg_id", keep=()) -> DataFrame:
    """``(id, *keep, terms)``: word tokens of the raw text, stop words removed, 1-2 grams."""
    toks = features.stopword_filter(features.tokens_word(F.col("text")), stops)
    staged = docs.select(id_col, *keep, toks.alias("__toks"))
    return staged.select(id_col, *keep, features.ngrams(F.col("__toks"), 1, 2).alias("terms"))


def classifier_terms(spark: SparkSession, docs: DataFrame, stops: list[str], lexicon: DataFrame,
                     id_col: str = "msg_id", ngram_range: tuple[int, int] = (1, 2), keep=()) -> DataFrame:
    """``(id, *keep, terms)`` as the classifiers see text: whitelist-cleaned, CJK runs
    segmented with the lexicon, word tokens, stop words removed, n-grams.

    The cleaned text is staged as its own column (referenced several times,
    so Catalyst keeps it computed once), and only texts with a CJK character
    are sent to the segmenter.
    """
    seg = segmenter(spark, lexicon)
    cleaned = docs.select(id_col, *keep, clean_text(F.col("text")).alias("__c"))
    cleaned = cleaned.select(id_col, *keep, "__c", F.col("__c").rlike(CJK_CLASS).alias("__cjk"))
    joined = F.when(F.col("__cjk"), F.array_join(seg(F.when(F.col("__cjk"), F.col("__c"))), " ")).otherwise(F.col("__c"))
    toks = features.stopword_filter(features.tokens_word(joined), stops)
    staged = cleaned.select(id_col, *keep, toks.alias("__toks"))
    return staged.select(id_col, *keep, features.ngrams(F.col("__toks"), *ngram_range).alias("terms"))


def with_split(docs: DataFrame, split: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """Texts with the ``label`` of their ``split`` row and whether they are ``learned`` from.

    Joined before texts are cut into terms, which take several times their room.
    """
    parts = split.select(id_col, "label", (F.col("split") == "train").alias("learned"))
    return docs.select(id_col, "text").join(parts.hint("shuffle_hash"), id_col)


@dataclass
class Tfidf:
    vocab: DataFrame     # term, df, total, rank, N, idf
    train: DataFrame     # id, label where the training ids have one, term, weight
    test: DataFrame | None


def fit_tfidf(terms: DataFrame, train_ids: DataFrame | None, id_col: str, min_df: int = 2,
              max_features: int | None = 20000, test_ids: DataFrame | None = None, copies: str | None = None) -> Tfidf:
    """Vocabulary, df and N from the training documents; weights for both splits.

    Without ``train_ids`` all documents are for training, or those that ``terms`` marks
    as ``learned``; marked documents spare a join that moves their terms.  A document stays one row
    with all its terms, then with all its weights.  Both are stored, so that text is
    cut into terms once; single terms are shuffled only as sums over many documents.
    ``copies`` names a column that tells how many equal training documents a row stands for.
    """
    marked = "learned" in terms.columns
    docs = terms if marked else terms.withColumn("learned", F.lit(True))
    if train_ids is not None:
        kept = [c for c in (id_col, "label") if c in train_ids.columns]
        parts = train_ids.select(*kept, F.lit(True).alias("learned"))
        if test_ids is not None:
            parts = parts.unionByName(test_ids.select(*kept, F.lit(False).alias("learned")))
        # the ids are hashed, since sorting would move the terms
        docs = terms.join(parts.hint("shuffle_hash"), id_col)
    docs = stored(docs.withColumn("terms", F.sort_array(F.coalesce("terms", F.array().cast("array<string>")))))
    learned = docs.where("learned")
    vocab = features.vocabulary(learned, "terms", min_df, max_features, copies)
    vocab = cut_lineage(features.with_idf(vocab, learned.agg((F.sum(copies) if copies else F.count("*")).cast("double").alias("N"))))
    # at most max_features terms
    known = vocab.select("term", "idf").orderBy("rank").collect()
    vectors = stored(features.tfidf_vectors(docs, "terms", [r.term for r in known], [r.idf for r in known]))
    places = F.broadcast(vocab.select((F.col("rank") - 1).alias("indices"), "term"))

    def weights(part: DataFrame) -> DataFrame:
        long = part.drop("learned").select("*", F.inline(F.arrays_zip("weights.indices", "weights.values"))).drop("weights")
        return long.join(places, "indices").select(*[c for c in long.columns if c not in ("indices", "values")], "term", F.col("values").alias("weight"))

    return Tfidf(vocab, weights(vectors.where("learned")), weights(vectors.where("not learned")) if marked or test_ids is not None else None)
