"""Jobs over flower measurements: feature vectors, scaling, PCA and k-NN."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trove.functions.numeric import one_hot
from trove.operators import knn, metrics, sampling, vectors
from trove.session import cut_lineage, fresh_path, read_table
from trove.sources.csv_io import scan_feature_csv, write_table_csv

MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
# class codes of the species
SPECIES_CODES = {"alba": 0, "rubra": 1, "lutea": 2}
SPECIES_ORDER = ("alba", "rubra", "lutea")
KS = (1, 3, 5, 7, 9, 11)


def encode_labels(col, mapping: dict) -> "F.Column":
    """Fixed name-to-code map; NULL stays NULL, any other unknown value is an error."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(None).cast("int")).when(m[c].isNull(), F.raise_error(F.concat(F.lit("unknown label: "), c))).otherwise(m[c]).cast("int")


def flower_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``sample_id, features, species, label_code`` for rows with all four measurements."""
    f = read_table(spark, folder, "flowers")
    complete = F.lit(True)
    for m in MEASUREMENTS:
        complete = complete & F.col(m).isNotNull()
    return f.filter(complete).select(
        "sample_id",
        F.array(*[F.col(m).cast("double") for m in MEASUREMENTS]).alias("features"),
        "species",
        encode_labels("species", SPECIES_CODES).alias("label_code"),
    )


def csv_training_set(spark: SparkSession, path: str, codes: dict = SPECIES_CODES) -> DataFrame:
    """Training rows of a feature CSV: ``sample_id, features, label_code, one_hot, species``.

    The file is read by position: row name, features, label.  Rows with a missing
    feature or label are left out; a label without a code is an error.
    ``species`` is the name that the code maps back to.
    """
    rows = scan_feature_csv(spark, path).where("label is not null and not exists(features, x -> x is null)")
    coded = rows.select(F.col("row_name").cast("bigint").alias("sample_id"), "features", encode_labels("label", codes).alias("label_code"))
    names = F.create_map(*[F.lit(x) for name, code in codes.items() for x in (code, name)])
    return coded.select("*", one_hot(F.col("label_code"), len(codes)).alias("one_hot"), names[F.col("label_code")].alias("species"))


def labelled_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return flower_vectors(spark, folder).filter(F.col("species").isNotNull())


def standardized(spark: SparkSession, folder: str) -> DataFrame:
    v = flower_vectors(spark, folder)
    return vectors.standardize(v).select("sample_id", "z")


def pca3(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    z = cut_lineage(standardized(spark, folder))
    mean, comps, _ = vectors.principal_components(z, "z", len(MEASUREMENTS), k)
    return vectors.project(z, "z", mean, comps).select("sample_id", "pc")


def combined(spark: SparkSession, folder: str) -> DataFrame:
    v = flower_vectors(spark, folder)
    z = vectors.standardize(v)
    return vectors.combine_elementwise(v, z, "sample_id", "features", "z")


def nearest_labelled(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Five nearest labelled flowers of every flower on the raw measurements."""
    v = flower_vectors(spark, folder)
    q = v.select(F.col("sample_id").alias("qid"), F.col("features").alias("vec"))
    c = v.filter(F.col("species").isNotNull()).select(F.col("sample_id").alias("cid"), F.col("features").alias("vec"))
    nb = knn.knn_join(q, c, k, exclude_self=True)
    return nb.select(F.col("qid").alias("query_id"), "rank", F.col("cid").alias("neighbor_id"), "distance")


def _folds(rows: DataFrame, n_folds: int = 5) -> DataFrame:
    """Fold = rank by ``(h('42:' + sample_id), sample_id)`` modulo ``n_folds``."""
    return cut_lineage(sampling.kfold_assign(rows, "sample_id", n_folds, 42))


def _cv_accuracy(folds: DataFrame, vec_col: str, ks=KS) -> DataFrame:
    """``(k, accuracy)``: mean over folds of the share predicted right."""
    q = folds.select(F.col("sample_id").alias("qid"), F.col(vec_col).alias("vec"), "fold")
    c = folds.select(F.col("sample_id").alias("cid"), F.col(vec_col).alias("vec"), "fold")
    nb = knn.knn_join(q, c, max(ks), exclude_self=False, group="fold")
    pred = knn.vote(nb, folds.select(F.col("sample_id").alias("id"), F.col("species").alias("label")), ks, tie="nearest")
    scored = pred.join(folds.select(F.col("sample_id").alias("qid"), "species", "fold"), "qid")
    per_fold = scored.groupBy("k", "fold").agg(F.avg((F.col("pred") == F.col("species")).cast("double")).alias("acc"))
    return per_fold.groupBy("k").agg(F.avg("acc").alias("accuracy")).select(F.col("k").cast("int"), "accuracy")


def knn_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated k-NN accuracy on standardised labelled flowers for odd k 1-11."""
    rows = vectors.standardize(labelled_vectors(spark, folder))
    return _cv_accuracy(_folds(rows), "z")


def knn_space_compare(spark: SparkSession, folder: str) -> DataFrame:
    """The k sweep on standardised features beside the same sweep on their top
    two principal components, fitted once on all rows (so the held-out folds
    take part in the fit)."""
    rows = cut_lineage(vectors.standardize(labelled_vectors(spark, folder)))
    mean, comps, _ = vectors.principal_components(rows, "z", len(MEASUREMENTS), 2)
    # one fold assignment shared by both spaces
    folds = _folds(vectors.project(rows, "z", mean, comps, out="pc2"))
    a = _cv_accuracy(folds, "z").withColumn("space", F.lit("standardized"))
    b = _cv_accuracy(folds, "pc2").withColumn("space", F.lit("pca2"))
    return a.unionByName(b).select("space", "k", "accuracy")


def knn_holdout(spark: SparkSession, folder: str, k: int = 5, test_size: float = 0.3,
                out_dir: str | None = None) -> DataFrame:
    """Stratified 70/30 holdout, scaling fitted on train, 5-NN vote, per-class report."""
    rows = labelled_vectors(spark, folder)
    split = cut_lineage(sampling.stratified_split(rows, "sample_id", "species", test_size, 42))
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    mom = vectors.column_moments(train)
    tr = vectors.standardize_with(train, mom)
    te = vectors.standardize_with(test, mom)
    nb = knn.knn_join(te.select(F.col("sample_id").alias("qid"), F.col("z").alias("vec")),
                      tr.select(F.col("sample_id").alias("cid"), F.col("z").alias("vec")), k, exclude_self=False)
    pred = knn.vote(nb, train.select(F.col("sample_id").alias("id"), F.col("species").alias("label")), [k],
                    tie="order", class_order=SPECIES_ORDER)
    pr = cut_lineage(pred.join(test.select(F.col("sample_id").alias("qid"), F.col("species").alias("label")), "qid")
                     .select("qid", "label", F.col("pred").alias("pred_label")))
    write_table_csv(metrics.confusion_counts(pr), f"{out_dir or fresh_path(spark, 'knn-holdout')}/confusion_counts",
                    single_file=True)
    return metrics.classification_report(pr, include_accuracy=True).select(
        "row", "precision", "recall", "f1", "support")


def knn_label_unlabelled(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Species of unlabelled flowers by a 5-NN vote over labelled ones."""
    v = flower_vectors(spark, folder)
    train = v.filter(F.col("species").isNotNull())
    query = v.filter(F.col("species").isNull())
    mom = vectors.column_moments(train)
    tr = vectors.standardize_with(train, mom)
    qu = vectors.standardize_with(query, mom)
    nb = knn.knn_join(qu.select(F.col("sample_id").alias("qid"), F.col("z").alias("vec")),
                      tr.select(F.col("sample_id").alias("cid"), F.col("z").alias("vec")), k, exclude_self=False)
    pred = knn.vote(nb, train.select(F.col("sample_id").alias("id"), F.col("species").alias("label")), [k],
                    tie="order", class_order=SPECIES_ORDER)
    return pred.select(F.col("qid").alias("sample_id"), F.col("pred").alias("pred_species"))


# the same result stated in SQL (DuckDB)
FLOWER_VECTORS_SQL = """
SELECT sample_id, [sepal_length, sepal_width, petal_length, petal_width]::DOUBLE[] AS features, species,
       CASE species WHEN 'alba' THEN 0 WHEN 'rubra' THEN 1 WHEN 'lutea' THEN 2 END AS label_code
FROM flowers
WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL AND petal_width IS NOT NULL
"""
