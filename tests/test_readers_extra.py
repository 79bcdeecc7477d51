"""Zip member lines, feature CSV, one-hot and softmax."""

import io
import math
import zipfile

import pytest
from pyspark.sql import functions as F

from trove.functions.numeric import one_hot, softmax
from trove.sources.archives import sms_lines_to_corpus, zip_member_lines
from trove.sources.csv_io import scan_feature_csv


def test_zip_lines_to_corpus(spark, tmp_path):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("README.txt", "notes\n")
        zf.writestr("data/textmsgcorpus.txt", "ham\tdecoy\n")
        zf.writestr("data/TextMsgCorpus", "ham\thi there\nspam,win\r\n")
    (tmp_path / "a.zip").write_bytes(buf.getvalue())
    lines = zip_member_lines(spark, str(tmp_path / "*.zip"))
    assert lines.count() == 4
    out = sms_lines_to_corpus(lines).orderBy("line_no").collect()
    # the first member whose lower-cased name ends with the suffix wins
    assert [(r["label"], r["text"]) for r in out] == [("ham", "hi there"), ("spam", "win")]


def test_feature_csv(spark, tmp_path):
    p = tmp_path / "iris.csv"
    p.write_text('"","Sepal.Length","Sepal.Width","Species"\n"1",5.1,3.5,"setosa"\n"2",4.9,3,"setosa"\n')
    rows = scan_feature_csv(spark, str(p), "species").orderBy("row_name").collect()
    assert [(r["row_name"], r["features"], r["species"]) for r in rows] == [("1", [5.1, 3.5], "setosa"), ("2", [4.9, 3.0], "setosa")]


def test_one_hot_softmax(spark):
    df = spark.createDataFrame([(2, [1.0, 2.0, 3.0])], "y int, z array<double>")
    r = df.select(one_hot(F.col("y"), 4).alias("h"), softmax(F.col("z")).alias("p")).collect()[0]
    assert r["h"] == [0.0, 0.0, 1.0, 0.0]
    e = [math.exp(v - 3.0) for v in (1.0, 2.0, 3.0)]
    assert r["p"] == pytest.approx([v / sum(e) for v in e], rel=1e-12)
