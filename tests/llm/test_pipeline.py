import random

import pytest

import corpus_pipeline

# all texts below are made up for the tests
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string, `use` int, size long, kept boolean"


def rows():
    rng = random.Random(3)
    words = {"en": ["the", "quick", "brown", "fox", "jumps", "over", "lazy", "dogs"], "de": ["der", "schnelle", "braune", "fuchs", "springt", "weit", "hinaus"]}
    out = []
    for i in range(120):
        lang = rng.choice(["en", "en", "de"])
        text = " ".join(rng.choice(words[lang]) + str(rng.randint(0, 9)) for _ in range(rng.choice([12, 60, 200])))
        out.append((i, text, lang, rng.choice(["a", "b", None])))
    out += [out[5]] * 3 + [(200, out[7][1] + " more", "en", "a"), (201, "1 2 3", "en", "a"), (202, None, None, None), (203, "", "en", "b"), (None, "no number here", "en", "a")]
    out.append((204, "intro words " + " ".join(f"bench{k}" for k in range(40)), "en", "b"))
    return [(i, t, lang, s, len(t or ""), 0.5, "own", 7, 9, True) for i, t, lang, s in out]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, " ".join(f"bench{k}" for k in range(40)))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return tmp_path


def test_every_stage_keeps_rows_and_columns_whole(spark, folder):
    docs = spark.createDataFrame(rows(), SCHEMA)
    docs.write.parquet(str(folder / "documents.parquet"))
    original = {r.doc_id: r for r in docs.collect()}
    for (_, stage), gone in zip(corpus_pipeline.STAGES[:-1], [{201, 202, 203}, {200}, {204}, None]):
        before = {r.doc_id for r in docs.collect()}
        out = stage(spark, docs, str(folder)).cache()
        assert out.schema.names == docs.schema.names
        got = out.collect()
        for r in got:
            assert (r.score, r.lang_pred, r.use, r.size, r.kept) == (0.5, "own", 7, 9, True)
            if gone is not None:
                assert r == original[r.doc_id]
        if gone is not None:
            assert {r.doc_id for r in got} == before - gone
        if stage is corpus_pipeline.one_of_each_group:
            assert len(got) == len({r.doc_id for r in got})
        docs = out
    assert max(docs.groupBy("doc_id").count().toPandas()["count"]) <= 2
    index = corpus_pipeline.run(spark, str(folder))
    assert {r.doc_id for r in index.collect()} <= set(original) - {None, 200, 201, 202, 203, 204}


def test_no_documents_give_an_empty_index(spark, folder):
    spark.createDataFrame([], SCHEMA).write.parquet(str(folder / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(folder)).count() == 0
