import random
import re

import numpy as np
import pyarrow as pa

import corpus_pipeline
from trove.llm import near_dedup, texthash


def words_of(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", folded)


def shingles(text):
    w = words_of(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(docs, percent=85):
    sets = {d: shingles(t) for d, t in docs}
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                ra, rb = sorted((find(a), find(b)))
                root[rb] = ra
    return {d: (len(sets[d]), find(d), find(d) == d) for d in ids}


def made_up_documents(seed=7):
    """Invented texts: originals, exact and edited copies, case and white-space variants."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "été", "naïve", "A", "b"]
    docs = []
    for _ in range(40):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([1, 3, 5, 40, 120]))]
        for _ in range(rng.choice([1, 1, 2, 9])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            docs.append(rng.choice([" ", "\n", " \t "]).join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    docs += [None, "", " \n ", "é É", "x" * 50_000, " ".join(["again"] * 3000)]
    rng.shuffle(docs)
    return [(i * 3 + 1, t) for i, t in enumerate(docs)]


def test_components_match_all_pairs(spark):
    docs = [(d, t.replace("É", "é") if t else t) for d, t in made_up_documents()]
    df = spark.createDataFrame([(d, t, "clash", True) for d, t in docs], "doc_id long, text string, id string, kept boolean")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(df).collect()}
    assert got == expected(docs)


def test_the_corpus_keeps_one_of_documents_that_are_80_percent_alike(spark):
    docs = []
    for pair in range(60):
        words = [f"p{pair}w{i}" for i in range(104)]
        # 100 shingles each, 89 or 88 of them shared: 80.2 % and 78.6 % alike
        docs += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(words[:93 - pair % 2] + [f"q{pair}w{i}" for i in range(11 + pair % 2)]))]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(docs, "doc_id long, text string"), "").collect()
    assert {r.doc_id for r in kept} == {d for d, (_, _, first) in expected(docs, 80).items() if first}
    assert len(kept) == 90


def test_bands_miss_few_pairs_at_any_limit():
    assert near_dedup.bands_for(85) == 32
    for percent in (60, 80, 85, 95, 100):
        assert (1 - (percent / 100) ** near_dedup.ROWS) ** near_dedup.bands_for(percent) <= near_dedup.MISSED


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    docs = made_up_documents(11)
    monkeypatch.setattr(near_dedup, "GROUP_ROWS", 4)
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(df).collect()}
    assert got == {d: c for d, (_, c, _) in expected(docs).items()}


def test_empty_table_and_rows_without_id(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    df = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c")], "doc_id long, text string")
    rows = sorted(near_dedup.near_duplicates(df).collect(), key=lambda r: r.doc_id or 0)
    assert [tuple(r) for r in rows] == [(None, 1, None, True), (4, 1, 4, True), (4, 1, 4, True)]


def test_words_are_cut_alike_in_small_blocks(monkeypatch):
    texts = pa.array([t for _, t in made_up_documents(3)])
    whole = texthash.word_hashes(texts)
    monkeypatch.setattr(texthash, "BLOCK_BYTES", 7)
    for a, b in zip(whole, texthash.word_hashes(texts)):
        assert np.array_equal(a, b)
    assert np.diff(whole[1]).tolist() == [len(words_of(t)) for t in texts.to_pylist()]


def test_sketches_fill_and_estimate_similarity():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**63, 1100).astype(np.uint64)
    a, b, one = values[:1000], values[100:], values[:1]
    s = near_dedup.sketches([a, b, one, values[:0]])
    assert (s[:3] != np.iinfo(np.uint64).max).all()
    assert abs((s[0] == s[1]).mean() - 900 / 1100) < 0.12
