import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from trove.llm import phrases


def plain_collocations(docs, least, most):
    """The rule written out over all phrases of all texts."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if " " in p and a >= least}
        rows = []
        for p, a in found.items():
            words = p.split(" ")
            if any(100 * b >= 80 * a and f" {p} " in f" {q} " for q, b in found.items() if len(q.split(" ")) > len(words)):
                continue
            score, _, l, r = min((2000000 * a // (f[x] + f[y]), k, f[x], f[y])
                                 for k in range(1, len(words)) for x, y in [(" ".join(words[:k]), " ".join(words[k:]))])
            rows.append((-score, -a, p.encode(), (a, l, r, total[lang], score)))
        out += [(lang, i + 1, p.decode(), *x) for i, (_, _, p, x) in enumerate(sorted(rows)[:most])]
    return sorted(out)


def made_up_texts():
    # made up for the test
    rng = random.Random(4)
    words = ["The", "new", "york", "times", "é", "Éa", "nul\0", "a b", "of", "x"]
    docs = [(None, "en"), ("", "en"), (" \t ", None), (". . ,,", "en"), ("same row " * 40, None), ("same row " * 40, None)]
    for _ in range(120):
        text = ""
        for _ in range(rng.choice([1, 10, 80])):
            text += rng.choice(["New York Times", *words]) + rng.choice([" "] * 9 + ["  ", "\t", ", ", ".", "\n", "\r\n"])
        docs.append((text, rng.choice(["en", "en", "fr", None])))
    return docs


@pytest.mark.parametrize("busy", [phrases.BUSY, 12])
def test_phrases_match_the_rule_written_out(spark, monkeypatch, busy):
    monkeypatch.setattr(phrases, "BUSY", busy)
    docs = made_up_texts()
    df = spark.createDataFrame([(*d, "clash", 1) for d in docs], "text string, lang string, phrase string, n int").repartition(3)
    got = phrases.best_collocations(phrases.collocations(df, least=5), 50).collect()
    expected = plain_collocations(docs, 5, 50)
    assert sorted(map(tuple, got)) == expected and len(expected) > 60


class EverythingIsFrequent:
    def hold(self, place):
        return np.ones_like(place)


@pytest.mark.parametrize("known", [phrases.KNOWN, 9])
def test_runs_add_up_when_memory_is_short(monkeypatch, known):
    monkeypatch.setattr(phrases, "BURST", 30)
    monkeypatch.setattr(phrases, "PORTION", 200)
    monkeypatch.setattr(phrases, "KNOWN", known)
    texts = [((lang or "und").encode(), (text or "").encode()) for text, lang in made_up_texts()]
    for widths in ((2,), (3, 4)):
        counter, got, expected = phrases.PhraseCounter(EverythingIsFrequent(), np.array([phrases.word_place(b"en", b"new")]), pairs=widths == (2,)), Counter(), Counter()
        counter.count = lambda most=100, count=counter.count: count(most)
        runs = [run for lang, text in texts for run in counter.read(lang, text)] + list(counter.count(most=0))
        for run in runs:
            for row in run.to_pylist():
                lang, first = row["head"].split(b"\0", 1)
                tails = row["tails"].split(b"\n")
                assert len(tails) == len(row["counts"]) and first
                got.update({(lang, first + b" " + t): n for t, n in zip(tails, row["counts"])})
        for lang, text in texts:
            for piece in b" ".join(phrases.split_words(text)).split(phrases.BREAK):
                words = piece.split()
                expected.update((lang, b" ".join(words[i:i + n])) for n in widths for i in range(len(words) - n + 1))
        assert got == expected and len(runs) > 3


def test_no_texts_give_no_phrases(spark):
    df = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(df).count() == 0


def test_the_trie_counts_alike_whether_it_bursts_or_spills(monkeypatch):
    rng = np.random.default_rng(1)
    rows = np.stack([rng.integers(1, n, 3000) for n in (4, 20, 9)], axis=1).astype(np.int32)
    expected = Counter(map(tuple, rows.tolist()))
    for burst in (16, 100, 10_000):
        monkeypatch.setattr(phrases, "BURST", burst)
        trie, got = phrases.PhraseTrie(), Counter()
        for at in range(0, 3000, 500):
            trie.add(rows[at:at + 500])
            for phrase, n in zip(*(x.tolist() for x in trie.spill(200, 3))):
                got[tuple(phrase)] += n
            assert len(trie) <= 200
        for phrase, n in zip(*(x.tolist() for x in trie.spill(0, 3))):
            got[tuple(phrase)] += n
        assert got == expected and not len(trie)
