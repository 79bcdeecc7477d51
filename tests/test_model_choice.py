"""The model choice against a plain version that handles one row at a time."""

import hashlib
import math
from collections import Counter, defaultdict

import pytest

from trove.operators.sampling import class_quotas
from trove.plans.text_pipeline import fit_tfidf
from trove.sources.csv_io import write_corpus_csv

K, ALPHA = 6, 0.5


def plain_choice(rows):
    by_label = defaultdict(list)
    for label, text in rows:
        by_label[label].append(text)
    quotas = class_quotas({c: len(t) for c, t in by_label.items()}, 0.2)
    train, test = [], []
    for label, texts in by_label.items():
        texts.sort(key=lambda t: (int(hashlib.md5(f"42:{t}".encode()).hexdigest()[:8], 16), t))
        test += [(label, t) for t in texts[:quotas[label]]]
        train += [(label, t) for t in texts[quotas[label]:]]

    def terms(text):
        words = text.split()
        return Counter(words + [" ".join(p) for p in zip(words, words[1:])])

    df = Counter(t for _, text in train for t in terms(text))
    idf = {t: math.log((1 + len(train)) / (1 + n)) + 1 for t, n in df.items() if n >= 2}

    def weigh(text):
        raw = {t: c * idf[t] for t, c in terms(text).items() if t in idf}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        return {t: v / norm for t, v in raw.items()}

    sizes = Counter(label for label, _ in train)
    total = {c: Counter() for c in sizes}
    held = {c: Counter() for c in sizes}
    for label, text in train:
        for t, w in weigh(text).items():
            total[label][t] += w
            held[label][t] += 1

    def chi2(term):
        everywhere = sum(total[c][term] for c in sizes)
        expected = {c: everywhere * sizes[c] / len(train) for c in sizes}
        return sum((total[c][term] - expected[c]) ** 2 / expected[c] for c in sizes)

    chosen = set(sorted(idf, key=lambda t: (-round(chi2(t), 9), t))[:K])
    out = {}
    for name in ("cnb", "mnb", "bnb"):
        for use in (set(idf), chosen):
            weight, bias = {}, {}
            for c in sizes:
                prior = math.log(sizes[c] / len(train))
                if name == "cnb":
                    g = {t: ALPHA + sum(total[o][t] for o in sizes if o != c) for t in use}
                    logs = {t: math.log(v / sum(g.values())) for t, v in g.items()}
                    weight[c], bias[c] = {t: v / sum(logs.values()) for t, v in logs.items()}, 0
                elif name == "mnb":
                    whole = sum(total[c][t] + ALPHA for t in use)
                    weight[c], bias[c] = {t: math.log((total[c][t] + ALPHA) / whole) for t in use}, prior
                else:
                    p = {t: (held[c][t] + ALPHA) / (sizes[c] + 2 * ALPHA) for t in use}
                    weight[c] = {t: math.log(v / (1 - v)) for t, v in p.items()}
                    bias[c] = prior + sum(math.log(1 - v) for v in p.values())
            hits = 0
            for label, text in test:
                x = {t: 1 if name == "bnb" else w for t, w in weigh(text).items() if t in use}
                score = {c: round(bias[c] + sum(v * weight[c][t] for t, v in x.items()), 12) for c in sizes}
                hits += min(sizes, key=lambda c: (-score[c], c)) == label
            out[name, use is chosen] = hits / len(test)
    return out, len(test)


@pytest.fixture(scope="module")
def labelled():
    # made-up messages; every third one is repeated
    words = ["prize", "money", "home", "tea", "call", "now", "later", "NA"]
    rows = [("spam" if (i * 7) % 10 < 4 else "ham", " ".join(words[(i * k + k * k) % (5 if i % 10 < 4 else 8)].lower() for k in range(1, 5)))
            for i in range(90)]
    return rows + rows[::3] * 4


def test_counted_texts_weigh_as_much_as_repeated_ones(spark):
    texts = [(1, ["a", "b", "b"], 3), (2, ["a", "c"], 1), (3, ["b", "d"], 0), (4, ["c", "e"], 2)]
    counted = spark.createDataFrame([(*t, t[2] > 0) for t in texts], "id int, terms array<string>, n int, learned boolean")
    repeated = spark.createDataFrame([(i, t, n > 0) for i, t, n in texts for _ in range(max(n, 1))], "id int, terms array<string>, learned boolean")
    one, other = fit_tfidf(counted, None, "id", 2, 3, copies="n"), fit_tfidf(repeated, None, "id", 2, 3)
    assert sorted(one.vocab.collect()) == sorted(other.vocab.collect()) and one.vocab.count() == 3
    for a, b in ((one.train, other.train), (one.test, other.test)):
        rows = {(r.id, r.term): r.weight for r in a.collect()}
        assert rows == pytest.approx({(r.id, r.term): r.weight for r in b.collect()}) and rows
