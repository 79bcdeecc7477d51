import hashlib
import math
import os
import random
import re
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trove.llm import decontamination, fingerprints, language_id, line_dedup, mixing, sharding, texthash, token_counts, token_files
from trove.llm.encoding import Encoder, OffsetEncoder, read_tokenizer

# all texts below are made up for the tests
ODD_TEXTS = [None, "", " ", "\n", "a", "é", "don't  stop", "two\n\nlines ", " lead", "tab\tx \n y", "x" * 30_000, "naïve 日本語 text, 12 times!", "nul\0 byte",
             "one two three. Four; five:", "wait... what?! (yes)", "a b  c", "éa. b"]


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def odd_documents(spark):
    rows = [(i * 5, t, f"s{i % 3}" if i % 4 else None, "clash", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard string, size int")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoders_agree_with_the_library(name):
    definition = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    library, rng = Tokenizer.from_str(definition), random.Random(2)
    parts = ["a", "b", " ", " ", ".", ",", "'s", "\n", "\t", "\u00a0", "\u3000", "\x1c", "\x85", "é", "e\u0301", "\u0301", "İ", "Σ", "1", "ᄀ", "ᅡ", "\0", "<|endoftext|>"]
    texts = [t or "" for t in ODD_TEXTS] + ["a \u00a0 \u00a0 b"] + ["".join(rng.choices(parts, [9] * 21 + [1, 1], k=30)) for _ in range(3000)]
    expected = library.encode_batch(texts, add_special_tokens=False)
    for text, got, whole in zip(texts, Encoder(definition).encode(texts), expected):
        assert np.frombuffer(got, "<u4").tolist() == whole.ids, text
    if name.startswith("byte"):
        for text, span, whole in zip(texts, OffsetEncoder(definition).spans(texts), expected):
            assert [tuple(x) for x in span.tolist()] == whole.offsets, text


def test_token_files_hold_every_id_in_order(spark, tokenizer, tmp_path):
    path = str(tmp_path / "tokens")
    docs = odd_documents(spark)
    token_files.write_token_files(docs.repartition(4), path, tokenizer)
    encoder, at = Encoder(tokenizer).tokenizer, 0
    got = sorted(token_files.token_index(spark, path).collect(), key=lambda r: r.doc_id)
    for row, text in zip(got, ODD_TEXTS, strict=True):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_section_counts_add_up_and_follow_the_first_character(spark, tokenizer):
    docs = spark.createDataFrame([(1, "ab cd", [1, 4]), (2, "", [1]), (3, None, None)], "doc_id long, text string, section_chars array<int>")
    rows = token_counts.section_tokens(docs, tokenizer).collect()
    spans = Encoder(tokenizer).tokenizer.encode("ab cd", add_special_tokens=False).offsets
    first = [sum(a < 1 for a, _ in spans), sum(a >= 1 for a, _ in spans)]
    assert [(r.doc_id, r.section, r.n_tokens, r.crossing) for r in rows] == [(1, 0, first[0], sum(a < 1 < b for a, b in spans)), (1, 1, first[1], 0)]


def test_shards_are_even_and_gapless(spark):
    for n in (1, 2, 3, 17, 1000):
        places = spark.range(n).select(sharding.shuffled_position(F.col("id"), n, 5)).collect()
        assert sorted(p[0] for p in places) == list(range(n))
    slots = defaultdict(list)
    rows = sharding.shard_rows(odd_documents(spark), ["doc_id"], 4, 1).collect()
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(len, slots.values())) == [4, 4, 4, 5] and rows[0].size == 1
    assert sharding.shard_rows(odd_documents(spark).limit(0), ["doc_id"], 4).count() == 0


def sainte_lague(weights, seats):
    won = dict.fromkeys(weights, 0)
    for _ in range(seats):
        won[min(weights, key=lambda k: (-weights[k] / (2 * won[k] + 1), k))] += 1
    return won


def test_apportionment_matches_seat_by_seat(spark):
    rng = random.Random(4)
    rows, expected = [], {}
    for g in range(30):
        weights = {k: rng.choice([0, 1, 7, 50, 333]) + rng.random() for k in range(rng.choice([1, 2, 9]))}
        seats = rng.choice([0, 1, 5, 60])
        rows += [(g, k, w, seats) for k, w in weights.items()]
        expected |= {(g, k): n for k, n in sainte_lague(weights, seats).items()}
    df = spark.createDataFrame(rows, "g int, k int, w double, seats long")
    assert {(r.g, r.k): r.quota for r in mixing.apportion(df, ["g"], ["k"], "w", "seats", "quota").collect()} == expected


def test_mix_reaches_its_targets(spark):
    rng = random.Random(5)
    docs = [(i, " ".join(["w"] * rng.choice([0, 1, 30, 200])), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(200)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    mix = mixing.mix_sources(df, [3, 1, 2], seed=1)
    rows = {r.doc_id: r for r in mix.collect()}
    sources = defaultdict(list)
    for i, text, source in docs:
        assert rows[i].size == len(text.split()) and 0 <= rows[i].taken <= 2 * rows[i].size
        sources[source].append(rows[i])
    size = {s: sum(r.size for r in x) for s, x in sources.items()}
    weight, budget, target = {"a": 3, "b": 1, "c": 2, None: 3}, 1.5 * sum(size.values()), {}
    while over := [s for s in weight if s not in target and budget * weight[s] / sum(w for t, w in weight.items() if t not in target) > 2 * size[s]]:
        for s in over:
            target[s] = 2 * size[s]
        budget = 1.5 * sum(size.values()) - sum(target.values())
    left = sum(w for s, w in weight.items() if s not in target)
    target |= {s: budget * w / left for s, w in weight.items() if s not in target}
    for s, x in sources.items():
        assert x[0].source_size == size[s] and abs(x[0].target - target[s]) < 1e-6
        assert abs(sum(r.taken for r in x) - target[s]) <= 16
    used = mixing.mixed_documents(df, mix).groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("n")).collect()
    assert {r.doc_id: r.n for r in used} == {i: r.taken for i, r in rows.items() if r.taken}


def test_repeated_passages_keep_their_first_copy(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    docs = [(1, f"first\n{passage}\nend"), (2, f"other\n{passage}"), (3, passage), (4, "alone"), (5, None), (6, f"{passage}\n{passage}"), (None, passage)]
    got = {r.doc_id: (r.text, r.removed_words) for r in line_dedup.remove_repeated_chunks(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: (docs[0][1], 0), 2: ("other", 60), 3: ("", 60), 4: ("alone", 0), 5: (None, 0), 6: ("", 120), None: (passage, 0)}


def test_passages_of_short_lines_go_whole_whatever_surrounds_them(spark):
    rng = random.Random(8)
    blocks = [[" ".join(f"b{k}.{i}.{j}" for j in range(rng.choice([1, 4, 15, 30, 49]))) for i in range(rng.randint(1, 9))] for k in range(12)]
    docs = []
    for d in range(60):
        parts = [x for k in range(rng.randint(1, 4)) for x in [f"own {d} {k}", *rng.choice(blocks)[rng.choice([0, 0, 1]):]]]
        docs.append((d, parts + [f"end {d}"]))
    docs.append((60, ["ten words " * 5 + "."] * 11))
    # every run of lines with 50 words, in the order of the documents
    seen, expected = {}, {}
    for d, lines in docs:
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(x.count(" ") + 1 for x in lines[a:b]) >= 50:
                    doc, end = seen.setdefault(tuple(lines[a:b]), (d, b))
                    if doc != d or a >= end:
                        gone |= {*range(a, b)}
        expected[d] = ("\n".join(x for i, x in enumerate(lines) if i not in gone), sum(lines[i].count(" ") + 1 for i in gone))
    df = spark.createDataFrame([(d, "\n".join(x)) for d, x in docs], "doc_id long, text string")
    assert {r.doc_id: (r.text, r.removed_words) for r in line_dedup.remove_repeated_chunks(df).collect()} == expected
    assert sum(n > 0 for _, n in expected.values()) > 20


def test_blank_lines_do_not_hide_a_repeated_passage(spark):
    lines = [" ".join(f"{k}{i}" for i in range(20)) for k in "abc"]
    docs = [(1, "\n".join(lines)), (2, "top\n\n" + "\n\n".join(lines) + "\n\nend\n"), (3, "\n" * 200), (4, "\n" * 200)]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_chunks(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: docs[0][1], 2: "top\n\nend\n", 3: docs[2][1], 4: docs[3][1]}


def test_words_are_counted_whatever_parts_them(spark):
    lines = ["", " ", "a", " a  b ", "tab\tand\t\tmore \t tabs", " " * 60 + "}", "x" + " " * 4000 + "y\r", "über Straße und Weg\n\n", "слово за словом"]
    got = spark.createDataFrame([(x,) for x in lines], "t string").select("t", line_dedup._words(F.col("t")).alias("n")).collect()
    assert {r.t: r.n for r in got} == {x: max(1, len(x.split())) for x in lines}


def test_passages_in_any_script_go_and_blank_ones_stay(spark):
    chinese = "".join(chr(0x4E00 + i * 7) for i in range(800))
    tabs, blanks = "\t".join(f"w{i}" for i in range(80)), " " * 60 + "}"
    docs = [(k * 10 + d, f"own {k} {d}\n{x}") for k, x in enumerate((chinese, tabs, blanks)) for d in range(2)]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_chunks(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == dict(docs) | {1: "own 0 1", 11: "own 1 1"}


def test_only_passages_with_equal_bytes_are_removed(spark, monkeypatch):
    # hashes that take lines of equal length for equal
    monkeypatch.setattr(line_dedup, "_hashes", lambda line: F.struct(F.length(line).cast("long").alias("a"), F.length(line).cast("long").alias("b")))
    one, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "xy")
    docs = [(1, f"{one}\nend"), (2, f"top\n{other}"), (3, f"third\n{one}")]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_chunks(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: docs[0][1], 2: docs[1][1], 3: "third"}


def test_benchmark_passages_are_found_with_replaced_words(spark):
    item = [f"q{i}" for i in range(30)]
    changed = [w if i % 9 else "zz" for i, w in enumerate(item)]
    docs = [(1, "so " * 40 + " ".join(item).upper() + "."), (2, " ".join(changed)), (3, " ".join(item[:8])), (4, None), (5, " ".join(item[::-1])), (6, ", ".join(item[10:25]))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    rows = decontamination.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.matched) for r in rows} == {(1, 7, 40, 30), (2, 7, 0, 26), (6, 7, -10, 15)}


def test_any_words_of_a_benchmark_passage_may_be_replaced(spark):
    docs, expected = [], set()
    for n in range(1, 15):
        width, item = min(n, 13), [f"i{n}x{k}" for k in range(n)]
        changed = 2 if n >= 13 else n // 5
        for gone in [(), *combinations(range(width), changed), *combinations(range(width), changed + 1)]:
            text = [f"new{k}" if k in gone else w for k, w in enumerate(item[:width])]
            if len(gone) <= changed:
                expected.add((len(docs), n, 2, width - len(gone)))
            docs.append((len(docs), " ".join(["some", "words", *text, "after"])))
    fifth = " ".join("other" if k % 5 == 0 else f"f{k}" for k in range(60))
    expected.add((len(docs), 99, 0, 48))
    docs.append((len(docs), fifth))
    benchmark = [(n, " ".join(f"i{n}x{k}" for k in range(n))) for n in range(1, 15)] + [(99, " ".join(f"f{k}" for k in range(60))), (100, ""), (101, "?!")]
    rows = decontamination.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string"))
    assert {tuple(r) for r in rows.collect()} == expected


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(6)
    words = {"xa": ["kalo", "mira", "tuno", "sela"], "xb": ["schrum", "braft", "klunst", "dwirk"]}
    docs = [(i, " ".join(rng.choice(words[k]) for _ in range(rng.choice([2, 60]))), k) for i, k in enumerate(["xa", "xb"] * 90)]
    noise = "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(300))
    docs += [(1000, None, "xa"), (1001, "123 !", None), (1002, "", "xb"), (1003, noise, None)]
    df = language_id.held_out(spark.createDataFrame(docs, "doc_id long, text string, lang string"))
    rows = language_id.predict(df.withColumn("score", F.lit("clash")), language_id.fit(df.where("not held_out"))).collect()
    assert all(r.lang_pred == r.row.lang and not r.strange for r in rows if r.row.doc_id < 1000) and all(0 <= r.score <= 1 for r in rows)
    assert [(r.lang_pred, r.strange) for r in rows if 1000 <= r.row.doc_id < 1003] == [("und", False)] * 3
    assert [r.strange for r in rows if r.row.doc_id == 1003] == [True]
    assert language_id.predict(df, language_id.fit(df.limit(0))).select("lang_pred").distinct().collect()[0][0] == "und"


def test_only_texts_go_to_python_when_languages_are_named(spark):
    df = spark.createDataFrame([(1, "kalo mira", "xa", "kept"), (2, "braft", "xb", None)], "doc_id long, text string, lang string, other string")
    found = language_id.predict(df, language_id.fit(df)).where("not strange").select("row.*", "lang_pred")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"ArrowEvalPython \[code\((\w+)#\d+\)", plan) == ["text"] and "MapInArrow" not in plan
    assert sorted(map(tuple, found.collect())) == [(1, "kalo mira", "xa", "kept", "xa"), (2, "braft", "xb", None, "xb")]


def test_languages_are_learned_from_every_text(spark):
    texts = [chr(0x4E00 + 97 * i) * 2 + f" text {i}" for i in range(60)]
    df = spark.createDataFrame([(t, "xa" if i % 3 else "xb") for i, t in enumerate(texts)], "text string, lang string")
    model = language_id.fit(df)
    strings = np.unique(np.concatenate([x for _, x in language_id._blocks(pa.array(texts))]))
    assert np.array_equal(model.levels[0].strings, strings)
    # a smaller model forgets rare long contexts, but no occurrence
    small = language_id.fit(df, most_counts=4 * len(strings) // 2)
    assert len(small.levels[0].strings) < len(strings)
    assert np.array_equal(small.levels[-1].strings, model.levels[-1].strings) and np.array_equal(small.levels[-1].bits, model.levels[-1].bits)


def plain_code_length(seen, text):
    """Bits of a text after the texts ``seen``, one byte at a time with growing escapes."""
    counts, pad = defaultdict(lambda: defaultdict(int)), b" " * language_id.ORDER
    for data in seen:
        data = pad + data
        for i in range(len(pad), len(data)):
            for k in range(len(pad) + 1):
                counts[data[i - k:i]][data[i]] += 1
    bits, data = 0.0, pad + text
    for i in range(len(pad), len(data)):
        for k in range(len(pad), -1, -1):
            after = counts.get(data[i - k:i], {})
            total = sum(after.values()) + len(after)
            if data[i] in after:
                bits -= math.log2(after[data[i]] / total)
                break
            bits -= math.log2(len(after) / total) if after else 0
        else:
            bits += 8
    return bits


def test_code_lengths_match_a_plain_version(monkeypatch):
    rng = random.Random(9)
    make = lambda letters: "".join(rng.choices(letters, k=rng.choice([0, 1, 3, 90]))).encode()
    seen = [[make("ab é中"), make("ab é中"), make("abc")], [make("bcd 1"), make("cdé")]]
    parts = []
    for lang, texts in enumerate(seen):
        for _, strings in language_id._blocks(pa.array([t.decode() for t in texts])):
            parts += [(s, lang) for s in strings.tolist()]
    strings = np.unique(np.array([s for s, _ in parts], np.uint64))
    counts = np.zeros((len(strings), 2))
    for s, lang in parts:
        counts[np.searchsorted(strings, np.uint64(s)), lang] += 1
    coder = language_id.Coder(language_id.Model(["x", "y"], language_id.build_levels(strings, counts)))
    texts = [make("abcdé中 1z") for _ in range(60)]
    for size in (language_id.BLOCK_BYTES, 7):
        monkeypatch.setattr(language_id, "BLOCK_BYTES", size)
        bits, sizes = coder.text_bits(pa.array([t.decode() for t in texts]))
        assert sizes.tolist() == [len(t) for t in texts]
        assert bits == pytest.approx(np.array([[plain_code_length(s, t) for s in seen] for t in texts]), rel=1e-5)


def test_fingerprints_recover_the_difference(spark):
    rng = np.random.default_rng(3)
    common, a, b = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (500, 6, 4))
    tables = fingerprints.sketch([np.concatenate([common, a]), np.concatenate([common, b])])
    more, fewer, found = fingerprints.peel(tables[:1] - tables[1:])
    assert (more[0], fewer[0]) == (6, 4)
    assert {int(d) for x in found for d in x[1]} == {*map(int, a), *map(int, b)}
    big = [np.concatenate([common, rng.integers(0, 2**63, 300).astype(np.uint64)]) for _ in range(2)]
    assert fingerprints.likeness(big[:1], big[1:])[0] == pytest.approx(500 / 1100)


def test_an_edit_changes_only_the_pieces_it_touches(monkeypatch):
    rng = random.Random(5)
    line = " ".join(f"w{rng.randrange(10**6)}" for _ in range(400))
    texts = [line, "new " + line, line.upper(), line.replace(" ", "  ", 1), line, "", None, " ", line + "\n" + line]
    sets = fingerprints.paragraph_digests(pa.array(texts))
    like = [fingerprints.likeness(sets[:1], [s])[0] for s in sets]
    assert like[0] == like[4] == 1 and 0.9 < like[1] < 1 and like[2] < 0.1 and 0.9 < like[3] < 1
    assert [len(s) for s in sets[5:8]] == [0, 0, 1] and 0.4 < like[8] < 0.6
    monkeypatch.setattr(texthash, "BLOCK_BYTES", 50)
    assert all((a == b).all() for a, b in zip(sets, fingerprints.paragraph_digests(pa.array(texts)), strict=True))


def test_edited_texts_are_those_of_the_rule_written_out(spark, tmp_path):
    odd_documents(spark).repartition(2).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(fingerprints.fingerprint_edits(spark, str(tmp_path)).collect())
    texts = [t or "" for t in ODD_TEXTS]
    assert [r.n_chars for r in rows] == [len(t) for t in texts]
    for r, text, following in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b, c = ({*map(int, s)} for s in fingerprints.paragraph_digests(pa.array([text, edited, following])))
        assert r.near_edited == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert r.near_next == pytest.approx(len(a & c) / len(a | c) if a | c else 1)
        assert (r.fingerprint == r.edited_fingerprint) == (text == edited)


def test_every_document_meets_the_next_one(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 3)
    rows = sorted(fingerprints.with_next(odd_documents(spark).repartition(3)).collect())
    texts = [t or "" for t in ODD_TEXTS]
    assert [(r.text, r.next) for r in rows] == list(zip(texts, texts[1:] + texts[:1]))
    one = fingerprints.with_next(odd_documents(spark).where("doc_id = 5")).collect()
    assert [(r.text, r.next) for r in one] == [("", "")]
    assert fingerprints.with_next(odd_documents(spark).limit(0)).count() == 0
