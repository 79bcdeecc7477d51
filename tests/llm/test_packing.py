import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from trove.llm import packing
from trove.llm.encoding import read_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def pieces_of(lengths):
    return [packing.Piece(i, 0, n, memoryview(bytes(4 * n))) for i, n in enumerate(lengths)]


def plain_best_fit(lengths, window):
    """Sizes of the windows when each length looks at every open window."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        room = min(fitting) if fitting else window
        if fitting:
            rooms.remove(room)
        rooms.append(room - n)
    return sorted(rooms)


@pytest.mark.parametrize("window", [1, 7, 8, 100])
def test_pieces_go_where_they_fit_tightest(window):
    rng = random.Random(window)
    for n in (0, 1, 2, 50, 300):
        lengths = [rng.randint(1, window) for _ in range(n)]
        got = [window - sum(map(len, w)) for w in packing.best_fit(pieces_of(lengths), window)]
        assert sorted(got) == plain_best_fit(lengths, window)


def test_left_over_pieces_fill_windows_and_powers_of_two():
    got = [sum(map(len, w)) for w in packing.joined_up(pieces_of([5, 9, 3, 4]), 8)]
    assert got == [8, 8, 4, 1]


@pytest.mark.parametrize("portion", [packing.PORTION, 500])
def test_every_id_lies_in_one_piece(spark, tokenizer, monkeypatch, portion):
    # texts are made up for the test
    rng = random.Random(3)
    texts = [None, "", " ", "Ünïcode 日本語 text", "literal <|endoftext|> here", "x y " * 700]
    texts += [" ".join(rng.choice(["some", "Words", "and", "more", "of", "them."]) for _ in range(rng.choice([1, 5, 40, 200]))) for _ in range(150)]
    rows = [(i if i != 7 else None, t, "clash", 1) for i, t in enumerate(texts)] + [(3, texts[3], "clash", 1)]
    monkeypatch.setattr(packing, "PORTION", portion)
    docs = spark.createDataFrame(rows, "doc_id int, text string, pieces string, sequence_id int").repartition(3)
    sequences = packing.pack_documents(docs, tokenizer, window=128).cache()
    got = packing.packed_pieces(sequences).collect()
    library, parts, used = Tokenizer.from_str(tokenizer), defaultdict(list), defaultdict(list)
    for r in got:
        parts[r.doc_id].append(r)
        used[r.sequence_id].append(r)
    assert len(parts) == len(texts) and len(parts[3]) == 2
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        at = 0
        for r in sorted(set(parts[doc_id]), key=lambda r: r.start) if doc_id != 3 else parts[3][:1]:
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    padding = tokens = 0
    for inside in used.values():
        at = 0
        for r in sorted(inside, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 128
        tokens += at
        padding += 0 if at & (at - 1) == 0 else 128 - at
    assert padding <= tokens / packing.GAPS
    assert packing.pack_documents(docs.limit(0), tokenizer).count() == 0
    stored = {r.sequence_id: len(r.token_ids) // 4 for r in sequences.collect()}
    assert stored == {s: sum(r.length for r in x) for s, x in used.items()}
