"""Sources and sinks on rows built by the tests (odd rows included)."""

import struct


from trove.sources import archives, csv_io, files, idx, jsonl


def test_csv_round_trip_exact(spark, tmp_path):
    # made-up messages with awkward characters for the round trip
    rows = [(1, "ham", " lead and trail "), (2, "spam", "multi\nline\r\ncrlf"), (3, "ham", 'say ""hi"", ok'),
            (4, "ham", ""), (5, "ham", "NA"), (6, "ham", "﻿bom"), (7, "ham", "nul\x00char"),
            (8, "ham", "tab\there"), (9, "ham", "ends with cr\r"), (10, "ham", "#not a comment"), (1, "ham", " lead and trail ")]
    df = spark.createDataFrame(rows, "msg_id bigint, label string, text string")
    path = str(tmp_path / "csv")
    csv_io.write_corpus_csv(df, path)
    back = csv_io.read_corpus_csv(spark, path, "msg_id bigint, label string, text string").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)


def test_strict_json_objects(spark):
    lines = ['{"label_desc": "a", "sentence": "x"}', '{"label_desc": "a", "sentence": "x"} junk', "{'label_desc': 'a'}",
             "[1, 2, 3]", '"just text"', "null", "42", '{"label_desc": 0}', '{"label_desc": "b"', "",
             '{"label_desc": "c"}, {"a": 1}']
    df = spark.createDataFrame([(f"/d/train.json", i + 1, l) for i, l in enumerate(lines)], "file string, line_no int, line string")
    recs = jsonl.topic_lines_to_records(df).orderBy("line_no").collect()
    assert [(r["line_no"], r["label"], r["text"]) for r in recs] == [(1, "a", "x"), (8, "0", "")]


def test_sms_lines(spark):
    def line(s):
        return s.encode("utf-8")

    raw = [("z1", "README.txt", 0, 1, line("ham\tnot this member")),
           ("z1", "data/TextMsgCorpus", 1, 1, line(" HAM\thello\tthere ")),
           ("z1", "data/TextMsgCorpus", 1, 2, line("spam,win, now")),
           ("z1", "data/TextMsgCorpus", 1, 3, line("promo,nope")),
           ("z1", "data/TextMsgCorpus", 1, 4, b"ham\tcaf\xc3\xa9 \xff ok\r"),
           ("z1", "data/TextMsgCorpus", 1, 5, line("   ")),
           ("z1", "old/TEXTMSGCORPUS", 2, 1, line("ham\tsecond copy"))]
    df = spark.createDataFrame(raw, "archive string, member string, member_no int, line_no int, raw binary")
    out = archives.sms_lines_to_corpus(df).orderBy("line_no").collect()
    assert [(r["line_no"], r["label"], r["text"]) for r in out] == [
        (1, "ham", "hello\tthere"), (2, "spam", "win, now"), (4, "ham", "café  ok")]


def test_missing_member_is_an_error(spark):
    df = spark.createDataFrame([("z2", "README.txt", 0, 1, b"x")], "archive string, member string, member_no int, line_no int, raw binary")
    try:
        archives.sms_lines_to_corpus(df).collect()
    except Exception as e:
        assert "no member" in str(e)
    else:
        raise AssertionError("expected an error")


def test_mixed_encodings(spark):
    texts = ["中文新闻", "﻿带BOM", "中文新闻", "Café crème"]
    blobs = [texts[0].encode("utf-8"), texts[1].encode("utf-8"), texts[2].encode("gb18030"), texts[3].encode("latin-1")]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, content binary")
    out = df.select("i", files.decode_text("content").alias("d")).orderBy("i").collect()
    expect = []
    for b in blobs:
        for enc in ("utf-8", "utf-8-sig", "gb18030", "latin-1"):
            try:
                expect.append(b.decode(enc))
                break
            except UnicodeDecodeError:
                continue
    assert [r["d"]["text"] for r in out] == expect


def test_class_folders(spark):
    rows = [("/r/a/1.txt", b"x1"), ("/r/a b/sub/2.TXT", "ok 文".encode()), ("/r/3.txt", b"root"), ("/r/a/4.md", b"md"),
            ("/r/a/5.txt", b"\x00 "), ("/r/c/6.txt", b"long text here")]
    df = spark.createDataFrame([(p, None, c) for p, c in rows], "path string, modified_at timestamp, content binary")
    corpus = files.folders_to_corpus(df, "/r", limit_per_class=1).orderBy("path").collect()
    assert [(r["path"], r["label"], r["text"]) for r in corpus] == [
        ("/r/a b/sub/2.TXT", "a b", "ok 文"), ("/r/a/1.txt", "a", "x1"), ("/r/c/6.txt", "c", "long text here")]
    man = {r["path"]: r["depth"] for r in files.file_manifest(df, "/r").collect()}
    assert man["/r/3.txt"] == 1 and man["/r/a b/sub/2.TXT"] == 3


def test_idx_decode(spark):
    imgs = [bytes([i] * 4) for i in range(3)]
    img_file = struct.pack(">IIII", 2051, 3, 2, 2) + b"".join(imgs)[:-1]  # last image cut short
    lbl_file = struct.pack(">II", 2049, 3) + bytes([7, 8, 9])
    df = spark.createDataFrame([("train-x-00", "images", img_file), ("train-x-00", "labels", lbl_file)],
                               "shard string, kind string, content binary")
    out = idx.decode_idx(df).orderBy("position").collect()
    assert [(r["position"], r["label"], list(r["pixels"])) for r in out] == [(0, 7, [0] * 4), (1, 8, [1] * 4)]
    bad = idx.inconsistent_shards(df).collect()
    assert len(bad) == 1
