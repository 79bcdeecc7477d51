"""Zip files that arrive in a folder; their content, damage included, is made up for the tests."""

import io
import os
import zipfile

from trove.streaming.archives import archive_corpus, ingest_archives, unusable_archives


def zipped(**members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(f"data/{name}", content)
    return buffer.getvalue()


def put(path, content, age=0):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (2e9 - age, 2e9 - age))


def test_archives_are_added_once_and_bad_ones_listed(spark, tmp_path):
    inbox, table = tmp_path / "in box", str(tmp_path / "table")

    def run():
        ingest_archives(spark, str(inbox), table, str(tmp_path / "checkpoint"), max_files_per_trigger=1).awaitTermination()
        lines = [tuple(r) for r in archive_corpus(spark, table).collect()]
        return sorted(lines), {r.archive: r.error for r in unusable_archives(spark, table).collect()}

    good = zipped(README="ham\tno", TextMsgCorpus=b"Ham\thi, you\n\nspam,win\xff\r\nno label\nham\t\nham\t\n", oldTEXTMSGCORPUS="ham\tlater copy")
    put(inbox / "a" / "one.zip", good)
    put(inbox / "cut.zip", good[:len(good) // 2])
    put(inbox / "changed.zip", good.replace(b"hi, you", b"hi, YOU"))
    put(inbox / "notes.txt", b"ham\tnot an archive")
    first = [("a/one.zip", 1, "ham", "hi, you"), ("a/one.zip", 3, "spam", "win")]
    lines, bad = run()
    # "ham<TAB>" loses its tab with the white space at its end, so it has no label
    assert lines == first
    assert set(bad) == {"cut.zip", "changed.zip"} and "TextMsgCorpus" in bad["changed.zip"]

    put(inbox / "late.ZIP", zipped(textmsgcorpus="spam\tlast line without end"), age=90 * 86400)
    put(inbox / "other.zip", zipped(README="ham\tno"))
    put(inbox / "empty.zip", zipped(textmsgcorpus=""))
    lines, bad = run()
    assert lines == [*first, ("late.ZIP", 1, "spam", "last line without end")]
    assert set(bad) == {"cut.zip", "changed.zip", "other.zip"} and "textmsgcorpus" in bad["other.zip"]
    assert run() == (lines, bad)
