"""Lines of zipped message files to a labelled corpus.

The input is one row per line of every archive member
(``archive, member, member_no, line_no, raw``), as produced by listing the
archives with ``binaryFile`` and splitting members into lines.  Choosing the
member, decoding and label parsing are all column expressions.
"""

from __future__ import annotations

import io
import itertools
import lzma
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trove.functions.text import strip_ws

DEFAULT_COMMA_LABELS = ("spam", "ham")

#: What reading a damaged, encrypted or oddly packed archive raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, RuntimeError, ValueError)


def choose_member(lines: DataFrame, member_suffix: str) -> DataFrame:
    """Per archive, the smallest ``member_no`` whose lower-cased name ends with
    the suffix (NULL for an archive without one)."""
    suffix = member_suffix.lower()
    chosen = lines.groupBy("archive").agg(
        F.min(F.when(F.lower("member").endswith(suffix), F.col("member_no"))).alias("member_no")
    )
    return chosen.select("archive", F.col("member_no").cast("int"))


def decode_utf8_dropping_invalid(raw) -> "F.Column":
    """UTF-8 decode; invalid bytes are dropped and valid characters around them kept."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    # invalid bytes turn into U+FFFD; one that was there before is set aside meanwhile
    aside = F.encode(F.replace(F.decode(raw, "ISO-8859-1"), F.lit("\xef\xbf\xbd"), F.lit("\xef\xb7\x90")), "ISO-8859-1")
    repaired = F.translate(F.make_valid_utf8(aside), "\ufdd0\ufffd", "\ufffd")
    return F.when(F.is_valid_utf8(raw), raw.cast("string")).otherwise(repaired)


def sms_lines_to_corpus(lines: DataFrame, member_suffix: str = "textmsgcorpus",
                        comma_labels=DEFAULT_COMMA_LABELS) -> DataFrame:
    """Accepted corpus lines: ``archive, line_no, label, text``."""
    chosen = choose_member(lines, member_suffix)
    # one row per archive: fail before reading any line when one has no match
    missing = chosen.filter(F.col("member_no").isNull()).select("archive").limit(5).collect()
    if missing:
        raise ValueError(f"no member ending with '{member_suffix.lower()}' in archives {[r[0] for r in missing]}")
    picked = lines.join(chosen, ["archive", "member_no"], "inner")
    return parse_lines(picked, comma_labels).where("label is not null").select("archive", F.col("line_no").cast("int").alias("line_no"), "label", "text")


def parse_lines(lines: DataFrame, comma_labels=DEFAULT_COMMA_LABELS) -> DataFrame:
    """``label`` and ``text`` in place of ``raw``; both null where a line has neither a tab nor a label before a comma."""
    staged = lines.withColumn("raw", strip_ws(decode_utf8_dropping_invalid("raw")))
    before_comma = F.expr("substring(raw, 1, instr(raw, ',') - 1)")
    with_comma = (F.instr("raw", ",") > 0) & F.lower(before_comma).isin(*[c.lower() for c in comma_labels])
    with_tab = F.instr("raw", "\t") > 0
    label = F.when(with_tab, F.expr("substring(raw, 1, instr(raw, '\t') - 1)")).when(with_comma, before_comma)
    text = F.when(with_tab, F.expr("substring(raw, instr(raw, '\t') + 1)")).when(with_comma, F.expr("substring(raw, instr(raw, ',') + 1)"))
    return staged.withColumns({"label": F.lower(strip_ws(label)), "text": strip_ws(text)}).drop("raw")


#: Lines of an archive that a task passes on at a time.
LINES_AT_ONCE = 10_000


def archive_lines(files: DataFrame, member_suffix: str = "textmsgcorpus") -> DataFrame:
    """Lines of one member of each zip file: ``archive, line_no, raw, error``.

    ``files`` holds ``path`` and ``content``, as Spark's ``binaryFile`` source gives
    them, also as a stream.  The member is the first one whose lower-cased name ends
    with ``member_suffix``.  An archive that is damaged anywhere, or has no such
    member, gives a single row with the reason in ``error``: all its members are
    checked before the first line leaves the task.  Members are unpacked piece by
    piece, so a task holds an archive as stored and never its whole text.
    """
    suffix = member_suffix.lower()
    schema = pa.schema([("archive", pa.string()), ("line_no", pa.int32()), ("raw", pa.binary()), ("error", pa.string())])

    def portions(path, content):
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                damaged = archive.testzip()
                if damaged is not None:
                    raise zipfile.BadZipFile(f"Damaged member {damaged!r}")
                member = next((m for m in archive.infolist() if m.filename.lower().endswith(suffix)), None)
                if member is None:
                    raise zipfile.BadZipFile(f"No member ends with {suffix!r}")
                with archive.open(member) as lines:
                    numbered = enumerate(lines, 1)
                    while portion := list(itertools.islice(numbered, LINES_AT_ONCE)):
                        yield [(path, no, line.removesuffix(b"\n"), None) for no, line in portion]
        except UNREADABLE as e:
            yield [(path, None, None, f"{e}" or type(e).__name__)]

    def unpack(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for rows in portions(path.as_py(), content.as_py()):
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return files.select("path", "content").mapInArrow(unpack, "archive string, line_no int, raw binary, error string")


def zip_member_lines(spark, path_glob: str) -> DataFrame:
    """Lines of every member of the zip archives matching ``path_glob``:
    ``archive, member, member_no, line_no, raw`` (bytes without the LF).

    One archive per row of Spark's ``binaryFile`` source, unpacked in Arrow
    batches on the executors; the lines are then ordinary rows.
    """
    import pandas as pd

    schema = "archive string, member string, member_no int, line_no int, raw binary"

    def unpack(batches):
        for pdf in batches:
            out = {"archive": [], "member": [], "member_no": [], "line_no": [], "raw": []}
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for no, info in enumerate(zf.infolist()):
                        if info.is_dir():
                            continue
                        data = zf.read(info)
                        lines = data.split(b"\n")
                        if lines and lines[-1] == b"":
                            lines.pop()
                        for ln, raw in enumerate(lines, start=1):
                            out["archive"].append(path)
                            out["member"].append(info.filename)
                            out["member_no"].append(no)
                            out["line_no"].append(ln)
                            out["raw"].append(raw)
            yield pd.DataFrame(out)

    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    return files.mapInPandas(unpack, schema)
