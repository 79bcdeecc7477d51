"""Remove passages of whole lines that repeat across a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trove.llm.columns import computed_once
from trove.session import read_table

#: Shorter runs of lines are too common to count as copied.
PASSAGE_WORDS = 50
#: A span of lines is stored as one number: its start times this, plus its length.
SPAN = 64


def _words(text: Column) -> Column:
    """Words of a line between white space, 1 for a blank line.

    Scripts without spaces have characters of three bytes, six of which count as a
    word.  In most lines the spaces tell the words.  Only in others are runs of white
    space first replaced by ever shorter ones, which costs far less than a regular
    expression and leaves one space of up to 4,000.
    """
    single = text
    for c in "\t\n":
        single = F.replace(single, F.lit(c), F.lit(" "))
    for n in (32, 8, 4, 2, 2, 2):
        single = F.replace(single, F.lit(" " * n), F.lit(" "))

    def spaces(line: Column) -> Column:
        return F.octet_length(F.trim(line)) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))

    uneven = text.contains("  ") | text.contains("\t") | text.contains(" \n")
    by_bytes = F.floor((F.octet_length(text) - F.char_length(text)) / 12)
    return F.greatest(F.when(uneven, spaces(single)).otherwise(spaces(text)) + 1, by_bytes).cast("int")


def _lines(text: Column) -> Column:
    """Lines of a text, each with the blank lines after it; joined by line breaks they give the text."""
    return F.split(text, "\n(?!\n)", -1)


def _hashes(line: Column) -> Column:
    """Two hashes that find equal lines; the bytes are compared later."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


def passages(docs: DataFrame) -> DataFrame:
    """The shortest runs of lines with ``PASSAGE_WORDS`` words that start or end at each line, and their chunks.

    Reads ``doc_id``, ``version`` and ``text``; returns ``doc_id``, ``version``,
    ``span``, two hashes of the run's lines, and ``chunk`` and ``cut``: the line with
    the smallest hash in the run and its place.  Such lines cut a text into chunks by
    its content alone: a copied passage is cut at the same lines whatever surrounds
    it, and every run holds a cut.  A longer repeated passage is exactly the union of
    the runs inside it.  A line counts as one word at least, which bounds the lines
    of a run.  Blank lines do not count.
    """
    lines = F.transform(_lines(F.col("text")), lambda t: F.struct(F.rtrim(t, F.lit("\n")).alias("t"), _words(t).cast("long").alias("n")))
    lines = computed_once(docs.select("doc_id", "version", lines.alias("lines")), "lines")
    hashed = F.transform("lines", lambda x: _hashes(x["t"]))
    lines = computed_once(lines.select("doc_id", "version", F.col("lines.n").alias("n"), hashed.alias("h")), "h")
    # words so far * SPAN + lines so far, until there are enough words
    enough = PASSAGE_WORDS * SPAN
    grow = f"0L, (a, w) -> if(a >= {enough}, a, a + w * {SPAN} + 1)"
    ahead = f"""transform(n, (x, i) -> aggregate(slice(n, i + 1, {PASSAGE_WORDS}), {grow},
                a -> if(a >= {enough}, i * {SPAN}L + a % {SPAN}, -1L)))"""
    back = f"""transform(n, (x, i) -> aggregate(reverse(slice(n, greatest(i + 2 - {PASSAGE_WORDS}, 1), least(i + 1, {PASSAGE_WORDS}))), {grow},
               a -> if(a >= {enough}, (i + 1 - a % {SPAN}) * {SPAN} + a % {SPAN}, -1L)))"""
    spans = lines.withColumn("span", F.explode(F.expr(f"array_remove(array_union({ahead}, {back}), -1L)")))
    run = F.expr(f"slice(h, int(span div {SPAN}) + 1, int(span % {SPAN}))")
    runs = computed_once(spans.select("doc_id", "version", "span", run.alias("run")), "run")
    chunk = F.array_min("run.a")
    return runs.select("doc_id", "version", "span", F.xxhash64("run").alias("h1"), F.xxhash64(F.lit(1), "run").alias("h2"), chunk.alias("chunk"),
                       (F.expr(f"span div {SPAN}") + F.array_position("run.a", chunk) - 1).alias("cut"))


def later_copies(docs: DataFrame) -> DataFrame:
    """Lines of each text that seem to repeat an earlier passage, and where that stands.

    Returns ``doc_id``, ``version``, ``lines``, the ``first_doc`` and ``first_version``
    that hold the first copy, and ``shift``, which leads from a line to its original.
    Only runs around chunks that start alike in several places are compared.
    """
    runs = passages(docs)
    ends = [f(c).alias(f"{f.__name__}_{c}") for c in ("doc_id", "version", "cut") for f in (F.min, F.max)]
    repeated = runs.groupBy("chunk").agg(*ends).where("min_doc_id <> max_doc_id or min_version <> max_version or min_cut <> max_cut")
    runs = runs.join(repeated.select("chunk"), "chunk", "left_semi").select("doc_id", "version", "span", "h1", "h2")
    firsts = (runs.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "version", "span")).alias("first"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1").drop("copies"))
    later = f"""doc_id <> first.doc_id or version <> first.version
                or span div {SPAN} >= first.span div {SPAN} + first.span % {SPAN}"""
    shift = F.expr(f"int(first.span div {SPAN} - span div {SPAN})").alias("shift")
    found = runs.join(firsts, ["h1", "h2"]).where(later).groupBy(
        "doc_id", "version", F.col("first.doc_id").alias("first_doc"), F.col("first.version").alias("first_version"), shift).agg(F.collect_set("span").alias("spans"))
    covered = F.expr(f"array_sort(array_distinct(flatten(transform(spans, s -> sequence(int(s div {SPAN}), int(s div {SPAN} + s % {SPAN}) - 1)))))")
    return found.select("doc_id", "version", "first_doc", "first_version", "shift", covered.alias("lines"))


def _picked(lines: str, places: str) -> str:
    """SQL for the lines at some places as one text, without the blank lines after them."""
    return f"array_join(transform({places}, i -> rtrim('\n', {lines}[i])), '\n')"


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Keep the first copy of every repeated passage and remove the others.

    Reads ``doc_id`` and ``text``; returns ``doc_id``, the remaining ``text`` and
    ``removed_words`` per row.  A passage is a run of whole lines with
    ``PASSAGE_WORDS`` words or more.  Its first copy is the one with the smallest
    ``doc_id`` and, within a document, the earliest; later copies that overlap
    the first one stay.  Content-defined chunks and hashes find the copies, and
    only what equals the first copy byte by byte is removed.  A null text stays
    null; rows without ``doc_id`` are left as they are, and rows that repeat both
    ``doc_id`` and text count as one.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("version", F.xxhash64("text"))
    named = docs.where("doc_id is not null")
    copies = later_copies(named.where("text is not null"))
    firsts = named.select(F.col("doc_id").alias("first_doc"), F.col("version").alias("first_version"), "text")
    originals = computed_once(copies.join(firsts, ["first_doc", "first_version"]).select("doc_id", "version", "shift", "lines", _lines(F.col("text")).alias("there")), "there")
    originals = originals.select("doc_id", "version", F.struct("lines", F.expr(_picked("there", "transform(lines, i -> i + shift)")).alias("text")).alias("copy"))
    found = originals.groupBy("doc_id", "version").agg(F.collect_set("copy").alias("copies"))
    # only texts that hold a later copy are cut again
    cut = named.join(found, ["doc_id", "version"], "left").select(
        "doc_id", "text", F.struct("copies", F.when(F.col("copies").isNotNull(), _lines(F.col("text"))).alias("lines")).alias("cut"))
    cut = computed_once(cut, "cut")
    equal = F.expr(f"array_distinct(flatten(transform(filter(cut.copies, c -> c.text = {_picked('cut.lines', 'c.lines')}), c -> c.lines)))")
    cut = computed_once(cut.select("doc_id", "text", F.struct(equal.alias("gone"), "cut.lines").alias("cut")), "cut")
    left = F.expr("array_join(transform(array_except(sequence(0, size(cut.lines) - 1), cut.gone), i -> cut.lines[i]), '\n')")
    removed = F.aggregate("cut.gone", F.lit(0).cast("long"), lambda n, i: n + _words(F.col("cut.lines")[i]))
    cut = cut.select("doc_id", F.when(F.col("cut.gone").isNull(), F.col("text")).otherwise(left).alias("text"), F.coalesce(removed, F.lit(0)).alias("removed_words"))
    return cut.unionByName(docs.where("doc_id is null").select("doc_id", "text", F.lit(0).cast("long").alias("removed_words")))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table without repeated passages."""
    return remove_repeated_chunks(read_table(spark, folder, "documents"))
