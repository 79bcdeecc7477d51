"""Mix sources to target weights: equal-token blocks given out by highest quotients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trove.session import cut_lineage, read_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 16
ROWS_PER_PIECE = 100_000
SALTS = 64


def apportion(parties: DataFrame, group: list[str], key: list[str], weight: str, seats: str, name: str) -> DataFrame:
    """Give each group's ``seats`` to its parties by the Sainte-Laguë rule.

    The k-th seat of a party has the quotient weight / (2k - 1); the highest
    quotients win, equal ones in the order of ``key``.  Rounding theory bounds a
    party's seats from below and above, so only the few seats in between are
    ranked: about four for each party, however many there are to give.
    """
    g = Window.partitionBy(*group)
    share = F.col(seats) * F.col(weight) / F.sum(weight).over(g)
    slack = F.count(F.lit(1)).over(g) / (2 * F.greatest(F.col(seats), F.lit(1)))
    bounded = (parties.where((F.col(weight) > 0) & (F.col(seats) > 0))
               .withColumn("low", F.greatest(F.lit(0), F.ceil(share * (1 - slack) - 0.5) - 1).cast("long"))
               .withColumn("high", (F.floor(share * (1 + slack) + 0.5) + 1).cast("long"))
               .withColumn("open", F.col(seats) - F.sum("low").over(g)))
    ranked = (bounded.withColumn("seat", F.explode(F.sequence("low", "high")))
              .withColumn("rank", F.row_number().over(g.orderBy((F.col(weight) / (2 * F.col("seat") + 1)).desc(), *key, "seat"))))
    quotas = ranked.groupBy(*dict.fromkeys([*group, *key])).agg(
        (F.first("low") + F.sum((F.col("rank") <= F.col("open")).cast("long"))).alias(name))
    return parties.join(quotas, [*dict.fromkeys([*group, *key])], "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("long"))


def targets(sources: DataFrame, weights: list[int], share: float, most: int) -> DataFrame:
    """Words that each source should give: ``share`` of all words, split by weight.

    Sources in code-point order, null last, take the ``weights`` in turn.  No
    target exceeds ``most`` times its source's size; what is above is shared out
    again by weight.  That fills sources in order of cap / weight, so one pass
    over the sorted sources (one row each) finds who is full.
    """
    order = Window.orderBy("no_source", "source")
    n = F.row_number().over(order) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (n % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * most
    everything = Window.partitionBy(F.lit(0))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "no_source", "source").rowsBetween(Window.unboundedPreceding, -1)
    rate = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(fill), F.lit(0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fill), F.lit(0))))
    filled = (sources.withColumn("weight", weight).withColumn("cap", cap).withColumn("rate", rate)
              .withColumn("full", F.col("cap") <= F.col("rate") * F.col("weight")))
    # sources from the first one that is not full on share its rate
    rate = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), F.col("rate").alias("rate")))).over(everything)["rate"]
    return (filled.withColumn("target", F.when(F.col("full"), F.col("cap").cast("double")).otherwise(rate * F.col("weight")))
            .drop("weight", "cap", "rate", "full"))


def mix_sources(docs: DataFrame, weights: list[int], share: float = 1.5, most: int = 2, seed: int = 0,
                block_words: int = BLOCK_WORDS) -> DataFrame:
    """Choose how many words each document gives to a mix of its sources.

    Reads ``doc_id``, ``text`` and ``source`` of ``docs``; returns per row
    ``doc_id``, ``size`` (words of the text), ``source_size``, ``target`` (words
    the source should give) and ``taken``.  ``taken`` counts repeats: a value
    above ``size`` means that the text is used once whole and then up to the rest.

    A source's documents lie in a seeded random order, in pieces of bounded size,
    cut into blocks of ``block_words`` words.  Whole blocks are given to sources
    by quotients, then to a source's pieces, and a piece gives its first blocks,
    so that at most one document of a piece is used in part.

    Rows without a source form one source; null and empty texts have size 0 and
    give nothing.  Rows that repeat a ``doc_id`` count as documents of their own.
    """
    source, no_source = F.coalesce(F.col("source").cast("string"), F.lit("")), F.col("source").isNull()
    sized = docs.select("doc_id", source.alias("source"), no_source.alias("no_source"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id").alias("lot"))
    # words are counted once; all steps read these narrow rows
    sized = cut_lineage(sized)
    name = ["no_source", "source"]
    sources = sized.groupBy(*name).agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    planned = targets(sources, weights, share, most)
    seats = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    planned = apportion(planned.withColumn("everything", F.lit(0)).withColumn("seats", seats), ["everything"], name, "target", "seats", "blocks")
    pieces = F.ceil(F.col("rows") / ROWS_PER_PIECE).cast("long")
    # each source's plan is copied so that the rows of a large source meet it in several tasks
    planned = planned.select(*name, "source_size", "target", "blocks", pieces.alias("pieces"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    dealt = sized.withColumn("salt", F.pmod("lot", F.lit(SALTS)).cast("int")).join(planned, [*name, "salt"]).withColumn("piece", F.pmod(F.shiftright("lot", 8), "pieces"))
    by_piece = dealt.groupBy(*name, "piece").agg(F.sum("size").alias("piece_size"), F.first("blocks").alias("blocks"))
    by_piece = apportion(by_piece, name, ["piece"], "piece_size", "blocks", "piece_blocks").select(
        *name, "piece", "piece_size", F.least(F.col("piece_blocks") * block_words, F.col("piece_size") * most).alias("words"))
    in_piece = Window.partitionBy(*name, "piece").orderBy("lot", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt.withColumn("before", F.sum("size").over(in_piece) - F.col("size")).join(by_piece, [*name, "piece"])
    whole = F.when(F.col("piece_size") > 0, F.floor(F.col("words") / F.col("piece_size"))).otherwise(0).cast("long")
    rest = F.col("words") - whole * F.col("piece_size") - F.col("before")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its first ``words`` words, white space kept."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), F.lit(1), words.cast("int")), "")


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents as the mix uses them: one row per use, the last cut if it is partial.

    ``mix`` is the result of :func:`mix_sources`.  Columns of ``docs`` stay as
    they are, except that a cut text has its own ``n_chars``.  ``doc_id`` must be
    unique; documents without it are left out.
    """
    # all columns of the documents lie in one, so that their names cannot clash
    uses = mix.where("taken > 0").select("doc_id", "size", F.explode(F.expr("transform(sequence(1, cast(ceil(taken / size) as int)), k -> least(size, taken - (k - 1) * size))")).alias("words"))
    used = docs.select(F.col("doc_id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).join(uses, "doc_id")
    part = F.col("words") < F.col("size")
    text = F.when(part, first_words(F.col("doc.text"), F.col("words"))).otherwise(F.col("doc.text"))
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(part, F.char_length(text).cast("long")).otherwise(F.col("doc.n_chars"))
    return used.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix of 150 % of all words, sources weighing 3, 1, 2 in turn."""
    return mix_sources(read_table(spark, folder, "documents"), [3, 1, 2], seed=4)
