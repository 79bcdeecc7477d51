"""Find benchmark passages in training documents, with some words replaced, by spaced seeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trove.llm.columns import computed_once
from trove.session import read_table

#: By replaced words and least width of a passage: word positions that count (1)
#: and that may differ (0).  Whichever words are replaced, one mask fits beside them.
MASKS = {
    2: {13: ("11110111", "1110010111", "1100101001011"), 10: ("111011", "11010011", "11111")},
    1: {5: ("1111", "10111", "11011", "11101")},
}
WINDOW = 13
REPLACED = 2
#: Items shorter than the window may have one word in so many replaced.
WORDS_PER_REPLACED = 5
BROADCAST_HASHES = 1_000_000


def word_keys(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits in lower case."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def masks_for(width: int, replaced: int) -> tuple[str, ...]:
    """Masks that find every passage of ``width`` words with up to ``replaced`` of them changed."""
    for least, masks in MASKS.get(replaced, {}).items():
        if width >= least:
            return masks
    # the changed words leave one run of equal words at least this long
    return ("1" * -(-(width - replaced) // (replaced + 1)),)


def seeds(texts: DataFrame, id_column: str, keys: Column, masks: tuple[str, ...]) -> DataFrame:
    """One row per text position and mask that fits there: ``id``, ``words`` (of the text), ``at``, ``seed``."""
    span = min(map(len, masks))
    placed = computed_once(texts.select(F.col(id_column).alias("id"), keys.alias("keys")), "keys")
    enough = F.when(F.size("keys") >= span, F.sequence(F.lit(0), F.size("keys") - span))
    placed = placed.select("id", "keys", F.size("keys").alias("words"), F.explode(enough).alias("at"))
    hashes = [F.when(F.col("at") + len(mask) <= F.col("words"),
                     F.xxhash64(F.lit(int(mask, 2)), *[F.get("keys", F.col("at") + i) for i, used in enumerate(mask) if used == "1"])) for mask in masks]
    return placed.select("id", "words", "at", F.explode(F.array(*hashes)).alias("seed")).where("seed is not null")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, replaced: int = REPLACED) -> DataFrame:
    """Documents that repeat ``window`` words of a benchmark item, up to ``replaced`` of them changed.

    ``docs``: ``doc_id``, ``text``; ``benchmark``: ``item_id``, ``text``.  Case
    and punctuation do not count.  Returns one row per document and item with
    ``doc_id``, ``item_id``, ``first_word`` (where the item would start in the
    document, counted in words from 0, below 0 if its start is missing) and
    ``matched`` (equal words in that alignment; the best alignment is given).

    Hashes of the masked words of both sides are joined; a common hash proposes
    an alignment, which is then checked word by word.  The masks propose every
    alignment that can pass.  Items shorter than ``window`` must match whole, with
    one word in ``WORDS_PER_REPLACED`` changed, up to ``replaced``; so an item of
    one to four words is found wherever its exact words stand.  Rows with a null
    id or text match nothing.
    """
    docs = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    items = benchmark.select("item_id", word_keys(F.col("text").cast("string")).alias("item")).where("item_id is not null and size(item) > 0")
    width = F.least(F.lit(window), F.size("item"))
    by_masks: dict[tuple[str, ...], list[int]] = {}
    for row in items.select(width.alias("width")).distinct().collect():
        changed = replaced if row.width == window else min(replaced, row.width // WORDS_PER_REPLACED)
        by_masks.setdefault(masks_for(row.width, changed), []).append(row.width)
    by_masks = by_masks or {masks_for(window, replaced): [window]}
    wanted = reduce(DataFrame.unionByName, [seeds(items.where(width.isin(widths)), "item_id", F.col("item"), masks) for masks, widths in by_masks.items()])
    wanted = wanted.select(F.col("id").alias("item_id"), F.col("words").alias("item_words"), F.col("at").alias("item_at"), "seed")
    if wanted.count() <= BROADCAST_HASHES:
        wanted = F.broadcast(wanted)
    every = tuple(dict.fromkeys(mask for masks in by_masks for mask in masks))
    hits = (seeds(docs, "doc_id", word_keys(F.col("text")), every).join(wanted, "seed").groupBy(F.col("id").alias("doc_id"))
            .agg(F.collect_set(F.struct("item_id", "item_words", (F.col("at") - F.col("item_at")).alias("first_word"))).alias("hits")))
    near = computed_once(docs.join(hits, "doc_id").select("doc_id", "hits", word_keys(F.col("text")).alias("keys")), "keys")
    # each alignment goes on with its own words only, not with the whole text
    part = "slice(keys, greatest(h.first_word, 0) + 1, h.item_words + least(h.first_word, 0))"
    near = near.select("doc_id", F.explode(F.expr(f"transform(hits, h -> struct(h.item_id, h.first_word, {part} as part))")).alias("h"))
    near = near.select("doc_id", "h.*").join(items, "item_id")
    equal = F.expr("transform(item, (w, i) -> int(coalesce(get(part, i + least(first_word, 0)) = w, false)))")
    changed = F.when(F.size("item") < window, F.least(F.lit(replaced), F.floor(F.size("item") / WORDS_PER_REPLACED))).otherwise(replaced)
    near = computed_once(near.select("doc_id", "item_id", "first_word", width.alias("width"), changed.cast("int").alias("changed"), equal.alias("equal")), "equal")
    passage = F.expr("exists(sequence(1, size(equal) - width + 1), i -> aggregate(slice(equal, i, width), 0, (n, e) -> n + e) >= width - changed)")
    best = (near.where(passage).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct(F.expr("aggregate(equal, 0, (n, e) -> n + e)").alias("matched"), (-F.col("first_word")).alias("back"))).alias("best")))
    return best.select("doc_id", "item_id", (-F.col("best.back")).alias("first_word"), "best.matched")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the whole table that repeat passages of the ``benchmark`` table."""
    return benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
